"""Job-title words and three-word phrases.

Titles repeat a lot, so phrase counts first aggregate rows per distinct title
within their group and tokenise each distinct title once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazas.functions.text import title_words, word_ngrams
from plazas.operators.ranking import top_k_with_ties


def with_title_words(df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``words``: lower-case title words with stop words removed (null for null titles)."""
    return df.withColumn("words", title_words(F.col("title"), stop_words))


def title_trigrams(df: DataFrame, stop_words: Sequence[str], n: int = 3) -> DataFrame:
    """One row per phrase occurrence: (vacancy_id, position, trigram)."""
    words = with_title_words(df.select("vacancy_id", "title"), stop_words)
    return words.select(
        "vacancy_id", F.posexplode(word_ngrams(F.col("words"), n)).alias("position", "trigram")
    ).select("vacancy_id", F.col("position").cast("int"), "trigram")


def trigram_counts(df: DataFrame, by: Sequence[str], stop_words: Sequence[str], n: int = 3) -> DataFrame:
    """Phrase occurrences per ``by`` group; a phrase twice in a title counts twice."""
    titles = df.groupBy(*by, "title").agg(F.count(F.lit(1)).alias("rows"))
    return (
        with_title_words(titles, stop_words)
        .select(*by, "rows", F.explode(word_ngrams(F.col("words"), n)).alias("trigram"))
        .groupBy(*by, "trigram")
        .agg(F.sum("rows").alias("occurrences"))
    )


def top_trigrams(
    df: DataFrame, by: Sequence[str], stop_words: Sequence[str], k: int = 3, n: int = 3
) -> DataFrame:
    """Most frequent phrases per ``by`` group, ties kept."""
    return top_k_with_ties(trigram_counts(df, by, stop_words, n), "occurrences", k, by=by)
