"""Misspelt words of job titles and the frequent words that they stand for.

Words at most two edits apart are found through a deletion index instead of by
comparing all pairs. If two words differ by at most two insertions, deletions or
replacements, then deleting at most two characters from the beginning of each
can give the same text. Every word is therefore filed under the few texts that
its first characters give, and only words that share one are measured. Keys come
from the beginning alone, so a very long word has no more keys than a short one.

A word counts as right unless a much more frequent right word is close to it.
Whether that word is right depends on still more frequent ones, so words are
settled from the most frequent down, in a handful of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazas.functions.text import title_words
from plazas.session import cut_lineage

MAX_EDITS = 2
# Characters at the beginning of a word that its index keys come from.
KEYED_CHARACTERS = 10


def word_rows(postings: DataFrame, stop_words: Sequence[str], least_length: int = 5) -> DataFrame:
    """How many rows (``n``) have each title word (``word``) that is long enough and has no digit."""
    titles = postings.where("title IS NOT NULL").groupBy("title").agg(F.count("*").alias("rows"))
    words = titles.select("rows", F.explode(F.array_distinct(title_words(F.col("title"), stop_words))).alias("word"))
    counted = words.where((F.char_length("word") >= least_length) & ~F.col("word").rlike(r"\p{Nd}"))
    return counted.groupBy("word").agg(F.sum("rows").alias("n"))


def deletions(text: Column, edits: int = MAX_EDITS) -> Column:
    """Distinct texts that remain of ``text`` after deleting at most ``edits`` characters."""
    found = F.array(text)
    for _ in range(edits):
        shorter = F.flatten(
            F.transform(
                found,
                lambda t: F.transform(
                    F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))),
                    lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1)),
                ),
            )
        )
        found = F.array_distinct(F.concat(found, shorter))
    return found


def close_words(words: DataFrame, times: int) -> DataFrame:
    """Pairs of a ``word`` and a ``times`` as frequent word ``near`` at most two edits away."""
    keys = F.explode(deletions(F.substring("word", 1, KEYED_CHARACTERS))).alias("key")
    frequent = words.where(F.col("n") >= times).select(F.col("word").alias("near"), F.col("n").alias("near_n"), keys)
    pairs = words.select("word", "n", keys).join(frequent, "key").where(F.col("near_n") >= times * F.col("n"))
    distance = F.levenshtein("word", "near", MAX_EDITS)
    return pairs.select("word", "n", "near", "near_n").distinct().withColumn("distance", distance).where("distance > 0")


def spelling_repairs(words: DataFrame, times: int = 20) -> DataFrame:
    """The right word for every misspelt one of ``words`` (``word``, ``n``).

    A word is misspelt if a right word, at least ``times`` as frequent, is one or
    two edits away. The nearest such word is its repair, then the most frequent,
    then the least by code point.
    """
    pairs = cut_lineage(close_words(cut_lineage(words), times))
    state = pairs.select("word", F.lit(None).cast("boolean").alias("misspelt")).distinct()
    while not state.where("misspelt IS NULL").isEmpty():
        # A close word without a more frequent one near it is right from the start.
        near = state.select(F.col("word").alias("near"), F.coalesce(F.col("misspelt").cast("string"), F.lit("open")).alias("state"))
        judged = pairs.join(near, "near", "left").groupBy("word").agg(
            F.bool_or(F.col("state").isNull() | (F.col("state") == "false")).alias("has_right"),
            F.bool_and(F.coalesce(F.col("state") == "true", F.lit(False))).alias("all_wrong"),
        )
        state = cut_lineage(judged.select("word", F.when(F.col("has_right"), True).when(F.col("all_wrong"), False).alias("misspelt")))
    wrong = state.where("misspelt").select("word")
    candidates = pairs.join(wrong, "word", "left_semi").join(wrong.withColumnRenamed("word", "near"), "near", "left_anti")
    first = Window.partitionBy("word").orderBy("distance", F.desc("near_n"), "near")
    return candidates.withColumn("place", F.row_number().over(first)).where("place = 1").select(
        "word", F.col("near").alias("repaired"), "distance", F.col("n").alias("occurrences"), F.col("near_n").alias("repaired_occurrences")
    )
