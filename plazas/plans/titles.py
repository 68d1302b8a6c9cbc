"""Job-title word and phrase reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.operators import spelling, titles
from plazas.sources.tables import read_all_postings, read_vacancies, stop_word_list


def title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case title words of every vacancy row, stop words removed."""
    rows = read_vacancies(spark, data_dir).select("vacancy_id", "title")
    return titles.with_title_words(rows, stop_word_list(spark, data_dir))


def title_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every three-word title phrase of every vacancy row, with its position."""
    return titles.title_trigrams(read_vacancies(spark, data_dir), stop_word_list(spark, data_dir))


def area_title_phrases(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Most frequent title phrases per country and area, ties kept."""
    rows = read_vacancies(spark, data_dir).filter(F.col("country").isNotNull() & F.col("area").isNotNull())
    return titles.top_trigrams(rows, ["country", "area"], stop_word_list(spark, data_dir), k)


def title_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt title words of all postings, each with the frequent word it stands for."""
    words = spelling.word_rows(read_all_postings(spark, data_dir), stop_word_list(spark, data_dir))
    return spelling.spelling_repairs(words)
