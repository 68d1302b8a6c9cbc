"""Prepare a training corpus: filter, deduplicate, decontaminate, redact and mix documents.

``STAGES`` names the steps in order. Each takes ``(spark, docs, sf_dir)``, where
``docs`` has the columns of the ``documents`` table and ``sf_dir`` is the folder
with the other tables, and returns a DataFrame. ``run`` writes every stage's
result to the session's shared folder and reads it back as the next one's input,
so a lost executor never repeats an earlier stage.

Defined results for odd rows: a null or empty text is a document like others,
rows with a repeated or null id are judged by their own texts, additional columns are kept,
and empty documents, labels or benchmarks give the stage's result for nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.llm import contamination, mixing, secrets, simhash, toxicity
from plazas.llm.queries import learning_rows, secret_ledger
from plazas.session import data_path, shared_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of labelled toxicity does not reject."""
    labels = learning_rows(spark.read.parquet(data_path(sf_dir, "labels")))
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.keep_first_of_groups(docs, shingle_words=3, max_distance=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages do not contaminate."""
    return contamination.drop_contaminated(docs, spark.read.parquet(data_path(sf_dir, "benchmark")), window=13)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    ledger = secret_ledger(spark, docs, sf_dir)
    return secrets.redact(docs, ledger=ledger).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that the mix draws, as passages of documents with their place in the output shards."""
    return mixing.mixed_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = shared_dir(spark, "corpus-runs", uuid.uuid4().hex)
    docs = spark.read.parquet(data_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
