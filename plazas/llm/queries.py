"""The corpus operators applied to whole tables of a data folder, one function each."""

from __future__ import annotations

import uuid
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.llm import contamination, language, likelihood, mixing, neighbours, secrets, simhash, surrogates, toxicity, vectors, warc
from plazas.plans.common import table_root
from plazas.session import data_path, shared_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(data_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in every document, with the share of words they cover."""
    found = contamination.find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=13
    )
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        contamination.contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
        "spans",
    )


def secret_ledger(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ledger of the data folder, with the texts of ``docs`` scanned and added where it lacks them."""
    return secrets.updated_ledger(docs, table_root(spark, data_dir, "secret_ledger"))


def revision_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document revision, scanned delivery by delivery; no delivery reads a text that an earlier one held.

    ``scanned_in`` is the delivery that first held the text, and ``secrets`` lists where its secrets begin.
    """
    revisions = _table(spark, data_dir, "document_revisions").where("text IS NOT NULL")
    folder = table_root(spark, data_dir, "revision_ledger")
    deliveries = sorted(r.delivery for r in revisions.select("delivery").distinct().collect())
    ledger = None
    for delivery in deliveries:
        ledger = secrets.updated_ledger(revisions.where(F.col("delivery") == delivery), folder, (secrets.NAMED_VALUE,))
    if ledger is None:
        ledger = secrets.scan(revisions, rules=(secrets.NAMED_VALUE,))
    blobs = revisions.select("revision_id", "doc_id", "delivery", secrets.blob_id(F.col("text")).alias("blob"))
    first = blobs.groupBy("blob").agg(F.min("delivery").alias("scanned_in"))
    found = secrets.findings(revisions, ledger, path_col="revision_id").select("revision_id", F.transform("spans", lambda s: s["start"].cast("int")).alias("secrets"))
    return blobs.join(first, "blob").join(found, "revision_id").select("revision_id", "doc_id", "delivery", "scanned_in", "secrets")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document. A ledger kept for the data folder spares later runs the texts that it knows."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.findings(docs, secret_ledger(spark, docs, data_dir), path_col="doc_id")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), "blob_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixing.taken_words(mixed).select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken", "ranges")


def learning_rows(labels: DataFrame) -> DataFrame:
    """Labels that toxicity models learn from; the other quarter measures them."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit(docs, learning_rows(_table(spark, data_dir, "labels")))
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    scored = docs.select("doc_id", held_out, model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document; a third of the documents is held out of the fit."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.mixture")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of the documents is held out of learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = likelihood.log_likelihoods(docs, docs.where(~held_out))
    return scores.withColumn("held_out", held_out)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.search(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding among those of its label."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from WARC archives that this job writes to the shared folder."""
    warc.register(spark)
    folder = shared_dir(spark, "archives", uuid.uuid4().hex)
    warc.with_revisits(_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder).where(F.col("record_type").isin("response", "revisit"))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "target_uri",
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for personal data.

    The key is the setting ``plazas.surrogates.key``. Without one each run draws
    its own, and surrogates of different runs don't match.
    """
    key = spark.conf.get("plazas.surrogates.key", None) or token_hex(32)
    return surrogates.replace_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"), key)
