"""Stored tables under stopped writes, empty reruns and small upserts; strict parsing of odd values."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from plazas.functions.text import fold_latin, plain_number
from plazas.sources.feed import parse_feed
from plazas.sources.store import load_exists, read_current, write_load
from plazas.sources.upsert import compact, read_table, upsert

ROWS = "country string, n long"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_without_record_is_invisible_and_can_be_retried(spark, tmp_path):
    root = str(tmp_path / "table")
    first = spark.createDataFrame([("a", 1), ("b", 2)], ROWS)
    write_load(first, root, load_id="1")
    # A write that stopped before its record: data files, but nothing that names them.
    first.where("n = 1").write.parquet(f"{root}/load=2.stopped")
    assert not load_exists(spark, root, "2")
    assert rows(read_current(spark, root, first.schema)) == [("a", 1), ("b", 2)]
    write_load(first.where("n = 2"), root, load_id="2")
    assert rows(read_current(spark, root, first.schema)) == [("b", 2)]
    assert rows(read_current(spark, root, first.schema, before="2")) == [("a", 1), ("b", 2)]


def test_empty_load_replaces_and_empty_text_stays(spark, tmp_path):
    df = spark.createDataFrame([("", 1), (None, 2), ("x y", 3)], ROWS)
    root = str(tmp_path / "table")
    write_load(df, root, partition_by=["country"])
    assert sorted(read_current(spark, root, df.schema).collect(), key=lambda r: r.n) == df.collect()
    write_load(df.where("n > 9"), root, partition_by=["country"])
    assert read_current(spark, root, df.schema).isEmpty()
    scoped = str(tmp_path / "scoped")
    write_load(spark.createDataFrame([("a", 1), ("b", 2)], ROWS), scoped)
    write_load(df.where("n > 9"), scoped, scope="country", replaces=["a"])
    assert rows(read_current(spark, scoped, df.schema, scope="country")) == [("b", 2)]


def changed(upserted):
    """Rows of the touched keys before and after an upsert."""
    versions = upserted[1]
    return tuple(rows(versions.where(F.col("sign") == sign).drop("sign")) for sign in (-1, 1))


def test_upsert_writes_only_its_own_rows(spark, tmp_path):
    root, order = str(tmp_path / "table"), [F.col("n")]
    schema = spark.createDataFrame([], "id long, n long").schema
    upsert(spark, root, spark.range(1000).select("id", F.lit(1).cast("long").alias("n")), schema, "id", order)
    before, after = changed(upsert(spark, root, spark.createDataFrame([(7, 5)], schema), schema, "id", order, load_id="9" * 30))
    assert (before, after) == ([(7, 1)], [(7, 5)])
    (folder,) = glob.glob(f"{root}/load=*.{'9' * 30}.*")
    assert spark.read.parquet(folder).count() == 1
    upsert(spark, root, spark.createDataFrame([(7, 3)], schema), schema, "id", order, load_id="9" * 31)
    current = read_table(spark, root, schema, "id", order)
    assert current.count() == 1000 and rows(current.where("id = 7")) == [(7, 5)]
    assert os.path.isdir(f"{root}/_loads")


def test_compacted_table_reads_the_same(spark, tmp_path):
    root, order = str(tmp_path / "table"), [F.col("n")]
    schema = spark.createDataFrame([], "id long, n long").schema
    for n in (1, 2):
        upsert(spark, root, spark.createDataFrame([(1, n), (n + 5, n)], schema), schema, "id", order)
    expected = rows(read_table(spark, root, schema, "id", order))
    compact(spark, root, schema, "id", order)
    assert rows(read_current(spark, root, schema)) == expected == [(1, 2), (6, 1), (7, 2)]


def test_loads_after_a_compaction_count_whatever_their_ids(spark, tmp_path):
    """Stream batches have small numbers as ids, a compaction the time."""
    root, order = str(tmp_path / "table"), [F.col("n")]
    schema = spark.createDataFrame([], "id long, n long").schema
    for batch in range(3):
        new = spark.createDataFrame([(0, batch), (batch + 5, 1)], schema)
        before, after = changed(upsert(spark, root, new, schema, "id", order, load_id=f"{batch:020d}"))
        assert after == [(0, batch), (batch + 5, 1)] and before == ([(0, batch - 1)] if batch else [])
        compact(spark, root, schema, "id", order)
    assert rows(read_table(spark, root, schema, "id", order)) == [(0, 2), (5, 1), (6, 1), (7, 1)]
    # A repeated batch sees the table as it was before it.
    before, after = changed(upsert(spark, root, new, schema, "id", order, load_id=f"{1:020d}"))
    assert before == [(0, 0)] and after == [(0, 1)]


def test_values_must_match_to_their_end(spark):
    df = spark.createDataFrame([("12000",), ("12000\n",), ("12,000",)], "t string")
    assert [r[0] for r in df.select(plain_number(F.col("t"), "double")).collect()] == [12000.0, None, None]
    assert spark.range(1).select(fold_latin(F.lit("tiếng Việt ạ"))).first()[0] == "tieng Viet a"


def test_payload_is_exactly_one_json_object(spark):
    # Made-up messages: one right, the others with more or other than one object.
    payloads = ['{"ID":1}', '{"ID":1} xyz', '{"ID":1}{"ID":2}', '{"ID":1},{"ID":2}', "{'ID':1}", '{"ID":"1\\n"}', "[1]", ""]
    feed = spark.createDataFrame(list(enumerate(payloads)), "record_id long, payload string")
    got = [r.reason for r in parse_feed(feed).orderBy("record_id").collect()]
    assert got == [None, *["not_json"] * 4, "bad_id", "not_json", "not_json"]
