"""The corpus pipeline on a small made-up corpus with odd rows and clashing column names."""

from __future__ import annotations

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, fp long, label int, blob_id string, words long"
# Made-up question, used as a benchmark item that one document repeats.
QUESTION = "which of the seven rivers that cross the northern plain carries the most water in early spring"


def story(n: int) -> str:
    return " ".join(f"river{(n * 37 + i * i) % 991} flows past town{(n * 11 + i) % 613}" for i in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: story(i) for i in range(1, 21)}
    texts |= {
        21: texts[1],
        22: f"{QUESTION} nobody in the village could say",
        # A made-up credential.
        23: texts[20][::-1] + " password = abcDEF123456",
        24: None,
        25: "",
        26: "you stupid worthless idiot you pathetic trash scum idiot moron",
    }
    rows = [(i, t, None, "a" if i % 3 else None, len(t or ""), 7, 7, 7, "x", 7) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[4], (None, story(99), "en", "b", 0, *[None] * 5)], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(26, 1), (2, 0), (3, 0), (2, None)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        out = str(tmp_path / name)
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
        seen[name] = docs
        if name != "mixing":
            assert docs.columns == columns

    def ids(name):
        return {r.doc_id for r in seen[name].select("doc_id").collect()}

    clean = {*range(1, 21), None}
    assert 26 not in ids("toxicity") and clean <= ids("toxicity")
    # Null and empty texts are copies of each other; the first stays.
    assert ids("toxicity") - ids("near_duplicates") == {21, 25}
    assert seen["near_duplicates"].where("doc_id = 5").count() == 1
    assert ids("near_duplicates") - ids("decontamination") == {22}
    assert ids("secrets") == ids("decontamination")
    text = seen["secrets"].where("doc_id = 23").first().text
    assert text.endswith("password = <secret>")
    assert seen["mixing"].count() > 0


def test_stages_accept_a_corpus_without_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
