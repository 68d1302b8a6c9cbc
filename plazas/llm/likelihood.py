"""Log-likelihood of whole documents under a recurrent language model and a unigram base.

Word counts come from every learning document. Frequent words are numbered and
sent to the tasks, where a gated recurrent network (see ``recurrent``) scores
each document from its first to its last word. Words outside that bounded
vocabulary meet their counts in a join.

The network is trained on every learning document. In each round, tasks train
copies of the shared weights on their own documents, and the mean of the copies,
weighted by words read, is what the next round starts from. Copies that drift far
apart have no useful mean, so the first pass is made in rounds that grow from a
small share of the documents to half of them.

A document is its lower-cased words and one end mark. A word of the network's
open class has the class's probability times its share ``(count + 1) / (all such
counts + distinct such words + 1)``, so unseen words have a probability too.

Defined results for odd rows: null text is one end mark; rows with a null id are
scored like others; equal rows are scored each; without learning documents all
words are unseen.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazas.llm.recurrent import PASSES, GatedModel
from plazas.session import cut_lineage

# The end mark; no word is empty.
END = b""
# Words that the network tells apart, and words whose counts travel to the tasks.
KNOWN_WORDS = 4_096
SENT_WORDS = 200_000
# Shares of the documents that rounds of the first pass are made of; a power of two.
SHARES = 64
# Words that a task trains on at a time, and slices in which weights are summed.
TRAIN_WORDS = 4_000_000
SLICES = 32
# Words a task gathers before it hands their counts on.
COUNT_WORDS = 4_000_000
# Text, in bytes, that is split into words at once; a longer document is split by itself.
SPLIT_BYTES = 8_000_000


def tokens(texts: pa.Array | pd.Series) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Lower-cased words of some texts at a time, an end mark after each text, and where each text begins, with the total at last."""
    texts = pc.fill_null(pa.array(texts, pa.string(), from_pandas=True), "")
    part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SPLIT_BYTES
    for at, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]):
        # Splitting after a last space gives an empty string, the end mark; a first space would give another.
        spaced = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(pc.ascii_lower(texts[at:end]), "", " "))
        words = pc.ascii_split_whitespace(spaced)
        yield words.flatten().cast(pa.binary()), words.offsets.to_numpy()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word and the end mark occur: ``word`` (UTF-8 bytes), ``n``."""

    def counted(words: list[pa.Array]) -> pa.RecordBatch:
        found = pc.value_counts(pa.chunked_array(words, pa.binary()))
        return pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for words, _ in tokens(batch["body"]):
                waiting.append(words)
                size += len(words)
                if size > COUNT_WORDS:
                    yield counted(waiting)
                    waiting, size = [], 0
        yield counted(waiting)

    partial = docs.select(F.col(text_col).cast("string").alias("body")).mapInArrow(count, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Sent words in order of frequency with their counts, and totals over all words."""

    words: list[bytes]
    counts: np.ndarray
    all_tokens: int
    all_words: int

    @property
    def open_total(self) -> int:
        """Counts and number of words in the open class, and one for all unseen words."""
        known = min(KNOWN_WORDS, len(self.words))
        return self.all_tokens - int(self.counts[:known].sum()) + self.all_words - known + 1


def vocabulary(counts: DataFrame, sent: int = SENT_WORDS) -> Vocabulary:
    """The most frequent words, at most ``sent``: all that occur more often than some count."""
    levels = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.col("n").desc()).collect()
    least, taken = 1 << 62, 0
    for level in levels:
        if taken + level.words > sent:
            break
        least, taken = level.n, taken + level.words
    rows = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    return Vocabulary(
        [bytes(w) for w in rows["word"]], rows["n"].to_numpy(np.int64), sum(r.n * r.words for r in levels), sum(r.words for r in levels)
    )


def numbered(learning: DataFrame, words: Vocabulary, text_col: str = "text") -> DataFrame:
    """Each text as ``words``, its 16-bit word numbers, and the ``share`` of the documents it belongs to."""
    known = min(KNOWN_WORDS, len(words.words))
    sent = learning.sparkSession.sparkContext.broadcast(words.words[:known])

    @F.pandas_udf("binary")
    def numbers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = pa.array(sent.value, pa.binary())
        for found, edges in chain.from_iterable(map(tokens, batches)):
            ids = pc.fill_null(pc.index_in(found, vocab), known).to_numpy().astype(np.uint16)
            yield pd.Series([ids[a:b].tobytes() for a, b in pairwise(edges)], dtype=object)

    coded = learning.select(numbers(F.col(text_col)).alias("words"))
    return coded.withColumn("share", F.pmod(F.xxhash64("words"), F.lit(SHARES)).cast("int"))


def _round(docs: DataFrame, model: GatedModel, start: int) -> None:
    """Train copies of ``model`` on all ``docs``, one a task, and give it their mean weights."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        first = np.array([start], np.uint16)
        waiting, size = [first], 0
        for batch in batches:
            for words in batch["words"]:
                waiting.append(np.frombuffer(words, np.uint16))
                size += len(waiting[-1])
                if size > TRAIN_WORDS:
                    yield np.concatenate(waiting)
                    waiting, size = [first], 0
        yield np.concatenate(waiting)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = copy.deepcopy(sent.value)
        read = own.fit(sequences(batches))
        if read:
            flat = np.concatenate([w.ravel() for w in own.weights.values()]).astype(np.float64) * read
            yield pd.DataFrame({"slice": range(SLICES), "n": read, "total": [part.tobytes() for part in np.array_split(flat, SLICES)]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part) for part in parts["total"])
        return pd.DataFrame({"slice": parts["slice"][:1], "n": parts["n"].sum(), "total": [total.tobytes()]})

    schema = "slice int, n long, total binary"
    # As many copies as tasks run at once: more would only add weights to send.
    copies = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism).mapInPandas(fit, schema)
    sums = sorted(copies.groupBy("slice").applyInPandas(add, schema).collect())
    if sums:
        model.words_read += sums[0].n
        flat, at = np.concatenate([np.frombuffer(s.total) / s.n for s in sums]), 0
        for name, old in model.weights.items():
            model.weights[name] = flat[at : at + old.size].reshape(old.shape).astype(np.float32)
            at += old.size
    sent.unpersist()


def train(learning: DataFrame, words: Vocabulary, text_col: str = "text") -> GatedModel:
    """The network, fitted on all texts of ``learning``."""
    known = min(KNOWN_WORDS, len(words.words))
    model = GatedModel(known)
    start = words.words.index(END) if END in words.words[:known] else known
    docs = cut_lineage(numbered(learning, words, text_col))
    edges = [0, *(2**i for i in range(SHARES.bit_length()))]
    for low, high in pairwise(edges):
        _round(docs.where(F.col("share").between(low, high - 1)), model, start)
    for _ in range(PASSES - 1):
        _round(docs, model, start)
    return model


def _score(docs: DataFrame, words: Vocabulary, model: GatedModel) -> DataFrame:
    """Per row: word numbers scored, all but the words that were not sent, which are listed in ``rare``."""
    sent = docs.sparkSession.sparkContext.broadcast((words.words, words.counts, model))

    @F.pandas_udf("n_tokens long, known long, n_open long, logs double, open_logs double, rare array<binary>, network double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocab, counts, net = sent.value
        start = min(vocab.index(END) if END in vocab else net.known, net.known)
        vocab = pa.array(vocab, pa.binary())
        logs = np.append(np.log10(counts + 1.0), 0.0)
        for found, edges in chain.from_iterable(map(tokens, batches)):
            ids = pc.fill_null(pc.index_in(found, vocab), -1).to_numpy()
            missing, value = ids < 0, logs[ids]
            is_open = missing | (ids >= net.known)
            # Every text has an end mark, so none of these sums is over nothing.
            parts = {"known": ~missing, "n_open": is_open, "logs": value, "open_logs": value * is_open}
            out = pd.DataFrame({k: np.add.reduceat(v, edges[:-1], dtype=float if v.dtype == float else int) for k, v in parts.items()})
            out.insert(0, "n_tokens", np.diff(edges))
            rare, ends = found.filter(pa.array(missing)).to_pylist(), np.append(0, np.cumsum(missing))[edges]
            out["rare"] = [rare[a:b] for a, b in pairwise(ends)]
            told = np.where(is_open, net.known, ids)
            out["network"] = net.score([told[a:b] for a, b in pairwise(edges)], start) / np.log(10)
            yield out

    return docs.select("id", scored(F.col("body")).alias("s")).select("id", "s.*")


def log_likelihoods(docs: DataFrame, learning: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document of ``docs``: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text. ``learning`` are the
    documents that word counts and the network are learned from.
    """
    counts = cut_lineage(word_counts(learning, text_col))
    words = vocabulary(counts)
    model = train(learning, words, text_col)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    scored = cut_lineage(_score(rows, words, model).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    extra = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    full = scored.join(extra, "row", "left")
    more = F.coalesce("more_logs", F.lit(0.0))
    return full.select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(words.all_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(words.all_tokens + words.all_words + 1))).alias("base_score"),
        (F.col("network") + F.col("open_logs") + more - F.col("n_open") * float(np.log10(words.open_total))).alias("score"),
    )
