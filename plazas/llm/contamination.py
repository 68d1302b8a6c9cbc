"""Find benchmark passages in documents with one Aho-Corasick automaton.

Both sides are reduced to words: letters in lower case, digits and characters
beyond ASCII; everything else separates. Every run of ``window`` consecutive
benchmark words is a pattern, and an item with fewer words is one pattern.
Distinct benchmark words are numbered, so a document becomes a string with one
symbol a word, and the automaton reads it once for all patterns. Word positions
are mapped back to character offsets of the original text.

Only the benchmark travels to the tasks. It is cut into blocks of bounded size
by hash; an ordinary benchmark is one block, and a larger one takes one scan of
the documents per block, whose findings are merged.

Defined results for odd rows: null text has no words and no hits; items with
null text or no word are never found; an item with a null id marks words but is
not listed; repeated items count once; an empty benchmark gives zero hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazas.session import cut_lineage

# Benchmark text that one automaton takes. Bounds what is sent to each task.
MAX_BLOCK_BYTES = 1_000_000

# Bytes of UTF-8 text: ASCII digits, letters (lowered) and all bytes of other characters stay.
WORD_BYTES = bytes(
    c if chr(c).isdigit() or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(128)
) + bytes(range(128, 256))
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def symbol(number: int) -> str:
    """One character for a word number, past the surrogate range that strings can't hold."""
    return chr(number + 1 if number + 1 < 0xD800 else number + 0x801)


class Patterns:
    """The automaton over all windows of one benchmark block."""

    def __init__(self, items: list[tuple[int | None, str]], window: int):
        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set] = {}
        for item_id, text in items:
            line = "".join(self.symbols.setdefault(w, symbol(len(self.symbols))) for w in words(text))
            for i in range(max(1, len(line) - window + 1) if line else 0):
                owners.setdefault(line[i : i + window], set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for pattern, ids in owners.items():
            self.automaton.add_word(pattern, (len(pattern), ids))
        self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, merged word ranges that lie inside a pattern, and the items found."""
        tokens = words(text)
        if self.empty or not tokens:
            return len(tokens), [], set()
        get = self.symbols.get
        ranges: list[tuple[int, int]] = []
        items: set = set()
        for last, (length, ids) in self.automaton.iter("".join([get(t, "\0") for t in tokens])):
            start, items = last - length + 1, items | ids
            while ranges and ranges[-1][1] >= start:
                start = min(start, ranges.pop()[0])
            ranges.append((start, last + 1))
        return len(tokens), ranges, items - {None}


HITS = "n_words long, ranges array<struct<first:long,last:long>>, spans array<struct<start:long,end:long>>, items array<long>"


def _scan_block(docs: DataFrame, items: list[tuple[int | None, str]], window: int, text_col: str) -> DataFrame:
    """``docs`` with the findings of one block in the struct column ``hit``."""
    sent = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf(HITS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        patterns = Patterns(sent.value, window)
        for texts in batches:
            out = []
            for text in texts:
                n, ranges, found = patterns.scan(text)
                spans = []
                if ranges:
                    at = np.array([m.span() for m in WORD.finditer(text)])
                    spans = [{"start": int(at[a, 0]), "end": int(at[b - 1, 1])} for a, b in ranges]
                out.append((n, [{"first": a, "last": b} for a, b in ranges], spans, sorted(found)))
            yield pd.DataFrame(out, columns=["n_words", "ranges", "spans", "items"])

    return docs.withColumn("hit", find(F.col(text_col)))


def _merged(pieces: str) -> str:
    """SQL for an array of ranges in order of their start, overlapping ones joined."""
    a, b = ("first", "last") if pieces == "ranges" else ("start", "end")
    return f"""aggregate(array_sort(flatten(collect_list(hit.{pieces}))), cast(array() as array<struct<{a}:bigint,{b}:bigint>>),
        (acc, x) -> if(size(acc) > 0 and element_at(acc, -1).{b} >= x.{a},
            concat(slice(acc, 1, size(acc) - 1), array(named_struct('{a}', element_at(acc, -1).{a}, '{b}', greatest(element_at(acc, -1).{b}, x.{b})))),
            concat(acc, array(x)))) as {pieces}"""


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, max_bytes: int) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark in blocks of about ``max_bytes``; one empty block if it has no text."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("words")).where("words is not null")
    size = items.agg(F.sum(F.octet_length("words") + 1)).first()[0] or 0
    n = -(-size // max_bytes) or 1
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("words"), F.lit(n)) == k) if n > 1 else items
        yield [tuple(row) for row in part.distinct().collect()]


def _with_key(rows: DataFrame) -> DataFrame:
    """``rows`` with a key in the column ``row`` that stays the same in every later scan."""
    return cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))


def _scan_blocks(rows: DataFrame, blocks: list[list[tuple[int | None, str]]], window: int, text_col: str) -> DataFrame:
    """Findings of all blocks together for each key in ``row``."""
    scans = [_scan_block(rows, items, window, text_col).select("row", "hit") for items in blocks]
    return reduce(DataFrame.union, scans).groupBy("row").agg(
        F.max("hit.n_words").alias("n_words"),
        F.expr(_merged("ranges")),
        F.expr(_merged("spans")),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit.items")))).alias("items"),
    )


def _hit_words() -> Column:
    return F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit``, ``items`` found and the ``spans`` of hit text.

    ``spans`` are character offsets into the original text, end exclusive.
    ``n_hit`` counts the words inside any occurrence of a pattern.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    blocks = list(_blocks(benchmark, item_col, item_text_col, max_block_bytes))
    if len(blocks) == 1:
        hits = _scan_block(rows, blocks[0], window, "body").select("id", "hit.*")
    else:
        rows = _with_key(rows)
        hits = rows.select("row", "id").join(_scan_blocks(rows, blocks, window, "body"), "row")
    return hits.select(F.col("id").alias(id_col), "n_words", _hit_words().alias("n_hit"), "items", "spans")


def contaminated(n_words: Column, n_hit: Column) -> Column:
    """A document is contaminated if hits cover at least a twentieth of its words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """The documents that are not contaminated, columns unchanged. Every row is judged by its own text."""
    blocks = list(_blocks(benchmark, "item_id", "text", max_block_bytes))
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    if len(blocks) == 1:
        found = _scan_block(whole, blocks[0], window, f"doc.{text_col}").select("doc", "hit.*")
        return found.where(~contaminated(F.col("n_words"), _hit_words())).select("doc.*")
    whole = _with_key(whole)
    hits = _scan_blocks(whole, blocks, window, f"doc.{text_col}")
    bad = hits.where(contaminated(F.col("n_words"), _hit_words())).select("row")
    return whole.join(bad, "row", "left_anti").select("doc.*")
