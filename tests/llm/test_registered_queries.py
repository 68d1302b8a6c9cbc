"""Results of the corpus queries, column by column, against plain Python over a small data folder."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from plazas.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}


def table(folder, name, *columns):
    rows = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pydict()
    return list(zip(*(rows[c] for c in columns), strict=True))


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def same(found, expected, *columns):
    assert Counter(tuple(r) for r in found.select(*columns).collect()) == Counter(expected)


# Made-up credentials: short values, chains, repeats, quotes, other alphabets and names that only look alike.
CREDENTIALS = [
    "password=hunter2hunter2 and Token : 'abcdefgh' but secret=short",
    "password=secret:hunter2hunter2 api-key=12345678 APIKEY=\"a/b+c_d.e=f-\"",
    f"AKIA{'A1' * 6} AKIA{'A1' * 5} xAKIA{'Z' * 40} {'0123456789abcdef' * 2} {'f' * 31} {'ab' * 40}G",
    "ñandú 😀 contraseña token=ñ token=12345678ñ ſecret=abcdefgh1 to\u212aen=abcdefgh1",
    f"secret={'0a' * 20}",
    "",
    None,
]


def test_secret_findings(spark, folder, tmp_path):
    made_up = [(-1 - i, text) for i, text in enumerate(CREDENTIALS)]
    docs = [*table(folder, "documents", "doc_id", "text"), *made_up]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc, text in docs:
        spans, counts = [], []
        for rank, (kind, (pattern, group, least)) in enumerate(SECRETS.items()):
            own = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text or "") if len(m[group]) >= least]
            counts.append(len(own))
            spans += own
        expected.append((doc, *counts, sha256(",".join(s for *_, s in sorted(spans)))))
    assert all(any(row[kind] for row in expected) for kind in (1, 2, 3))
    same(queries.secret_findings(spark, str(tmp_path)), expected, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")


def test_document_likelihoods(spark, folder):
    docs = [(doc, [*WORD.findall(ascii_lower(text)), " "], zlib.crc32(str(doc).encode()) % 7 == 2) for doc, text in table(folder, "documents", "doc_id", "text")]
    counts = Counter(w for _, words, held_out in docs if not held_out for w in words)
    total, distinct = sum(counts.values()), len(counts)
    expected = {}
    for doc, words, held_out in docs:
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        expected.setdefault((doc, held_out, len(words), sum(w in counts for w in words), total), []).append(base)
    found, unlike = queries.document_likelihoods(spark, folder).collect(), []
    for r in found:
        bases = expected[r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens]
        if not any(math.isclose(r.base_score, b, rel_tol=1e-9) for b in bases) or not r.score < 0:
            unlike.append(r)
    assert len(found) == len(docs) and not unlike
    # The network tells more of unseen texts than word counts do.
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_archived_pages(spark, folder):
    pages = [(page, (html or "").encode()) for page, html in table(folder, "pages", "page_id", "html")]
    last = {}
    for page, payload in pages:
        last[payload] = max(page, last.get(payload, page))
    expected = [
        (page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *(("response", None) if page == last[payload] else ("revisit", last[payload])))
        for page, payload in pages
    ]
    same(queries.archived_pages(spark, folder), expected, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def test_benchmark_contamination(spark, folder):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in table(folder, "benchmark", "item_id", "text"):
        words = word.findall(ascii_lower(text))
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at : at + 13]), set()).add(str(item))
    sizes, expected = {len(w) for w in windows}, []
    for doc, text in table(folder, "documents", "doc_id", "text"):
        words, hit, items = word.findall(ascii_lower(text)), set(), set()
        for n in sizes:
            for at in range(len(words) - n + 1):
                if (found := windows.get(tuple(words[at : at + n]))) is not None:
                    hit.update(range(at, at + n))
                    items |= found
        expected.append((doc, len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words)))
    assert {r[-1] for r in expected} == {True, False}
    same(queries.benchmark_contamination(spark, folder), expected, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def test_source_mix(spark, folder):
    docs = [(doc, source, len(WORD.findall(text or ""))) for doc, source, text in table(folder, "documents", "doc_id", "source", "text")]
    sizes = Counter()
    for _, source, size in docs:
        sizes[source] += size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, left = {s: 1 + i % 3 for i, s in enumerate(order)}, {}, sum(sizes.values())
    while True:
        open_sources = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = [s for s in open_sources if share[s] > 3 * sizes[s]]
        if not full:
            break
        target |= {s: 3 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
    target |= share
    found = queries.source_mix(spark, folder).collect()
    assert Counter((r.doc_id, r.source, r["size"], r.source_size) for r in found) == Counter((d, s, n, sizes[s]) for d, s, n in docs)
    taken = Counter()
    for r in found:
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= max(50, 0.02 * target[s]) for s in order)
