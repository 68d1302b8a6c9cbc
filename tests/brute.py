"""Plain-Python versions of the reports, written straight from their definitions.

They loop over rows one by one, with no Spark, and serve as the independent
answer the Spark jobs are compared with on small tables.
"""

from __future__ import annotations

import itertools
import json
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import regex

LEVELS = ["Primaria", "Secundaria", "Bachillerato", "Tecnica", "Practicas", "Licenciatura", "Ingenieria", "Maestria"]
PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")
WORD = regex.compile(
    r"[\p{L}\p{M}\p{N}_]+(?:(?:(?<=\p{L})[.'](?=\p{L})|(?<=\p{N})[.,](?=\p{N}))[\p{L}\p{M}\p{N}_]+)*"
)


def isnull(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or v is pd.NaT


def rows(df: pd.DataFrame) -> list[dict]:
    out = []
    for rec in df.to_dict("records"):
        out.append({k: (None if isnull(v) else v) for k, v in rec.items()})
    return out


def fold(s: str) -> str:
    nfd = unicodedata.normalize("NFD", s)
    return unicodedata.normalize("NFC", regex.sub(r"(?<=[A-Za-z])\p{Mn}+", "", nfd))


def normalize_education(a, b, rules) -> str:
    text = f"{'NA' if a is None else a} {'NA' if b is None else b}"
    text = fold(text)
    text = regex.sub(r"[^\p{L}\p{Nd}]", " ", text)
    text = text.replace("C ", "")
    text = re.sub(" +", " ", text.strip(" "))
    for pattern, replacement in rules:
        text = text.replace(pattern, replacement)
    return ",".join(dict.fromkeys(text.split(" ")))


def levels_of(education: str) -> list[str]:
    return [lv for lv in LEVELS if lv in education] + ["Todos"]


def salary(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not PLAIN.fullmatch(t):
        return None
    d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 16 else None


def experience(v):
    if v is None:
        return None
    t = v.strip(" ")
    return Decimal(t) if PLAIN.fullmatch(t) else None


def half_even(d: Decimal, places: int) -> float:
    return float(d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


def mean_salary(items) -> float | None:
    mids = [(lo + hi) for lo, hi in items]
    if not mids:
        return None
    return half_even(sum(mids) / (2 * len(mids)), 2)


def mean_exp(values) -> float | None:
    if not values:
        return None
    return half_even(sum(values) / len(values), 1)


def mentions(field):
    if field is None or field == "NA":
        return []
    return field.split(" ")


def basket(field):
    if field is None:
        return []
    t = field.strip(" ")
    if t == "":
        return None
    pieces = re.split("[ ,]", t)
    if pieces[-1] == "":
        pieces = pieces[:-1]
    return sorted(set(pieces))


def month(ts):
    if ts is None:
        return None
    return pd.Timestamp(ts).date().replace(day=1)


def stop_pattern(words):
    words = sorted(set(words), key=lambda w: (-len(w), w))
    return regex.compile(r"\b(?:" + "|".join(regex.escape(w) for w in words) + r")\b", regex.V1)


def title_words(title, stop):
    if title is None:
        return None
    cleaned = stop.sub("", title)
    return WORD.findall(cleaned.lower())


def trigrams(words):
    if not words or len(words) < 3:
        return []
    return [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]


def rank_top(groups: dict, k: int):
    """groups: key -> {item: count}; yields (key, item, count, rank) with rank <= k."""
    for key, counts in groups.items():
        values = sorted(counts.values(), reverse=True)
        for item, c in counts.items():
            rank = 1 + sum(1 for v in values if v > c)
            if rank <= k:
                yield key, item, c, rank


def resolve(catalog_rows):
    names = sorted({r["program"] for r in catalog_rows})
    out = []
    for p in names:
        pat = re.compile(p)
        for r in catalog_rows:
            if pat.search(r["program"]):
                out.append({"program": p, "program_code": r["program_code"], "track_code": r["track_code"], "track": r["track"]})
    return out


def scan_tracks(text, codes):
    if text is None:
        return []
    codes = sorted(set(codes), key=len, reverse=True)
    out, i = [], 0
    while i < len(text):
        for c in codes:
            if text.startswith(c, i):
                out.append(c)
                i += len(c)
                break
        else:
            i += 1
    return out


def program_slice(vac_rows, catalog_rows, country="Mexico"):
    res = resolve(catalog_rows)
    by_p = defaultdict(lambda: (set(), {}))
    for r in res:
        by_p[r["program"]][0].add(r["program_code"])
        by_p[r["program"]][1][r["track_code"]] = r["track"]
    out = []
    for v in vac_rows:
        if country is not None and v["country"] != country:
            continue
        for p, (codes, tracks) in by_p.items():
            if v["program_codes"] is None or not any(c in v["program_codes"] for c in codes):
                continue
            for code in scan_tracks(v["track_codes"], tracks.keys()):
                out.append({**v, "program": p, "track": tracks[code]})
    return out


def membership(vac_rows, catalog_rows):
    res = resolve(catalog_rows)
    by_p = defaultdict(lambda: (set(), {}))
    for r in res:
        by_p[r["program"]][0].add(r["program_code"])
        by_p[r["program"]][1][r["track_code"]] = r["track"]
    for v in vac_rows:
        for p, (codes, tracks) in by_p.items():
            if v["program_codes"] is not None and any(c in v["program_codes"] for c in codes):
                yield p, v, len(scan_tracks(v["track_codes"], tracks.keys())) > 0


def rules(baskets, anchors, min_support=0.0001, min_confidence=0.0005, max_len=9):
    anchors = set(anchors)
    n = len(baskets)
    sets = [set(b) for b in baskets]
    present = sorted({a for b in sets for a in b if a in anchors})
    consequents = sorted({y for b in sets for y in b if y not in anchors})
    out = []
    for size in range(0, min(max_len, len(present)) + 1):
        for ante in itertools.combinations(present, size):
            a = set(ante)
            n_a = sum(1 for b in sets if a <= b)
            if n_a == 0:
                continue
            for y in consequents:
                count = sum(1 for b in sets if a <= b and y in b)
                if count < 1:
                    continue
                n_y = sum(1 for b in sets if y in b)
                support, confidence = count / n, count / n_a
                if support >= min_support and confidence >= min_confidence:
                    out.append((list(ante), y, count, support, n_a / n, confidence, confidence / (n_y / n)))
    return out


def parse_feed_message(payload):
    """(reason, fields) of one feed payload."""
    try:
        obj = json.loads(payload) if payload else None
    except (ValueError, RecursionError):
        obj = None
    if not isinstance(obj, dict):
        return "not_json", None
    vid = obj.get("ID")
    if isinstance(vid, bool) or vid is None:
        return "bad_id", None
    if isinstance(vid, int):
        ok = vid >= 0
    elif isinstance(vid, str):
        ok = vid.isascii() and vid.isdigit()
    else:
        ok = False
    if not ok or int(vid) >= 2**63:
        return "bad_id", None
    return None, obj


def feed_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def feed_date(v):
    t = feed_text(v)
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", t):
        return None
    try:
        return pd.Timestamp(t[:10]).date()
    except ValueError:
        return None


def to_decimal_or_none(v):
    try:
        return Decimal(v)
    except (InvalidOperation, TypeError):
        return None


def count_by(items) -> Counter:
    return Counter(items)


def apriori(baskets: list[set], min_support: float) -> dict[tuple, int]:
    """Classic Apriori: join frequent (k-1)-sets, prune by their subsets, count by scanning."""
    n = len(baskets)
    counts = Counter(i for b in baskets for i in b)
    level = {(i,): c for i, c in counts.items() if c / n >= min_support}
    found = dict(level)
    k = 2
    while level:
        prev = sorted(level)
        candidates = set()
        for a, b in itertools.combinations(prev, 2):
            if a[:-1] == b[:-1]:
                cand = tuple(sorted(set(a) | set(b)))
                if all(sub in level for sub in itertools.combinations(cand, k - 1)):
                    candidates.add(cand)
        level = {}
        for cand in candidates:
            c = sum(1 for b in baskets if b.issuperset(cand))
            if c / n >= min_support:
                level[cand] = c
        found.update(level)
        k += 1
    return found
