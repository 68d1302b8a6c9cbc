"""Postings of one job repeated on several portals under different ids.

Two postings are near-identical when they share country and state, were
published at most a day apart, and at least two thirds of the words of both
titles together are common to both. Case, accents, word order and spacing do
not matter.

Postings with equal place, date and title words have one wording. Wordings are
compared within a place and a span of a month that also holds the first day of
the next span, so each pair meets somewhere and links never leave their task: a
span gives one row per wording or posting, however many pairs are alike in it.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazas.functions.text import fold_latin, matching_name
from plazas.operators.components import components
from plazas.session import stored

SPAN_DAYS = 30
# Up to so many wordings are all compared with each other; more only if they share a rare word.
ALL_PAIRS = 500
# Wordings compared with all later ones at a time, and pairs held in memory for it.
ROWS, BLOCK = 256, 4_000_000


def title_word_set(title: Column) -> Column:
    """Sorted distinct runs of letters and digits, lower case and without accents."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(fold_latin(title)), F.lit(r"[\p{L}\p{Nd}]+"), 0)))


def with_wording(postings: DataFrame) -> DataFrame:
    """The postings that can match others, with ``place``, ``day``, ``words`` (joined by spaces) and a ``wording`` digest of the three.

    Rows without country, state, publication date or any title word are left out.
    """
    keyed = postings.withColumns(
        {
            "place": F.struct(matching_name(F.col("country")).alias("country"), matching_name(F.col("state")).alias("state")),
            "day": F.col("posted_at").cast("date"),
            "words": F.array_join(title_word_set(F.col("title")), " "),
        }
    )
    return keyed.where("country IS NOT NULL AND state IS NOT NULL AND day IS NOT NULL AND words <> ''").withColumn("wording", wording_digest())


def wording_digest() -> Column:
    return F.sha2(F.to_json(F.struct("place", "day", F.split("words", " ").alias("words"))), 256)


def short_id(digest: Column) -> Column:
    """The first 64 bits of a hexadecimal digest as a long, in the order of the digests."""
    return (F.conv(F.substring(digest, 1, 16), 16, 10).cast("decimal(20,0)") - F.lit(str(2**63)).cast("decimal(20,0)")).cast("long")


def by_span(postings: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every posting, with its day's number, once for each ``span`` of its ``place`` that holds it."""
    day = F.unix_date("day")
    span = F.floor(day / SPAN_DAYS)
    spans = F.when(F.pmod(day, F.lit(SPAN_DAYS)) == 0, F.array(span - 1, span)).otherwise(F.array(span))
    return postings.select(F.xxhash64("place").alias("place"), F.explode(spans).alias("span"), day.alias("day"), "words", *columns)


def near_pairs(words: list[str], days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all near-identical pairs of one place's wordings, which are sorted by day; a pair may come more than once.

    Two sets agree in two thirds of their words if at most a fifth of their sizes'
    sum stands in only one of them. Then the first n - ceil(2n/3) + 1 words of
    each, in any common order, also have one in common.
    """
    sets = [w.split(" ") for w in words]
    size = np.fromiter(map(len, sets), np.int32, len(sets))
    codes, names = pd.factorize(np.array(list(chain.from_iterable(sets)), dtype=object))
    # Rare words get the small codes.
    codes = np.argsort(np.argsort(np.bincount(codes), kind="stable"))[codes]
    owner = np.repeat(np.arange(len(sets)), size)
    bits = np.zeros((len(sets), len(names) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, codes // 64), np.uint64(1) << (codes % 64).astype(np.uint64))
    rough = np.bitwise_or.reduce(bits, axis=1)
    lists = [np.arange(len(sets))]
    if len(sets) > ALL_PAIRS:
        order = np.lexsort((codes, owner))
        place = np.arange(len(codes)) - np.repeat(np.cumsum(size) - size, size)
        rarest = order[place < (size - (2 * size + 2) // 3 + 1)[owner]]
        rarest = rarest[np.argsort(codes[rarest], kind="stable")]
        lists = np.split(owner[rarest], np.flatnonzero(np.diff(codes[rarest])) + 1)
    found = []
    for members in lists:
        step = max(1, min(ROWS, BLOCK // len(members)))
        for start in range(0, len(members), step):
            rows = members[start : start + step]
            later = members[start : np.searchsorted(days[members], days[rows[-1]] + 1, "right")]
            # Folded to 64 bits, sets differ in no more bits than in full.
            a, b = np.nonzero(np.bitwise_count(rough[rows, None] ^ rough[later]) <= (size[rows, None] + size[later]) // 5)
            a, b = rows[a], later[b]
            close = (a < b) & (np.abs(days[a] - days[b]) <= 1)
            a, b = a[close], b[close]
            alike = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64) <= (size[a] + size[b]) // 5
            found.append((a[alike], b[alike]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def linked_wordings(postings: pd.DataFrame) -> pd.DataFrame:
    """Every ``wording`` of one span, with the smallest one that links connect it to there as ``root``."""
    wordings = postings.drop_duplicates("wording").sort_values("day")
    ids = wordings["wording"].to_numpy()
    order = np.argsort(ids)
    rank = np.argsort(order)
    a, b = (rank[x] for x in near_pairs(wordings["words"].tolist(), wordings["day"].to_numpy()))
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"wording": ids[order], "root": ids[order][root]})


def offered_elsewhere(postings: pd.DataFrame) -> pd.DataFrame:
    """The postings of one span that have a near-identical one under another id on other portals, with these portals."""
    postings = postings.sort_values("day")
    row, wording = pd.factorize(postings["wording"])
    wordings = postings.drop_duplicates("wording")
    a, b = near_pairs(wordings["words"].tolist(), wordings["day"].to_numpy())
    portal, portals = pd.factorize(postings["portal"])
    ids = postings["vacancy_id"].to_numpy()
    # The least and greatest id on a portal tell whether it holds an id other than a given one.
    limits = np.iinfo(np.int64)
    low, high = np.full((len(portals), len(wording)), limits.max), np.full((len(portals), len(wording)), limits.min)
    elsewhere = np.zeros((len(portals), len(ids)), bool)
    for p in range(len(portals)):
        here = portal == p
        np.minimum.at(low[p], row[here], ids[here])
        np.maximum.at(high[p], row[here], ids[here])
        near_low, near_high = low[p].copy(), high[p].copy()
        for x, y in ((a, b), (b, a)):
            np.minimum.at(near_low, x, low[p][y])
            np.maximum.at(near_high, x, high[p][y])
        least, most = near_low[row], near_high[row]
        elsewhere[p] = ~here & (least <= most) & ((least != ids) | (most != ids))
    some = np.flatnonzero(elsewhere.any(axis=0))
    others = [[portals[p] for p in np.flatnonzero(elsewhere[:, i])] for i in some]
    return pd.DataFrame({"vacancy_id": ids[some], "portal": postings["portal"].to_numpy()[some], "others": pd.Series(others, dtype=object)})


def cross_portal_reposts(raw: DataFrame) -> DataFrame:
    """One row per posting in a group seen on at least two portals under at least two ids.

    A group holds all postings that near-identical ones connect, so a job
    reposted day after day stays one group. Columns: repost_group, vacancy_id,
    portal, country, state, posted_on, title, plus the group's id and portal
    counts. Repeated deliveries of a posting are one row.
    """
    columns = ("wording", "place", "day", "words", "vacancy_id", "portal", "country", "state", "title")
    postings = stored(with_wording(raw).withColumn("wording", short_id(F.col("wording"))).select(*columns))
    linked = stored(by_span(postings, "wording").groupBy("place", "span").applyInPandas(linked_wordings, "wording long, root long"))
    # A wording on the first day of a span also stands in the span before and ties the two together.
    roots = linked.groupBy("wording").agg(F.min("root").alias("root"), F.max("root").alias("b"))
    joined = components(roots.where("root <> b").select(F.col("root").alias("a"), "b")).toDF("root", "top")
    roots = stored(roots.join(joined, "root", "left").select("wording", F.coalesce("top", "root").alias("root")))
    groups = (
        postings.join(roots, "wording")
        .groupBy("root")
        .agg(
            F.countDistinct("vacancy_id").alias("group_ids"),
            F.countDistinct("portal").alias("group_portals"),
            F.max(F.when(F.col("wording") == F.col("root"), wording_digest())).alias("repost_group"),
        )
        .where("group_ids >= 2 AND group_portals >= 2")
    )
    chosen = roots.join(groups, "root").drop("root")
    once = postings.groupBy("wording", "vacancy_id", "portal").agg(*(F.min(c).alias(c) for c in ("country", "state", "day", "title")))
    return once.join(chosen, "wording").select(
        "repost_group", "vacancy_id", "portal", "country", "state", F.col("day").alias("posted_on"), "title", "group_ids", "group_portals"
    )


def portal_overlap(raw: DataFrame) -> DataFrame:
    """Per ordered pair of portals: the postings of the first, and how many the other also offers.

    A posting is also on the other portal when a near-identical one stands
    there under another id.
    """
    known = with_wording(raw.where("portal IS NOT NULL AND vacancy_id IS NOT NULL")).withColumn("wording", short_id(F.col("wording")))
    found = by_span(known, "wording", "vacancy_id", "portal").groupBy("place", "span").applyInPandas(
        offered_elsewhere, "vacancy_id long, portal string, others array<string>"
    )
    shared = (
        found.groupBy("portal", "vacancy_id")
        .agg(F.array_distinct(F.flatten(F.collect_set("others"))).alias("others"))
        .select("portal", F.explode("others").alias("other_portal"))
        .groupBy("portal", "other_portal")
        .agg(F.count("*").alias("found"))
    )
    totals = raw.where("portal IS NOT NULL").groupBy("portal").agg(F.countDistinct("vacancy_id").alias("postings"))
    portals = totals.agg(F.collect_list(F.struct("portal", "postings")).alias("portals"))
    grid = portals.select("portals", F.inline("portals")).select("portal", "postings", F.explode("portals.portal").alias("other_portal"))
    also = F.coalesce("found", F.lit(0)).cast("long")
    return (
        grid.where("portal <> other_portal")
        .join(shared, ["portal", "other_portal"], "left")
        .select("portal", "other_portal", "postings", also.alias("also_on_other"), (also / F.col("postings")).alias("share"))
    )
