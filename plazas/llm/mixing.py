"""Mix sources to target weights by a hypergeometric splitting tree.

A source is one long stream of words: its documents in hashed order. The stream
is cut into blocks, and the target says how many blocks the mix draws from it,
first whole passes, then a permuted part of another pass. A binary tree deals
these quotas out to the output shards: each node splits its blocks in half, and
the number that each source sends left is drawn from the multivariate
hypergeometric distribution, as if all blocks were shuffled together. Quotas
stay exact at every node, and no task ever sees more than one node's counts.
Each shard then owns its own blocks and orders them by hash.

Everything is DataFrame expressions, seeded by hashes, so reruns agree.

Defined results for odd rows: null or blank text has size zero and is never
drawn; rows with a null source form a source of their own; equal rows are drawn
each on their own; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plazas.llm.columns import let
from plazas.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# No source is repeated more often than this.
MAX_REPEATS = 3
# Words in a block, and the least number of blocks in a source, so that small
# sources also meet their targets closely.
BLOCK_WORDS = 4096
MIN_BLOCKS = 200
# Blocks in an output shard: some 16 million words.
SHARD_BLOCKS = 4096
# Documents of a source whose running sum one task takes.
RUN_DOCS = 10_000
# A prime beyond any number of blocks: stepping by it visits every block once.
STRIDE = 2_147_483_647


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def hypergeometric(pool: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items from ``pool`` are ``marked``, as the quantile at ``chance``.

    Sums the distribution's terms over nine standard deviations to either side
    of the mean, each term from the one before.
    """
    mean = drawn * marked / F.greatest(pool, F.lit(1))
    spread = 9 * F.sqrt(mean * (1 - marked / F.greatest(pool, F.lit(1)))) + 9
    low = F.greatest(F.lit(0), drawn + marked - pool, F.floor(mean - spread)).cast("long")
    high = F.least(drawn, marked, F.ceil(mean + spread)).cast("long")
    case = F.struct(
        low.alias("low"), high.alias("high"), pool.alias("pool"), marked.alias("marked"), drawn.alias("drawn"), chance.alias("chance")
    )

    def quantile(c: Column) -> Column:
        values = F.sequence(c["low"], c["high"])

        def next_weight(s: Column, k: Column) -> Column:
            up = (c["marked"] - k) * (c["drawn"] - k).cast("double")
            return s["weight"] * up / ((k + 1) * (c["pool"] - c["marked"] - c["drawn"] + k + 1).cast("double"))

        total = F.aggregate(
            values,
            F.struct(F.lit(1e-30).alias("weight"), F.lit(0.0).alias("sum")),
            lambda s, k: F.struct(next_weight(s, k).alias("weight"), (s["sum"] + s["weight"]).alias("sum")),
        )["sum"]
        start = F.struct(F.lit(1e-30).alias("weight"), (c["chance"] * total).alias("left"), c["low"].alias("value"))
        return F.aggregate(
            values,
            start,
            lambda s, k: F.struct(
                next_weight(s, k).alias("weight"),
                (s["left"] - s["weight"]).alias("left"),
                F.when(s["left"] >= s["weight"], F.least(k + 1, c["high"])).otherwise(s["value"]).alias("value"),
            ),
        )["value"]

    return let(case, quantile)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: ``source_size``, ``docs`` and the ``target`` number of words.

    Sources in order of their names weigh 1, 2, 3, 1, ... and share all words; a
    target stops at ``MAX_REPEATS`` times its source, and what it can't take is
    shared again by weight. That is solved in one pass over the sources in
    order of their limit per weight: those below the common level are full.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * MAX_REPEATS
    weighed = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("limit", limit)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    open_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = open_words / F.sum("weight").over(after)
    levelled = weighed.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("weight") * F.col("level"))
    # Past the first source that is not full the running level only falls, so the largest is the common one.
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit").cast("double")).otherwise(F.col("weight") * common)
    return levelled.select("source", "docs", "source_size", target.alias("target"))


def stream_places(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Adds ``start``, the place of each document's first word in its source's stream.

    Running sums are taken in runs of bounded length, whose totals are summed
    before, so a source of any size is spread over many tasks.
    """
    order = uniform(F.lit(seed), F.col("id"), F.col("size"))
    rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("order", order)
    rows = rows.withColumn("run", F.floor(F.col("order") * F.ceil(F.col("docs") / RUN_DOCS)))
    runs = rows.groupBy("source", "run").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("source").alias("of"), F.col("run").alias("of_run"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    in_order = Window.partitionBy("source", "run").orderBy("order", "id", "size")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0))).withColumn("nth", F.row_number().over(in_order))
    rows = rows.join(runs, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("of_run")))
    return rows.withColumn("start", F.col("base") + F.col("inside")).drop("of", "of_run", "base", "inside", "run", "order", "docs")


def split_quotas(sources: DataFrame, seed: int, shard_blocks: int) -> DataFrame:
    """Deal each source's ``quota`` of draws out to shards: ``source_no``, ``draw``, ``shard``.

    Draws of a source are numbered from zero; a node of the tree holds a stretch
    of them per source, and its left child gets the first part of each.
    """
    total = sources.agg(F.sum("quota")).first()[0] or 0
    depth = max(0, -(-total // shard_blocks) - 1).bit_length()
    stretch = F.struct("source_no", F.lit(0).cast("long").alias("first"), F.col("quota").alias("n"))
    nodes = sources.where("quota > 0").agg(F.array_sort(F.collect_list(stretch)).alias("parts")).select(F.lit(0).cast("long").alias("node"), "parts")
    for level in range(depth):
        pool = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n"])

        def left_counts(pool: Column, level: int = level) -> Column:
            start = F.struct(
                pool.alias("pool"), F.floor(pool / 2).cast("long").alias("draws"), F.array().cast("array<bigint>").alias("taken")
            )

            def step(s: Column, p: Column) -> Column:
                chance = uniform(F.lit(seed), F.lit(level), F.col("node"), p["source_no"])
                count = hypergeometric(s["pool"], p["n"], s["draws"], chance)
                return let(
                    count,
                    lambda x: F.struct(
                        (s["pool"] - p["n"]).alias("pool"), (s["draws"] - x).alias("draws"), F.array_append(s["taken"], x).alias("taken")
                    ),
                )

            return F.aggregate("parts", start, step)["taken"]

        nodes = nodes.withColumn("taken", let(pool, left_counts))
        pairs = F.arrays_zip("parts", "taken")

        def child(side: int, pairs: Column = pairs) -> Column:
            def cut(z: Column) -> Column:
                p, x = z["parts"], z["taken"]
                first = p["first"] + x if side else p["first"]
                n = p["n"] - x if side else x
                return F.struct(p["source_no"].alias("source_no"), first.alias("first"), n.alias("n"))

            return F.struct((F.col("node") * 2 + side).alias("node"), F.filter(F.transform(pairs, cut), lambda p: p["n"] > 0).alias("parts"))

        nodes = nodes.select(F.explode(F.array(child(0), child(1))).alias("c")).select("c.*")
        if level % 6 == 5:
            nodes = nodes.repartition("node")
    owned = nodes.select(F.col("node").alias("shard"), F.explode("parts").alias("p"))
    return owned.select("shard", "p.source_no", F.explode(F.sequence(F.col("p.first"), F.col("p.first") + F.col("p.n") - 1)).alias("draw"))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
) -> DataFrame:
    """The mix as word ranges of documents.

    One row per range: ``id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``start`` (the document's place in its source), the ``shard``
    and ``draw`` that own the range, ``place`` (its order in the shard),
    ``first_word`` and ``words``. A document that no shard draws has one row
    with a null shard and no words.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")))
    words = F.col("source_size")
    number = F.greatest(F.ceil(words / block_words), F.least(words, F.lit(MIN_BLOCKS)))
    # Blocks differ by one word at most: the first ``longer`` ones have ``length`` + 1 words, the others ``length``.
    sources = cut_lineage(
        source_targets(sizes)
        .withColumn("blocks", number.cast("long"))
        .withColumn("length", F.when(words > 0, F.floor(words / F.col("blocks"))).otherwise(1))
        .withColumn("longer", words - F.col("length") * F.col("blocks"))
        .withColumn("quota", F.when(words > 0, F.round(F.col("target") / words * F.col("blocks"))).otherwise(0).cast("long"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    )
    draws = split_quotas(sources, seed, shard_blocks).join(sources.select("source_no", "blocks"), "source_no")
    turn = F.floor(F.col("draw") / F.col("blocks"))
    shift = F.pmod(F.xxhash64(F.lit(seed), "source_no", turn), F.col("blocks"))
    block = F.pmod((F.col("draw") % F.col("blocks")) * F.lit(STRIDE) + shift, F.col("blocks"))
    draws = draws.select("source_no", "shard", "draw", block.alias("block"))

    placed = stream_places(sizes, sources.drop("blocks", "quota").withColumnRenamed("source", "of"), seed)

    def block_at(place: Column) -> Column:
        past = place - F.col("longer") * (F.col("length") + 1)
        return F.when(past < 0, F.floor(place / (F.col("length") + 1))).otherwise(F.col("longer") + F.floor(past / F.col("length")))

    def start_of(block: Column) -> Column:
        return block * F.col("length") + F.least(block, F.col("longer"))

    spread = F.when(F.col("size") > 0, F.sequence(block_at(F.col("start")), block_at(F.col("start") + F.col("size") - 1)))
    pieces = placed.withColumn("block", F.explode_outer(spread))
    first = F.greatest(F.lit(0), start_of(F.col("block")) - F.col("start"))
    end = F.least(F.col("size"), start_of(F.col("block") + 1) - F.col("start"))
    drawn = F.col("shard").isNotNull()
    return pieces.join(draws, ["source_no", "block"], "left").select(
        "id", "source", "size", "source_size", "target", "start", "nth", "shard", "draw",
        F.when(drawn, uniform(F.lit(seed), F.lit("place"), "source_no", "draw")).alias("place"),
        F.when(drawn, first).alias("first_word"),
        F.when(drawn, end - first).otherwise(0).cast("long").alias("words"),
    )


def taken_words(mixed: DataFrame) -> DataFrame:
    """Per document of a mix: ``id``, ``size``, ``source_size``, ``target`` and the words ``taken``, repeats counted."""
    return mixed.groupBy("id", "source", "start", "nth", "size", "source_size", "target").agg(F.sum("words").alias("taken"), F.count("*").alias("ranges"))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix as texts: one row per drawn word range, with the columns of ``docs``, its ``shard`` and ``place``.

    Sort each shard by ``place`` to read it in its shuffled order. ``options``
    are those of :func:`mix`. A document's ranges are gathered before they meet
    its text, so texts move once. Columns of ``docs`` named ``shard`` or ``place`` give way.
    """
    columns, key = docs.columns, id_col
    if not docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty():
        key = "_row"
        docs = cut_lineage(docs.withColumn(key, F.monotonically_increasing_id()))
    drawn = mix(docs, key, text_col, source_col, **options).where(F.col("shard").isNotNull())
    ranges = drawn.groupBy(F.col("id").alias("_id")).agg(
        F.first("size").alias("_size"), F.collect_list(F.struct("shard", "place", "first_word", "words")).alias("_ranges")
    )
    text = F.col(text_col)

    def cut(words: Column) -> Column:
        return F.transform(
            "_ranges", lambda r: F.struct(r["shard"], r["place"], F.array_join(F.slice(words, r["first_word"] + 1, r["words"]), "").alias("passage"))
        )

    whole = F.transform("_ranges", lambda r: F.struct(r["shard"], r["place"], text.alias("passage")))
    parts = let(F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)), cut)
    kept_whole = F.forall("_ranges", lambda r: r["words"] == F.col("_size"))
    pieces = docs.join(ranges, F.col(key) == F.col("_id")).withColumn("_piece", F.explode(F.when(kept_whole, whole).otherwise(parts)))
    passage = F.col("_piece.passage").alias(text_col)
    return pieces.select(*(passage if c == text_col else F.col(c) for c in columns if c not in ("shard", "place")), "_piece.shard", "_piece.place")
