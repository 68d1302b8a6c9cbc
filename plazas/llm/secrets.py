"""Secret scans over every historical version of every file, without scanning anything twice.

Versions are content-addressed: a blob is the SHA-256 of its text, however many
paths and revisions hold it. A ledger keeps, per blob, which rule versions have
read it and what they found. A scan reads only the pairs of blob and rule
version that the ledger lacks, and findings are joined back to all paths. A ledger
kept in the shared folder (``updated_ledger``) spares later runs all known blobs.

Everything here is DataFrame expressions. A regular expression gives matches
but not their places, so the text is also split at the matches, and places are
running sums of the lengths of gaps and matches.

Defined results for odd rows: null text is the empty blob; rows with a null
path are scanned and reported like others; equal rows are reported each; an
empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plazas.llm.columns import let

SPANS = "array<struct<start:long,rank:int,kind:string,end:long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``value`` group has fewer than ``least`` characters are no secret.

    With ``ahead`` the pattern only looks at the value, which begins where the match ends.
    """

    kind: str
    version: int
    pattern: str
    value: int = 0
    least: int = 1
    ahead: bool = False

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key through its END line. A key that is cut off goes on through its header
# lines, runs of base64 and a last shorter run that is padded or ends its line.
PEM = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\r\n]*+)*+(?:(?:\s|\\[nr])*+[A-Za-z0-9+/]{16,}+=*+)*+"
    r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/]{1,15}+(?:=++|(?=[\x20\t]*(?:[\r\n\\\"']|\z))))?+)"
)

# A name of a credential, and what may stand between it and its value.
_ASSIGNED = r"""(?:password|passwd|secret|token|api_?key)["']?\x20{0,50}[:=]\x20{0,50}["']?"""

# Assigned credentials, access key ids and long hex strings, then formats that the
# first three miss. The last are values whose name was taken for a value itself, as in
# password=secret:... Order decides between findings that start together.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("pem", 2, PEM),
    Rule("github", 1, r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chained", 1, rf"(?i){_ASSIGNED}(?=([A-Za-z0-9+/_.=-]{{8,}}))", 1, 8, ahead=True),
)
# A narrower rule for notes and settings: any run of letters, digits, dashes and underscores after a name.
NAMED_VALUE = Rule("named", 1, r"""(?i)(?:password|secret|token)\x20*[:=]\x20*"?(?=([A-Za-z0-9_-]{8,}))""", 1, 8, ahead=True)
# Chained values when they are replaced. What stands before a value may belong to the one before.
CHAINED_VALUE = rf"(?i)(?<={_ASSIGNED})[A-Za-z0-9+/_.=-]{{8,}}"


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _pieces(text: Column, rule: Rule) -> Column:
    """Per match of the rule: length of the gap before it, of the match and of its value."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value)) if rule.value else found
    gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(found))
    return F.arrays_zip(
        F.transform(gaps, F.length).alias("gap"),
        F.transform(found, F.length).alias("length"),
        F.transform(value, F.length).alias("value"),
    )


def scan(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """New ledger rows for the texts of ``versions``: ``blob_id``, the rules ``read`` and the ``spans`` found.

    Append the result to the ledger. Blobs that all rules have read give no row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = versions.select(blob_id(text).alias("blob_id"), text.alias("blob")).dropDuplicates(["blob_id"])
    every = F.array(*(F.lit(r.key) for r in rules))
    if ledger is None:
        blobs = blobs.withColumn("read", every)
    else:
        seen = ledger.groupBy("blob_id").agg(F.flatten(F.collect_set("read")).alias("seen"))
        unseen = F.array_except(every, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob_id", "left").withColumn("read", unseen).where(F.size("read") > 0).drop("seen")
    ranks = {r: i for i, r in enumerate(rules)}
    matched = F.array(
        *(
            F.when(
                F.array_contains("read", r.key) & F.col("blob").rlike(r.pattern),
                F.struct(F.lit(i).alias("rank"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"), F.lit(r.ahead).alias("ahead"), _pieces(F.col("blob"), r).alias("pieces")),
            )
            for r, i in ranks.items()
        )
    )
    per_rule = blobs.select("blob_id", "read", F.explode(F.array_append(F.array_compact(matched), F.lit(None))).alias("m"))
    pieces = per_rule.select("blob_id", "read", "m.rank", "m.kind", "m.least", "m.ahead", F.posexplode_outer("m.pieces").alias("at", "p"))
    so_far = Window.partitionBy("blob_id", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("p.gap") + F.col("p.length")).over(so_far)
    placed = pieces.withColumn("end", end)
    start = F.when(F.col("ahead"), F.col("end")).otherwise(F.col("end") - F.col("p.length"))
    stop = F.when(F.col("ahead"), F.col("end") + F.col("p.value")).otherwise(F.col("end"))
    span = F.when(F.col("p.value") >= F.col("least"), F.struct(start.alias("start"), "rank", "kind", stop.alias("end")))
    found = placed.groupBy("blob_id").agg(F.first("read").alias("read"), F.array_sort(F.collect_list(span)).cast(SPANS).alias("spans"))

    def known(s: Column) -> Column:
        """Whether a value that was only looked at lies within another finding."""
        return F.exists("spans", lambda o: (o["kind"] != s["kind"]) & (o["start"] <= s["start"]) & (o["end"] >= s["end"]))

    looked_at = [r.kind for r in rules if r.ahead]
    return found.withColumn("spans", F.filter("spans", lambda s: ~(s["kind"].isin(looked_at) & known(s))) if looked_at else F.col("spans"))


def updated_ledger(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The ledger kept in ``folder``, after the blobs of ``versions`` that it lacks were scanned and added.

    A run that stops before its rows are written leaves the ledger as it was.
    Rows that two runs add at the same time are the same and count once.
    """
    spark = versions.sparkSession
    try:
        ledger = spark.read.parquet(folder)
    except AnalysisException:
        ledger = None
    scan(versions, ledger, rules, text_col).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def findings(versions: DataFrame, ledger: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per row of ``versions``: its path, ``blob_id`` and the ``spans`` the ledger has for it.

    Spans are in order of their start, in characters, end exclusive.
    """
    found = ledger.where(F.size("spans") > 0).groupBy("blob_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")
    )
    paths = versions.select(F.col(path_col), blob_id(F.col(text_col)).alias("blob_id"))
    none = F.array().cast(SPANS)
    return paths.join(found, "blob_id", "left").select(path_col, "blob_id", F.coalesce("spans", none).alias("spans"))


def _redacted(text: Column, rule: Rule, mark: str) -> Column:
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value)) if rule.value else found
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"), value.alias("value"))

    def part(p: Column) -> Column:
        keep = F.substring(p["match"], F.lit(1), F.length(p["match"]) - F.length(p["value"]))
        secret = F.when(F.length(p["value"]) >= rule.least, F.concat(keep, F.lit(mark))).otherwise(p["match"])
        return F.concat(p["gap"], F.coalesce(secret, F.lit("")))

    return F.array_join(F.transform(parts, part), "")


def redact(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: tuple[Rule, ...] = RULES,
    mark: str = "<secret>",
    ledger: DataFrame | None = None,
) -> DataFrame:
    """The documents with every secret value replaced by ``mark``; columns and other text unchanged.

    ``ledger`` must cover the texts of ``docs``; without one they are scanned here.
    """
    ledger = scan(docs, rules=rules, text_col=text_col) if ledger is None else ledger
    flagged = ledger.where(F.size("spans") > 0).select(F.col("blob_id").alias("_blob")).distinct()
    text = F.col(text_col)
    # Whole keys go first, before other marks break them up, and then values that stand in a chain.
    for rule in sorted(rules, key=lambda r: (r.kind != "pem", not r.ahead)):
        if rule.ahead:
            text = let(text, lambda t: F.when(t.rlike(rule.pattern), F.regexp_replace(t, CHAINED_VALUE, mark)).otherwise(t))
        else:
            # Each value is the end of its match, so what stands before it stays readable.
            text = let(text, lambda t: F.when(t.rlike(rule.pattern), _redacted(t, rule, mark)).otherwise(t))
    changed = F.when(F.col("_blob").isNotNull(), text).otherwise(F.col(text_col)).alias(text_col)
    joined = docs.join(flagged, blob_id(F.col(text_col)) == F.col("_blob"), "left")
    return joined.select(*(changed if c == text_col else docs[c] for c in docs.columns))
