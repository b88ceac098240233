"""Secret scan: strong patterns, plus weak candidates confirmed by linking.

A credential often comes in parts: an access identifier, a secret and the
endpoint that takes them.  Strong patterns (assignments of a password or token,
access key ids, long hexadecimal runs) are reported wherever they stand.  A weak
candidate, such as a long mixed token, is reported only when complementary parts
stand near it in the same text: an access key id, or both a login name and an
endpoint.

All work is done with DataFrame functions.  Texts are scanned once; what is
joined are the parts found, never texts.  The distance join runs on bins of the
reach, each summed up as the first and last part of a kind, so no bin ever emits
pairs of its parts.

Null texts count as empty.  Every input row gives one output row, repeated rows
and null ids included.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from twinstate.llm.common import materialize, read_table, text_or_empty

#: Letters of the keyword match in either case; group 2 is the value.
ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_ID = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
LOGIN = (r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?"""
         r"""[A-Za-z0-9@._-]+""")
ENDPOINT = (r"""(?:(?:https?|ftp|jdbc:[a-z]+|redis|mongodb|postgresql|mysql|amqp)://[^\s"'<>]+"""
            r"""|(?i:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]+)""")
MIXED_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

#: Names of the kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "linked")
_LOGIN, _ENDPOINT, _MIXED = 4, 5, 6
#: Characters between a weak candidate and the parts that confirm it.
REACH = 200
PLACEHOLDER = "[SECRET]"

# kind code, pattern, cheap pattern that a text must match to be scanned at all
_SCANS = (
    (0, ASSIGNED, ASSIGNED),
    (1, ACCESS_ID, ACCESS_ID),
    (2, HEX_RUN, HEX_RUN),
    (_LOGIN, LOGIN, LOGIN),
    (_ENDPOINT, ENDPOINT, ENDPOINT),
    # Endpoints and logins are passed over whole: their own text is no candidate.
    (_MIXED, f"{ENDPOINT}|{LOGIN}|{MIXED_TOKEN}", MIXED_TOKEN),
)


def _matches(text: Column, kind: int, pattern: str, needs: str) -> Column:
    """Matches of one pattern, leftmost first, as (kind, no, gap, piece).

    ``gap`` is the number of characters since the previous match.  Each match is
    taken together with the text before it; ``\\G`` ties it to the end of the
    previous one, so a text is walked once.
    """
    stepwise = r"(?s)\G(.*?)(" + pattern + ")"
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(stepwise), F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, F.lit(stepwise), F.lit(2)).alias("piece"))
    typed = F.transform(pieces, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("no"),
        F.length(p["gap"]).alias("gap"), p["piece"].alias("piece")))
    return F.when(text.rlike(needs), typed)


def _holds(kind: Column, piece: Column) -> Column:
    """Whether a match counts as its kind: long or mixed enough, and no endpoint or login among candidates."""
    return (F.when(kind == 0, F.length(F.regexp_extract(piece, ASSIGNED, 2)) >= 6)
            .when(kind == _MIXED, piece.rlike("^[A-Za-z0-9+/_-]+$") & piece.rlike("[a-z]") & piece.rlike("[A-Z]") & piece.rlike("[0-9]"))
            .otherwise(F.lit(True)))


def number_and_scan(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns, a row number ``unit`` and the raw matches ``found``."""
    text = text_or_empty(text_col)
    found = F.flatten(F.filter(F.array(*[_matches(text, *scan) for scan in _SCANS]),
                               lambda matches: matches.isNotNull()))
    return materialize(docs.select(*keep, F.monotonically_increasing_id().alias("unit"),
                                   found.alias("found")), "secret-parts")


def _located(scanned: DataFrame) -> DataFrame:
    """One row per part: unit, kind, start, end in code points, end exclusive."""
    before = (Window.partitionBy("unit", "kind").orderBy("no")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (scanned.select("unit", F.inline("found"))
            .withColumn("end", F.sum(F.col("gap") + F.length("piece")).over(before))
            .where(_holds(F.col("kind"), F.col("piece")))
            .select("unit", "kind", (F.col("end") - F.length("piece")).alias("start"), "end"))


def _linked(parts: DataFrame, reach: int) -> DataFrame:
    """Weak candidates with complementary parts within ``reach`` characters."""
    in_bin = F.floor(F.col("start") / reach)
    complements = (parts.where(F.col("kind").isin(1, _LOGIN, _ENDPOINT))
                   .groupBy("unit", in_bin.alias("bin"))
                   .agg(*[agg(F.when(F.col("kind") == kind, F.col("start"))).alias(f"{name}_{side}")
                          for kind, name in ((1, "access"), (_LOGIN, "login"), (_ENDPOINT, "endpoint"))
                          for agg, side in ((F.min, "first"), (F.max, "last"))]))

    def near(name: str) -> Column:
        # A bin is as wide as the reach: one of its ends decides for all its parts.
        return F.coalesce(F.max(
            F.col(f"{name}_first").between(F.col("start") - reach, F.col("start") + reach)
            | F.col(f"{name}_last").between(F.col("start") - reach, F.col("start") + reach)), F.lit(False))

    return (parts.where(F.col("kind") == _MIXED)
            .withColumn("bin", F.explode(F.array(in_bin - 1, in_bin, in_bin + 1)))
            .join(complements, ["unit", "bin"])
            .groupBy("unit", "start", "end")
            .agg(near("access").alias("access"), (near("login") & near("endpoint")).alias("service"))
            .where(F.col("access") | F.col("service"))
            .select("unit", F.lit(3).alias("kind"), "start", "end"))


def find_spans(scanned: DataFrame, reach: int = REACH) -> DataFrame:
    """Reported spans of scanned rows: unit, kind, start, end."""
    parts = materialize(_located(scanned), "secret-located")
    return parts.where(F.col("kind") < 3).unionByName(_linked(parts, reach))


def _listing(spans: Column) -> Column:
    names = F.array(*[F.lit(name) for name in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, as counts, a digest and a list of spans."""
    scanned = number_and_scan(read_table(spark, folder, "documents"), ["doc_id"])
    spans = (find_spans(scanned).groupBy("unit")
             .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    all_spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return (scanned.select("unit", "doc_id").join(spans, "unit", "left")
            .withColumn("spans", all_spans)
            .select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"),
                    count(2).alias("n_hex"), count(3).alias("n_linked"),
                    F.sha2(_listing(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                    _listing(F.col("spans")).alias("spans")))


def redact(docs: DataFrame, text_col: str = "text", reach: int = REACH) -> DataFrame:
    """``docs`` with every reported span replaced by a placeholder.

    Overlapping spans become one placeholder.  Rows without a secret, null texts
    included, come back unchanged.
    """
    columns = docs.columns
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    scanned = number_and_scan(row, ["row"], f"row.`{text_col}`")
    earlier = (Window.partitionBy("unit").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    cuts = (find_spans(scanned, reach)
            .withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0)))
            .where(F.col("end") > F.col("done"))
            .groupBy("unit").agg(
                F.sort_array(F.collect_list(F.struct("done", "start"))).alias("cuts"),
                F.max("end").alias("rest")))
    text = F.col("row")[text_col]
    clean = F.concat(
        F.array_join(F.transform("cuts", lambda c: F.when(
            (c["start"] >= c["done"]), F.concat(
                F.substring(text, (c["done"] + 1).cast("int"), (c["start"] - c["done"]).cast("int")),
                F.lit(PLACEHOLDER))).otherwise(F.lit(""))), ""),
        F.substring(text, (F.col("rest") + 1).cast("int"), F.length(text)))
    redacted = scanned.select("unit", "row").join(cuts, "unit", "left")
    return redacted.select(*[
        (F.when(F.col("rest").isNull(), text).otherwise(clean) if c == text_col else F.col("row")[c]).alias(c)
        for c in columns])
