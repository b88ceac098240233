"""Quality rules whose cutoffs carry a proven limit on false rejections.

Each text gets a few statistics.  Fixed limits reject very short and very
repetitive texts.  Beyond them, cutoffs on four shares are chosen from labelled
texts: walking from the mildest cutoff to harsher ones, a cutoff holds as long
as an exact binomial test shows that it rejects at most the allowed share of
good texts of its stratum.  The walk stops at the first cutoff that fails, so
the tests of one walk need no correction among themselves; the error level is
divided by the number of walks (Bonferroni).  Of the cutoffs that hold, the one
that separates bad from good texts best is used.  A stratum with too few labels
keeps all its texts.

All work is done with DataFrame functions; texts are read once and only their
statistics are shuffled.  Null texts count as empty, null strata form a stratum
of their own, and repeated labels of one id count once.  Every input row gives
one output row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from twinstate.llm.common import materialize, read_table, text_or_empty

WHITE = r"[\x20\x09-\x0D]+"
WHITE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = r"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
#: Share of good texts of a stratum that all learned rules together may reject.
FALSE_REJECTIONS = 0.02
#: Probability that any of the guarantees fails.
ERROR_LEVEL = 0.05
#: Steps into which each share is cut for the walk over cutoffs.
STEPS = 200
RULES = ("symbol_share", "duplicate_line_share", "repeated_share", "mark_share")


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more.

    ``hashes`` has one 64-bit hash per window of WINDOW_WORDS words.
    """
    size = F.size(hashes)
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.zip_with(F.slice(ranked, 1, size - 1), F.slice(ranked, 2, size - 1),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))


def _paired(values: Column, step: int) -> Column:
    """Hash of each value with the one ``step`` places on."""
    size = F.size(values) - step
    return F.zip_with(F.slice(values, 1, size), F.slice(values, 1 + step, size),
                      lambda a, b: F.xxhash64(a, b))


def text_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns and the statistics of each text, texts left out."""
    text = F.col("_text")
    solid = F.length(F.regexp_replace(text, WHITE, ""))
    trimmed = F.btrim(text, F.lit(WHITE_CHARACTERS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_CHARACTERS)) != "")
    counted = docs.select(*keep, text_or_empty(text_col).alias("_text")).select(
        *keep, solid.cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}\s]+", "")).alias("_marks"),
        lines.alias("_lines"),
        F.when(trimmed != "", F.transform(F.split(trimmed, WHITE), lambda w: F.xxhash64(w)))
        .otherwise(F.array().cast("array<bigint>")).alias("_words"))
    words = F.size("_words")
    windows = F.when(words >= WINDOW_WORDS, _paired(_paired(_paired(F.col("_words"), 1), 2), 4))
    hashed = counted.select(
        *keep, words.cast("long").alias("n_words"), "word_chars", "n_symbols", "_marks",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").alias("_n_lines"), windows.alias("_windows"))
    repeats = hashed.withColumn(
        "_at", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                      _repeated_words(F.col("_windows"))))
    starts = F.size("_at") - 1
    covered = F.aggregate(
        F.zip_with(F.slice("_at", 1, starts), F.slice("_at", 2, starts),
                   lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS))),
        F.lit(WINDOW_WORDS), lambda total, x: total + x)
    n_words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    return (repeats.withColumn("n_repeat_words", F.when(F.col("_at").isNull(), 0)
                               .otherwise(covered).cast("long"))
            .select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    (F.col("n_symbols") / chars).alias("symbol_share"),
                    (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("duplicate_line_share"),
                    (F.col("n_repeat_words") / n_words).alias("repeated_share"),
                    (F.col("_marks") / chars).alias("mark_share"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """log P(X <= k) for X ~ Binomial(n, p), summed term by term in logarithms.

    Only needed for k below the mean n * p; beyond it the value is 0 (= log 1),
    which no test accepts.
    """
    odds = math.log(p / (1 - p))
    first = n * F.lit(math.log(1 - p))
    steps = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + F.lit(odds)
        high = F.greatest(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log(
            F.exp(state["total"] - high) + F.exp(term - high))).alias("total"))

    return F.when(k > n * p, F.lit(0.0)).otherwise(F.aggregate(
        steps, F.struct(first.alias("term"), first.alias("total")), add, lambda s: s["total"]))


def fit_cutoffs(labelled: DataFrame, allowed: float = FALSE_REJECTIONS,
                error_level: float = ERROR_LEVEL) -> DataFrame:
    """Cutoffs per stratum from rows of stratum, good (boolean) and the RULES.

    Returns stratum and one column per rule; a null cutoff rejects nothing.
    """
    long = labelled.select("stratum", "good", F.explode(F.array(*[F.struct(
        F.lit(rule).alias("rule"), F.ceil(F.col(rule) * STEPS).alias("step")) for rule in RULES])).alias("r"))
    steps = long.groupBy("stratum", "r.rule", "r.step").agg(
        F.sum(F.col("good").cast("long")).alias("good"), F.count("*").alias("n"))
    walk = Window.partitionBy("stratum", "rule")
    harsher = walk.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    counted = (steps.withColumn("all_good", F.sum("good").over(walk))
               .withColumn("lost", F.sum("good").over(harsher))
               .withColumn("caught", F.sum(F.col("n") - F.col("good")).over(harsher)))
    walks = labelled.agg((F.count_distinct(F.coalesce("stratum", F.lit(""))) * len(RULES)).alias("walks"))
    tested = counted.crossJoin(F.broadcast(walks)).withColumn(
        "holds", binomial_tail(F.col("lost"), F.col("all_good"), allowed / len(RULES))
        <= F.log(F.lit(error_level) / F.col("walks")))
    passed = (tested.withColumn("unbroken", F.min("holds").over(harsher))
              .where(F.col("unbroken") & (F.col("step") > 0) & (F.col("caught") > F.col("lost"))))
    best = passed.groupBy("stratum", "rule").agg(
        F.max(F.struct((F.col("caught") - F.col("lost")).alias("gain"), F.col("step"))).alias("best"))
    return best.groupBy("stratum").agg(*[
        F.max(F.when(F.col("rule") == rule, F.col("best.step"))).alias(f"{rule}_cutoff") for rule in RULES])


def judge(statistics: DataFrame, labels: DataFrame, allowed: float = FALSE_REJECTIONS,
          error_level: float = ERROR_LEVEL) -> DataFrame:
    """Add ``kept`` to statistics with ``doc_id`` and ``stratum``.

    ``labels`` has doc_id and quality (1: good).
    """
    truth = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"))
    labelled = statistics.where(~F.col("base_failed")).join(truth, "doc_id")
    cutoffs = fit_cutoffs(labelled, allowed, error_level).withColumnRenamed("stratum", "_stratum")
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(
            F.ceil(F.col(rule) * STEPS) >= F.col(f"{rule}_cutoff"), F.lit(False))
    return (statistics.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("_stratum", *[f"{rule}_cutoff" for rule in RULES]))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document; languages are the strata."""
    statistics = materialize(text_statistics(
        read_table(spark, folder, "documents").select("doc_id", F.col("lang").alias("stratum"), "text"),
        ["doc_id", "stratum"]), "quality-statistics")
    return judge(statistics, read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *RULES)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, lang and others) that the rules keep."""
    columns = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    numbered = materialize(docs.select(row, F.monotonically_increasing_id().alias("unit")), "quality-rows")
    statistics = materialize(text_statistics(
        numbered.select("unit", F.col("row.doc_id").alias("doc_id"), F.col("row.lang").alias("stratum"),
                        F.col("row.text").alias("text")),
        ["unit", "doc_id", "stratum"]), "quality-statistics")
    kept = judge(statistics, labels).where("kept").select("unit")
    return numbered.join(kept, "unit", "left_semi").select("row.*")
