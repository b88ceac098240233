"""Mixing texts to target weights of domains, with soft membership.

A classifier learnt from a labelled table gives each text a probability for every
domain; a text thus counts towards several domains.  Each text gets a rate, how often
it should occur in the mix.  Projected gradient descent fits nonnegative rates by
least squares, so that the expected tokens of each domain (tokens x probability x
rate, summed over all texts) match their targets.  Rates start at one and move no
further than needed; texts of the same memberships get the same rate.

A step needs one sum per domain over all texts, and changes every rate in place;
nothing but those few sums reaches the driver.

The targets keep every text: the mix is as large as needed for the domain that has
most to spare to stay whole, and the others are repeated.  A rate of 1.3 means one
copy for all such texts and a second one for three in ten of them, chosen by a hash
of the text's id and content.  Copies are ordinary repeated rows.

Null texts count as empty, carry no tokens and keep a rate of one.  Rows without a
label are not learnt from.  Without any labelled row, or with one domain only, all
rates are one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstate.llm.common import materialize, python_tasks, read_table, text_or_empty

#: Labelled documents that the language classifier learns from at most.
SAMPLE = 20_000
#: Number of possible byte pairs.
PAIRS = 1 << 16
#: Byte pairs' worth of evidence that a text gives at most; keeps memberships soft.
EVIDENCE = 4.0
#: Exponent on the domains' token shares that gives the default targets.
FLATTEN = 0.7
STEPS = 25
#: Largest relative miss of a domain's target at which the fit ends early.
CLOSE = 1e-4


def _pairs(text: str) -> np.ndarray:
    """Codes of the text's neighbouring byte pairs."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return raw[:-1].astype(np.uint16) << 8 | raw[1:]


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Byte pairs of the task's texts, summed up by domain."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, domain in zip(batch.text, batch.domain):
            counts.setdefault(domain, np.zeros(PAIRS, np.int64))
            pairs, uses = np.unique(_pairs(text), return_counts=True)
            counts[domain][pairs] += uses
    for domain, count in counts.items():
        pairs = np.flatnonzero(count)
        yield pd.DataFrame({"domain": domain, "pair": np.append(pairs, -1), "uses": np.append(count[pairs], 0)})


def fit_domains(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Domain names and, per domain, the log probability of every byte pair.

    Learns from all rows of ``labelled`` (text, domain).  What reaches the driver is
    one number for each domain and byte pair, however many texts there are.
    """
    cells = (labelled.where("text is not null and domain is not null").select("text", "domain")
             .mapInPandas(_count_pairs, "domain string, pair int, uses bigint")
             .groupBy("domain", "pair").agg(F.sum("uses").alias("uses")).toPandas())
    names = sorted(set(cells.domain))
    if not names:
        return ["all"], np.zeros((1, PAIRS), np.float32)
    counts = np.full((len(names), PAIRS), 0.01)
    seen = cells[cells.pair >= 0]
    counts[np.searchsorted(names, seen.domain.to_numpy(str)), seen.pair.to_numpy()] += seen.uses.to_numpy()
    return names, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def memberships(text: str, weights: np.ndarray) -> np.ndarray:
    """Probability of each domain for a text; uniform for texts without pairs."""
    pairs = _pairs(text)
    if not len(pairs):
        return np.full(len(weights), 1 / len(weights))
    evidence = np.array([w[pairs].mean(dtype=np.float64) for w in weights]) * min(EVIDENCE, len(pairs))
    odds = np.exp(evidence - evidence.max())
    return odds / odds.sum()


def default_targets(tokens: np.ndarray, flatten: float = FLATTEN) -> np.ndarray:
    """Domain totals with flattened shares, none below what the domain has."""
    held = tokens > 0
    share = np.where(held, tokens, 1) ** flatten * held
    share = share / max(share.sum(), 1e-300)
    return share * np.max(np.where(held, tokens / np.where(held, share, 1), 0))


def _tokens_of(rows: DataFrame, domains: int) -> np.ndarray:
    """Expected tokens of each domain at the current rates."""
    found = rows.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.get("domains", F.lit(k))) for k in range(domains)]).first()
    return np.array([v or 0.0 for v in found])


def fit_rates(rows: DataFrame, targets: np.ndarray, least_rate: float = 0.0, steps: int = STEPS) -> DataFrame:
    """``rows`` (tokens, domains, rate) with rates that meet the domain totals."""
    size = len(targets)
    belongs = [F.get("domains", F.lit(k)) for k in range(size)]
    cells = rows.agg(*[F.sum(F.col("tokens") * belongs[i] * belongs[j])
                       for i in range(size) for j in range(size)]).first()
    gram = np.array([v or 0.0 for v in cells]).reshape(size, size)
    # Each domain's equation is scaled to norm one, so that small domains converge as fast.
    scale = 1 / np.sqrt(np.maximum(np.diag(gram), 1e-300))
    step = 1 / max(np.linalg.eigvalsh(gram * np.outer(scale, scale)).max(), 1e-300)
    for turn in range(1, steps + 1):
        miss = _tokens_of(rows, size) - targets
        if (np.abs(miss) <= CLOSE * np.maximum(targets, 1)).all():
            break
        push = step * miss * scale ** 2
        gradient = sum((w * F.lit(float(p)) for w, p in zip(belongs, push)), F.lit(0.0))
        # Measured in tokens, a step changes each text by its memberships alone.
        rows = rows.withColumn("rate", F.when(F.col("tokens") > 0, F.greatest(F.lit(least_rate), F.col("rate") - gradient))
                               .otherwise(F.col("rate")))
        if turn % 5 == 0:
            rows = materialize(rows, "mixing-rates")
    return rows


def mixing_rates(docs: DataFrame, labelled: DataFrame, keep: list[str],
                 targets: Mapping[str, float] | None = None, least_rate: float = 0.0) -> DataFrame:
    """``keep`` columns of ``docs``, tokens, domain memberships and rate.

    ``labelled`` has text and domain.  ``targets`` gives tokens per domain; by
    default, shares are flattened and no domain shrinks.  No rate falls below
    ``least_rate``.
    """
    spark = docs.sparkSession
    python_tasks(spark)
    names, weights = fit_domains(labelled)
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("struct<tokens:bigint,domains:array<double>>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tokens": [len(t.split()) for t in texts],
                             "domains": [memberships(t, shared.value) for t in texts]})

    rows = materialize(docs.select(*keep, measure(text_or_empty("text")).alias("m"))
                       .select(*keep, "m.tokens", "m.domains", F.lit(1.0).alias("rate")), "mixing-rows")
    held = _tokens_of(rows, len(names))
    wanted = default_targets(held) if targets is None else np.array([float(targets.get(n, 0.0)) for n in names])
    fitted = fit_rates(rows, wanted, least_rate)
    return fitted.withColumn("domains", F.map_from_arrays(F.array(*map(F.lit, names)), "domains"))


def labelled_languages(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE) -> DataFrame:
    """Texts of labelled documents of good quality, by language.

    At most ``sample_rows`` labelled ids are taken, by hash.  So few ids can be sent
    to every task, and no text is shuffled to find its label.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    return docs.select("doc_id", "text", F.col("lang").alias("domain")).join(F.broadcast(chosen), "doc_id", "left_semi")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document in a mix with flattened language shares."""
    docs = read_table(spark, folder, "documents")
    return mixing_rates(docs, labelled_languages(docs, read_table(spark, folder, "labels")), ["doc_id"])


def mix(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as its rate says; every row stays at least once."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    numbered = materialize(docs.select(row, F.monotonically_increasing_id().alias("unit")), "mixing-texts")
    rates = mixing_rates(numbered.select("unit", F.col("row.text").alias("text")), labelled, ["unit"],
                         least_rate=1.0).select("unit", "rate")
    part = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("rate") + part).cast("int")
    return (numbered.join(rates, "unit").withColumn("copies", copies).where("copies > 0")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))
