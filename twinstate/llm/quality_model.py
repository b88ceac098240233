"""Quality classifier: regularised quadratic discriminant over text statistics.

Each text becomes a short vector of log-transformed statistics.  For good and for
bad texts, a Gaussian is fitted from sums that Spark adds up over all learning
rows; its covariance is shrunk towards a diagonal one, so that it stays invertible
with few rows or constant statistics.  A text's score follows from the difference of
its two log densities, with Mahalanobis distances from the Cholesky factors, which
are computed once and sent to the tasks.

Only the text decides a score.  Null texts count as empty and are scored like any
other; every row gives one output row.  With labels of one kind only, or none, the
model knows just how common that kind is, and all scores equal its smoothed share.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinstate.llm.common import materialize, python_tasks, read_table, text_or_empty

#: Weight of the diagonal in each covariance.
SHRINKAGE = 0.1
#: Variance that every statistic has at least.
LEAST_VARIANCE = 1e-3
#: A text is predicted good from this score on.
THRESHOLD = 0.7
#: Of four parts of the documents, the one that no model learns from.
HELD_OUT_PART = 2

STATISTICS = ("length", "word_length", "distinct", "top_word", "same_as_previous", "upper", "symbols",
              "marks", "digits", "breaks", "repeated_lines")
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_MARKS = np.frombuffer(b"!?;:()[]{}\"'/\\=+~^_@`-", np.uint8)


def _odds(part: float, whole: float) -> float:
    """Smoothed log odds of a share."""
    return float(np.log((part + 0.5) / (max(whole - part, 0) + 0.5 + 0.01 * whole)))


def text_vector(text: str) -> list[float]:
    """The transformed statistics of a text, in the order of STATISTICS."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = count[65:91].sum() + count[97:123].sum()
    solid = sum(map(len, words))
    often = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        float(np.log1p(n)), float(np.log1p(solid / max(n, 1))), _odds(len(often), n),
        _odds(max(often.values(), default=0), n), _odds(sum(map(bytes.__eq__, words, words[1:])), n),
        _odds(count[65:91].sum(), letters), _odds(count[_SYMBOLS].sum(), solid), _odds(count[_MARKS].sum(), solid),
        _odds(count[48:58].sum(), solid), _odds(len(lines), n), _odds(len(lines) - len(set(lines)), len(lines))]


class Gaussian(NamedTuple):
    mean: np.ndarray
    whitener: np.ndarray  # inverse of the covariance's Cholesky factor
    log_scale: float  # log of the class's share, less half the covariance's log determinant


def fit_gaussian(n: float, sums: np.ndarray, products: np.ndarray, share: float,
                 shrinkage: float = SHRINKAGE) -> Gaussian:
    """A class's Gaussian from its count, sums and sums of products."""
    mean = sums / n
    covariance = products / n - np.outer(mean, mean)
    diagonal = np.diag(np.maximum(np.diag(covariance), LEAST_VARIANCE))
    factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + LEAST_VARIANCE * np.eye(len(mean)))
    return Gaussian(mean, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum()))


def log_density(model: Gaussian, vectors: np.ndarray) -> np.ndarray:
    """Log density of each row, up to a constant shared by all classes."""
    return model.log_scale - 0.5 * (((vectors - model.mean) @ model.whitener.T) ** 2).sum(1)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _vectors(texts: pd.Series) -> pd.Series:
    return texts.map(text_vector)


def _fit(learning: DataFrame) -> tuple[tuple | None, float]:
    """Gaussians (bad, good) as plain tuples, and the smoothed share of good rows."""
    size = len(STATISTICS)
    x = [F.get("vector", F.lit(i)) for i in range(size)]
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    sums = {row.good: row for row in learning.groupBy("good").agg(
        F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in cells]).alias("products")).collect()}
    n = {good: sums[good].n if good in sums else 0 for good in (False, True)}
    share = (n[True] + 1) / (n[True] + n[False] + 2)
    if min(n.values()) == 0:
        return None, share
    models = []
    for good, part in ((False, 1 - share), (True, share)):
        products = np.zeros((size, size))
        for (i, j), value in zip(cells, sums[good].products):
            products[i, j] = products[j, i] = value
        models.append(tuple(fit_gaussian(n[good], np.array(sums[good].sums), products, part)))
    return tuple(models), share


def score_texts(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score and predicted for ``docs`` (doc_id, text).

    ``labels`` has doc_id and quality (1: good).  Rows of the held-out part, by the
    CRC-32 of the id, are scored but never learnt from.
    """
    spark = docs.sparkSession
    python_tasks(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_PART, F.lit(False))
    rows = materialize(docs.select("doc_id", held_out.alias("held_out"),
                                   _vectors(text_or_empty("text")).alias("vector")), "text-vectors")
    truth = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    fitted, share = _fit(rows.where(~F.col("held_out")).join(truth, "doc_id"))
    if fitted is None:
        score = F.lit(float(share))
    else:
        @F.pandas_udf("double")
        def posterior(vectors: pd.Series) -> pd.Series:
            bad, good = (Gaussian(*model) for model in fitted)
            values = np.stack(vectors.to_numpy())
            gap = np.clip(log_density(good, values) - log_density(bad, values), -500, 500)
            return pd.Series(1 / (1 + np.exp(-gap)))
        score = posterior("vector")
    return rows.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
