"""Audit of how text filters interact, for every order in which they can run.

Which filters a document fails does not depend on their order, but which of them
removes it does: the first that it fails.  Documents are therefore counted once by the
set of filters that they fail.  The sets form a mask matrix (0 where a filter fails,
infinite elsewhere), the orders a matrix of positions (the inverse of each permutation).
Their min-plus product is the step at which each set is removed under each order; the
counts are then scattered to these steps.

A part of the corpus has at most 2^filters sets, so the product stays small however many
documents there are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstate.llm.common import python_tasks, read_table, text_or_empty

#: The filters, in the order of their bits in a set: few words, few distinct words, many
#: capitals, symbols, repeated text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = rb"[#$%&*|]"

_REPEATED = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(128, 192))
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in _COUNTS)


def text_failures(text: bytes) -> int:
    """The filters that a text in UTF-8 fails by itself."""
    words = text.split()
    code_points = len(text.translate(None, _CONTINUATION))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    failed = (len(words) < LEAST_WORDS,
              100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
              100 * capitals > MOST_CAPITALS_PERCENT * code_points,
              re.search(SYMBOLS, text) is not None)
    return sum(fails << bit for bit, fails in enumerate(failed))


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("part"),
            pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
            pa.array([text_failures(text) for text in texts], pa.int32())],
            names=["doc_id", "part", "digest", "failures"])


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failures, docs, good, toxic``: the documents of each language for each set of
    failed filters, and how many of them are labelled good and toxic.

    A document is repeated if a document with a smaller id has the same text.  Copies are
    counted before they are shuffled by text, so a text with very many copies is no large
    group.  Null texts count as empty and a null language as ``""``.  Rows without an id are
    no copies and make none; rows that share an id are no copies of each other.
    """
    python_tasks(docs.sparkSession)
    examined = docs.select("doc_id", text_or_empty("lang").alias("part"),
                           text_or_empty("text").cast("binary").alias("text")).mapInArrow(
        _examine, "doc_id bigint, part string, digest binary, failures int")
    judged = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    group = ["digest", "part", "failures", "good", "toxic"]
    rows = (examined.join(judged, "doc_id", "left").fillna(0, ["good", "toxic"])
            .groupBy("doc_id", *group).agg(F.count("*").alias("docs")))
    known = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "docs"))
    texts = rows.groupBy(*group).agg(
        F.sum("docs").alias("docs"), F.min(known).alias("first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("docs")).otherwise(0)).alias("unknown"))
    firsts = texts.groupBy("digest").agg(F.min("first.doc_id").alias("lowest"))
    new = F.col("unknown") + F.when(F.col("first.doc_id") == F.col("lowest"), F.col("first.docs")).otherwise(0)
    split = F.explode(F.array(
        F.struct(F.col("failures"), new.alias("docs")),
        F.struct(F.col("failures").bitwiseOR(F.lit(_REPEATED)).alias("failures"), (F.col("docs") - new).alias("docs"))))
    return (texts.join(firsts, "digest").select("part", "good", "toxic", split.alias("s"))
            .groupBy("part", "s.failures").agg(
                F.sum("s.docs").alias("docs"), F.sum(F.col("s.docs") * F.col("good")).alias("good"),
                F.sum(F.col("s.docs") * F.col("toxic")).alias("toxic")))


def removal_steps(failures: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Min-plus product: the lowest position, in each order, of the filters in each set;
    one more than the number of filters for the empty set."""
    filters = positions.shape[1]
    masks = np.where(failures[:, None] >> np.arange(filters) & 1, 0, filters + 1)
    steps = np.full((len(failures), len(positions)), filters + 1)
    for k in range(filters):
        np.minimum(steps, masks[:, k, None] + positions[None, :, k], out=steps)
    return steps


def _audit(filters: str):
    orders = np.array(list(permutations(range(len(filters)))))
    positions = np.argsort(orders, axis=1) + 1
    names = ["".join(filters[k] for k in order) for order in orders]

    def scatter(steps: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Weights of the sets summed up by order and step."""
        out = np.zeros((len(orders), len(filters) + 2), np.int64)
        np.add.at(out, (np.arange(len(orders))[None, :], steps), weights[:, None])
        return out[:, 1:-1]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                failures, docs, good, toxic = (np.array([s[c] for s in row["sets"]], np.int64)
                                               for c in ("failures", "docs", "good", "toxic"))
                steps = removal_steps(failures, positions)
                removed = scatter(steps, docs)
                fails = failures[:, None] >> np.arange(len(filters)) & 1
                only = ((failures[:, None] == 1 << np.arange(len(filters))) * docs[:, None]).sum(0)
                by_filter = np.zeros(len(filters), np.int64)
                np.add.at(by_filter, orders, removed)
                columns = {
                    "kept": docs.sum() - removed.cumsum(1), "removed": removed,
                    "redundant": (fails * docs[:, None]).sum(0)[orders] - removed, "unique_fails": only[orders],
                    "good_lost": scatter(steps, good), "toxic_lost": scatter(steps, toxic), "shapley": by_filter[orders]}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * orders.size), pa.array(np.repeat(names, len(filters)).tolist()),
                     pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)))]
                    + [pa.array(columns[c].ravel()) for c in _COUNTS],
                    names=["part", "filter_order", "step", *_COUNTS])
    return audit


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of each order of ``filters`` does to each part.

    ``counts`` has the columns of :func:`count_failures`; bit k of ``failures`` stands for
    the k-th letter of ``filters``.  A row tells how many documents are kept after the step,
    removed by it, failed by its filter but removed earlier (``redundant``), failed by no
    other filter, and removed although good, or as toxic.  ``shapley`` sums up what the
    step's filter removes over all orders.  A part without documents has no rows.
    """
    python_tasks(counts.sparkSession)
    sets = F.collect_list(F.struct("failures", "docs", "good", "toxic")).alias("sets")
    return counts.groupBy("part").agg(sets).mapInArrow(_audit(filters), _AUDIT)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All orders of the five filters, audited for each language of the documents."""
    return audit_orders(count_failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
