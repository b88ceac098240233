"""Near duplicates by SimHash, found with a self-join of a binary trie.

A text's fingerprint has 64 bits; a bit is set if it is set in more than half of
the hashes of the text's word shingles.  Texts whose fingerprints differ in few
bits are near duplicates.

Distinct fingerprints form a binary trie.  The join walks pairs of its nodes from
the root down, adds up the bits in which their prefixes differ, and drops a pair
as soon as it exceeds the allowed distance.  The upper levels are DataFrame joins
over node counts.  A pair whose nodes are both small goes to a task, which walks
the rest of its two subtrees in memory.  Crowded prefixes are thus split further,
and no task holds more than two small subtrees.

Null texts count as empty; texts without words have fingerprint zero and link like
any other.  Every input row gives one output row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstate.llm.common import materialize, python_tasks, read_table, text_or_empty
from twinstate.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Bits by which the DataFrame part of the walk descends at a time.
LEVEL_BITS = 4
#: Fingerprints of a subtree that one task takes into memory.
SUBTREE_SIZE = 4096
#: Pairs of fingerprints below which the walk compares them directly.
_DIRECT = 32


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as an unsigned integer."""
    # Bytes are lower-cased and split by their ASCII meaning only.
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words])
        first = np.concatenate(([0], ends[:-shingle_words])).tolist()
        last = (ends[shingle_words - 1:] - 1).tolist()
        digest, seed = xxhash.xxh64_intdigest, HASH_SEED
        hashes = [digest(joined[a:b], seed) for a, b in zip(first, last)]
    set_in = np.zeros(64, dtype=np.int64)
    values = np.array(hashes, dtype=np.uint64).astype(">u8")
    for start in range(0, len(values), 65536):
        bits = np.unpackbits(values[start:start + 65536].view(np.uint8).reshape(-1, 8), axis=1)
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(values)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    @F.pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))
    return of_texts


def trie_pairs(a: np.ndarray, b: np.ndarray, same: bool, depth: int, differ: int,
               most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of two sorted arrays of fingerprints at most ``most`` bits apart.

    All values of an array share their first ``depth`` bits; those prefixes
    differ in ``differ`` bits.  With ``same`` both arrays are one subtree, and
    each pair comes out once.
    """
    zeros = np.zeros(1, np.int64)
    lo_a, hi_a, lo_b, hi_b = zeros, zeros + len(a), zeros, zeros + len(b)
    spent = zeros + differ
    found_a, found_b = [], []
    while len(lo_a):
        size_a, size_b = hi_a - lo_a, hi_b - lo_b
        small = (size_a * size_b <= _DIRECT) | (depth == 64)
        if small.any():
            count = (size_a * size_b)[small]
            row = np.repeat(np.flatnonzero(small), count)
            k = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            i, j = lo_a[row] + k // size_b[row], lo_b[row] + k % size_b[row]
            near = np.bitwise_count(a[i] ^ b[j]) <= most
            if same:
                near &= i < j
            found_a.append(a[i[near]])
            found_b.append(b[j[near]])
            lo_a, hi_a, lo_b, hi_b, spent = (x[~small] for x in (lo_a, hi_a, lo_b, hi_b, spent))
        if not len(lo_a):
            break
        bit = np.uint64(63 - depth)
        ones_a = np.concatenate(([0], np.cumsum((a >> bit) & np.uint64(1)))).astype(np.int64)
        ones_b = ones_a if same else np.concatenate(([0], np.cumsum((b >> bit) & np.uint64(1)))).astype(np.int64)
        mid_a = hi_a - (ones_a[hi_a] - ones_a[lo_a])
        mid_b = hi_b - (ones_b[hi_b] - ones_b[lo_b])
        nodes = [(lo_a, mid_a, lo_b, mid_b, spent), (mid_a, hi_a, mid_b, hi_b, spent),
                 (lo_a, mid_a, mid_b, hi_b, spent + 1), (mid_a, hi_a, lo_b, mid_b, spent + 1)]
        lo_a, hi_a, lo_b, hi_b, spent = (np.concatenate(x) for x in zip(*nodes))
        alive = (lo_a < hi_a) & (lo_b < hi_b) & (spent <= most)
        if same:  # the mirror image of a pair of nodes finds nothing new
            alive &= lo_a <= lo_b
        lo_a, hi_a, lo_b, hi_b, spent = (x[alive] for x in (lo_a, hi_a, lo_b, hi_b, spent))
        depth += 1
    return (np.concatenate(found_a), np.concatenate(found_b)) if found_a else (a[:0], b[:0])


def _walk_subtrees(most: int):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                a = np.sort(np.asarray(row.members_a, np.int64).view(np.uint64))
                b = a if row.same else np.sort(np.asarray(row.members_b, np.int64).view(np.uint64))
                u, v = trie_pairs(a, b, row.same, row.depth, row.differ, most)
                if len(u):
                    yield pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})
    return walk


def _prefix(depth: int):
    return F.shiftrightunsigned("fp", 64 - depth) if depth else F.lit(0).cast("bigint")


def near_pairs(fps: DataFrame, most: int = MAX_DISTANCE, subtree_size: int = SUBTREE_SIZE) -> DataFrame:
    """Pairs u, v of distinct fingerprints ``fp`` at most ``most`` bits apart."""
    python_tasks(fps.sparkSession)
    nodes = fps.groupBy(_prefix(0).alias("node")).agg(F.count("*").alias("n"))
    open_pairs = materialize(nodes.select(
        F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0).alias("differ"),
        F.col("n").alias("n_a"), F.col("n").alias("n_b")), "trie-pairs")
    depth, found = 0, None
    while True:
        small = (F.col("n_a") <= subtree_size) & (F.col("n_b") <= subtree_size)
        ready = open_pairs.where(small)
        wanted = ready.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        # Only nodes of ready pairs are gathered, and those are small.
        subtrees = (fps.withColumn("node", _prefix(depth)).join(wanted, "node", "left_semi")
                    .groupBy("node").agg(F.collect_list("fp").alias("members")))
        tasks = (ready.join(subtrees.select(F.col("node").alias("a"), F.col("members").alias("members_a")), "a")
                 .join(subtrees.select(F.col("node").alias("b"), F.col("members").alias("members_b")), "b")
                 .select("members_a", "members_b", (F.col("a") == F.col("b")).alias("same"),
                         F.lit(depth).alias("depth"), "differ"))
        pairs = tasks.mapInPandas(_walk_subtrees(most), "u bigint, v bigint")
        found = pairs if found is None else found.unionByName(pairs)
        open_pairs = open_pairs.where(~small)
        if depth == 64 or open_pairs.isEmpty():
            return found
        depth += LEVEL_BITS
        kids = fps.groupBy(_prefix(depth).alias("node")).agg(F.count("*").alias("n")).withColumn(
            "parent", F.shiftrightunsigned("node", LEVEL_BITS))
        deeper = (open_pairs.select("a", "b", "differ")
                  .join(kids.select(F.col("parent").alias("a"), F.col("node").alias("kid_a"), F.col("n").alias("n_a")), "a")
                  .join(kids.select(F.col("parent").alias("b"), F.col("node").alias("kid_b"), F.col("n").alias("n_b")), "b")
                  .withColumn("differ", F.col("differ") + F.bit_count(  # of the bits of this level
                      F.col("kid_a").bitwiseXOR(F.col("kid_b")).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))))
                  .where((F.col("differ") <= most) & ((F.col("a") != F.col("b")) | (F.col("kid_a") <= F.col("kid_b"))))
                  .select(F.col("kid_a").alias("a"), F.col("kid_b").alias("b"), "differ", "n_a", "n_b"))
        open_pairs = materialize(deeper, "trie-pairs")


def group_rows(rows: DataFrame, most: int = MAX_DISTANCE) -> DataFrame:
    """``fp`` and the ``first`` row (smallest id) of its group of near duplicates.

    ``rows`` has fp and an orderable column id; null ids sort after all others.
    """
    fps = materialize(rows.groupBy("fp").agg(F.min("id").alias("id")), "fingerprints")
    roots = connected_components(near_pairs(fps.select("fp"), most))
    placed = fps.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "id", F.coalesce("root", "fp").alias("root"))
    first = placed.groupBy("root").agg(F.min("id").alias("first"))
    return placed.select("fp", "root").join(first, "root").select("fp", "first")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    python_tasks(spark)
    docs = read_table(spark, folder, "documents")
    rows = materialize(docs.select(
        "doc_id", _fingerprints(SHINGLE_WORDS)(text_or_empty("text")).alias("fp")), "simhash")
    groups = group_rows(rows.withColumnRenamed("doc_id", "id"))
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id."""
    python_tasks(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    numbered = materialize(docs.select(
        row, _fingerprints(shingle_words)(text_or_empty("text")).alias("fp"),
        F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"),
                 F.monotonically_increasing_id().alias("unit")).alias("id")), "simhash-rows")
    firsts = group_rows(numbered.select("fp", "id"), most).select(F.col("first.unit").alias("unit")).distinct()
    return (numbered.withColumn("unit", F.col("id.unit")).join(firsts, "unit", "left_semi").select("row.*"))
