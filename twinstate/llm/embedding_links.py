"""Near-duplicate embeddings by product quantisation, reranked exactly.

Vectors of one label link if their cosine reaches a threshold.  A sample fits coarse
centres and, on the residuals, small codebooks for slices of the dimensions.  Every
vector then belongs to the inverted list of its nearest centre, with its residual's codes
and their error.  Each vector length has an index of its own; lengths that are too rare
for one are compared in full.

Two unit vectors at the threshold are a known distance apart.  If they belong to different
lists, the border between the two lists cuts that distance in two parts, and the vector
with the shorter part probes the other's list.  So no probe has to reach farther than half
of the distance, and how much of it points towards another list depends on the data.  A
random sample of vectors is therefore compared with all others; probes reach as far as
any of their links needed, and at least ``deviations`` standard deviations of a difference
that is even in all directions.  Of n sampled vectors with links, this leaves an expected
share of at most 1 / (n + 1) of all such vectors that miss a link.  Where the sample has
fewer than ``LEAST_LINKED`` of them, the direction in which the vectors spread most sets
the reach.  ``deviations=inf`` always probes half of the distance, which misses nothing.

In a list, distances are first estimated from a lookup table of the query's distances to
the codes.  Pairs whose estimate stays too high for the stored error are dropped, all
others are compared exactly in double precision.

Equal vectors are compared once, and each pair in one place only, which counts the link
for both.  Lists are cut into blocks of bounded size, and a task compares one block of
queries with one block of members; it returns counts and a spanning forest of the links,
never all pairs.

Null, zero, non-finite and label-less vectors stay alone.  Every row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinstate.llm.common import materialize, python_tasks, read_table
from twinstate.llm.components import connected_components

MIN_COSINE = 0.93
#: Vectors on which centres and codebooks are fitted, or PER_LIST for each list if that is more.
SAMPLE = 20_000
PER_LIST = 4
#: Vectors for the first list; lists grow as the root of the vectors.
FIRST_LIST = 12
#: Standard deviations of an even difference's way towards another list that probes cover at least.
DEVIATIONS = 3.0
#: Vectors compared with all others to find how far probes must reach.
TRIALS = 4000
#: Trials with links below which they say too little.
LEAST_LINKED = 20
#: Vector lengths with an index; vectors of any further length share one list for each length.
LENGTHS = 16
#: Slices of the dimensions and codes for each slice.
SLICES = 8
CODES = 64
#: Vectors in one block of a list.
BLOCK = 1024
#: Numbers in the largest array that a task builds at once.
CELLS = 1 << 22


class Index(NamedTuple):
    centres: np.ndarray  # lists x dimensions
    codebooks: np.ndarray  # slices x codes x dimensions of a slice
    reach: float = np.inf  # how far towards another list a vector probes
    lean: float = 1.0  # largest cosine between a link's difference and a code's error


def unit_vector(values: np.ndarray | None) -> np.ndarray | None:
    """The vector scaled to length one, or None if it has no direction."""
    if values is None or not len(values):
        return None
    vector = np.array([np.nan if v is None else v for v in values], dtype=np.float64)
    if not np.isfinite(vector).all() or not vector.any():
        return None
    vector = vector / np.abs(vector).max()
    return vector / np.linalg.norm(vector)


def _pieces(rows: int, width: int) -> Iterator[slice]:
    """Slices of ``rows`` whose arrays with ``width`` columns stay within CELLS."""
    step = max(1, CELLS // max(1, width))
    return (slice(k, k + step) for k in range(0, rows, step))


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([np.argmin(_squares(points[p], centres), axis=1)
                           for p in _pieces(len(points), len(centres))] or [np.zeros(0, np.int64)])


def _centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's iterations from random distinct points."""
    distinct = np.unique(points, axis=0)
    rng = np.random.default_rng(0)
    centres = distinct[rng.permutation(len(distinct))[:count]]
    for _ in range(rounds):
        home = _nearest(points, centres)
        size = np.bincount(home, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, home, points)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def _sliced(points: np.ndarray, width: int) -> np.ndarray:
    return np.pad(points, ((0, 0), (0, SLICES * width - points.shape[1]))).reshape(-1, SLICES, width)


def fit_index(sample: np.ndarray, lists: int) -> Index:
    """Coarse centres and residual codebooks from rows of unit vectors."""
    centres = _centres(sample, lists)
    width = -(-sample.shape[1] // SLICES)
    parts = _sliced(sample - centres[_nearest(sample, centres)], width)
    books = np.zeros((SLICES, CODES, width))
    for s in range(SLICES):
        book = _centres(parts[:, s], CODES)
        books[s, :len(book)] = book
        books[s, len(book):] = book[0]
    return Index(centres, books)


def _codes(residuals: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Codes of residuals, and what the codes leave out."""
    books = index.codebooks
    parts = _sliced(residuals, books.shape[2])
    codes = np.stack([_nearest(parts[:, s], books[s]) for s in range(SLICES)], axis=1)
    return codes, (parts - books[np.arange(SLICES), codes]).reshape(len(parts), -1)[:, :residuals.shape[1]]


def _ways(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Own list of each vector, and its distance from the border to every other list."""
    squares = _squares(vectors, centres)
    home = np.argmin(squares, axis=1)
    gain = squares - squares[np.arange(len(home)), home][:, None]
    apart = np.sqrt(_squares(centres[home], centres))
    return home, np.maximum(0, gain - 1e-9) / np.maximum(2 * apart, 1e-300)


def _matrix(vectors, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(-1, dims)


def _try(index_of, trials_of, min_cosine: float):
    """Rows (node, label, vector) to what each trial's links among them need of the index."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, (node, label, points) = index_of.value, trials_of.value
        home, ways = _ways(points, index.centres)
        way, lean = np.full(len(points), -1.0), np.zeros(len(points))
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.iloc[k:k + BLOCK]
                vectors = _matrix(part.vector, points.shape[1])
                t, x = np.nonzero(points @ vectors.T >= min_cosine)
                linked = (label[t] == part.label.to_numpy()[x]) & (node[t] != part.node.to_numpy()[x])
                t, x = t[linked], x[linked]
                if not len(t):
                    continue
                few, x = np.unique(x, return_inverse=True)
                vectors = vectors[few]
                their_home, their_ways = _ways(vectors, index.centres)
                np.maximum.at(way, t, np.minimum(ways[t, their_home[x]], their_ways[x, home[t]]))
                _, error = _codes(vectors - index.centres[their_home], index)
                for p in _pieces(len(t), points.shape[1]):
                    apart, left = points[t[p]] - vectors[x[p]], error[x[p]]
                    size = np.linalg.norm(apart, axis=1) * np.linalg.norm(left, axis=1)
                    np.maximum.at(lean, t[p], (apart * left).sum(1) / np.maximum(size, 1e-300))
        hit = np.flatnonzero(way >= 0)
        yield pd.DataFrame({"trial": hit, "way": way[hit], "lean": lean[hit]})
    return compare


def _draw(rows: DataFrame, total: int, count: int, seed: int) -> list[Row]:
    """About ``count`` random rows of ``total``, and no more."""
    return rows.sample(min(1.0, 1.2 * count / max(total, 1)), seed=seed).limit(count).collect()


def _fitted(nodes: DataFrame, total: int, dims: int, min_cosine: float, sample_rows: int, deviations: float,
            trial_rows: int) -> Index:
    """Index for the ``total`` rows of ``nodes``, all of them vectors of length ``dims``."""
    context = nodes.sparkSession.sparkContext
    lists = max(1, int((total / FIRST_LIST) ** 0.5))
    drawn = (_draw(nodes.select("vector"), total, max(sample_rows, PER_LIST * lists), seed=1)
             or nodes.select("vector").limit(1).collect())
    sample = _matrix([r.vector for r in drawn], dims)
    index = fit_index(sample, lists)
    farthest = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    even = deviations / dims ** 0.5
    if even >= 1 or lists == 1:
        return index._replace(reach=farthest / 2)
    trials = _draw(nodes.select("node", "label", "vector"), total, trial_rows, seed=2)
    needed = None
    if trials:
        trials_of = context.broadcast((np.array([r.node for r in trials]), np.array([r.label for r in trials]),
                                       _matrix([r.vector for r in trials], dims)))
        needed = (nodes.select("node", "label", "vector")
                  .mapInPandas(_try(context.broadcast(index), trials_of, min_cosine), "trial int, way double, lean double")
                  .groupBy("trial").agg(F.max("way").alias("way"), F.max("lean").alias("lean"))
                  .agg(F.count("*").alias("linked"), F.max("way").alias("way"), F.max("lean").alias("lean")).first())
    if needed is None or needed.linked < LEAST_LINKED:
        spread = np.linalg.eigvalsh(np.atleast_2d(np.cov(sample.T, bias=True)))
        widest = deviations * (spread[-1] / max(spread.sum(), 1e-300)) ** 0.5
        return index._replace(reach=farthest * min(1.0, max(even, widest)) / 2)
    return index._replace(reach=min(farthest / 2, max(farthest * even / 2, needed.way + 1e-9)),
                          lean=min(1.0, max(even, needed.lean + 1e-6)))


def _place(indexes_of):
    """Rows (node, dims, vector, ...) with their list, codes, error and the lists to probe."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, rows in batch.groupby("dims"):
                index = indexes_of.value.get(dims)
                if index is None:
                    yield rows.assign(home=0, codes=b"", error=0.0, probes=[[0]] * len(rows))
                    continue
                for piece in _pieces(len(rows), max(dims, len(index.centres))):
                    part = rows.iloc[piece]
                    vectors = _matrix(part.vector, dims)
                    home, ways = _ways(vectors, index.centres)
                    codes, left = _codes(vectors - index.centres[home], index)
                    row, probe = np.nonzero(ways <= index.reach)
                    yield part.assign(
                        home=home, codes=[c.tobytes() for c in codes.astype(np.uint8)], error=np.linalg.norm(left, axis=1),
                        probes=np.split(probe, np.searchsorted(row, np.arange(1, len(part)))))
    return place


def _near(queries: np.ndarray, members: list, centre: np.ndarray, index: Index, min_cosine: float) -> np.ndarray:
    """Members x queries that may link, by the table of the queries' distances to the codes."""
    codes = np.frombuffer(b"".join(m["codes"] for m in members), dtype=np.uint8).reshape(-1, SLICES)
    error = np.array([m["error"] for m in members])
    parts = _sliced(queries - centre, index.codebooks.shape[2])
    estimate = np.zeros((len(members), len(queries)))
    for s in range(SLICES):
        estimate += _squares(index.codebooks[s], parts[:, s])[codes[:, s]]
    limit = max(0.0, 2 - 2 * min_cosine)
    return estimate <= (limit + error ** 2 + 2 * index.lean * limit ** 0.5 * error + 1e-9)[:, None]


def _compare(indexes_of, min_cosine: float):
    """Blocks of queries and members to counts and spanning links."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                index = indexes_of.value.get(row.dims)
                queries = _matrix([v["vector"] for v in row.queries], row.dims)
                members = _matrix([v["vector"] for v in row.members], row.dims)
                q_node, q_size, q_home = (np.array([v[c] for v in row.queries]) for c in ("node", "size", "home"))
                m_node, m_size = (np.array([v[c] for v in row.members]) for c in ("node", "size"))
                near = (np.ones((len(members), len(queries)), bool) if index is None else
                        _near(queries, row.members, index.centres[row.list], index, min_cosine))
                near &= (q_home != row.list) | (q_node < m_node[:, None])
                if near.mean() > 0.05:
                    m, q = np.nonzero(near & (members @ queries.T >= min_cosine))
                else:
                    m, q = np.nonzero(near)
                    keep = np.concatenate([np.einsum("ij,ij->i", members[m[p]], queries[q[p]])
                                           for p in _pieces(len(m), row.dims)] or [np.zeros(0)]) >= min_cosine
                    m, q = m[keep], q[keep]
                if not len(m):
                    continue
                # Where both probe the other's list, the pair counts in the list of the later node.
                probes = [np.asarray(v["probes"], dtype=np.int64) for v in row.members]
                lists = 1 + max(int(q_home.max()), *(int(p.max()) for p in probes))
                visits = np.repeat(np.arange(len(probes)), [len(p) for p in probes]) * lists + np.concatenate(probes)
                once = (q_node[q] < m_node[m]) | ~np.isin(m * lists + q_home[q], visits)
                m, q = m[once], q[once]
                u, v = _forest(q_node[q], m_node[m])
                ends = np.concatenate([q_node, m_node])
                links = np.concatenate([np.bincount(q, weights=m_size[m], minlength=len(q_node)),
                                        np.bincount(m, weights=q_size[q], minlength=len(m_node))]).astype(np.int64)
                hit = np.flatnonzero(links)
                yield pd.DataFrame({
                    "u": np.concatenate([ends[hit], u]), "v": np.concatenate([ends[hit], v]),
                    "links": np.concatenate([links[hit], np.zeros(len(u), np.int64)])})
    return compare


def _forest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few edges that connect the same nodes as the edges (u, v)."""
    nodes, flat = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = flat[:len(u)], flat[len(u):]
    root = np.arange(len(nodes))
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            moved = np.flatnonzero(root != np.arange(len(nodes)))
            return nodes[moved], nodes[root[moved]]
        root = low


@F.pandas_udf(T.BinaryType())
def _unit_bytes(values: pd.Series) -> pd.Series:
    vectors = (unit_vector(v) for v in values)
    return pd.Series([None if v is None else v.tobytes() for v in vectors])


def _block_pairs(entries: DataFrame) -> DataFrame:
    """Every block of queries to a list beside every block of its members, each pair under its own key."""
    key = ["label", "dims", "list"]
    probing = entries.select("label", "dims", F.explode("probes").alias("list"), "node", "size", "home", "vector")
    sizes = probing.groupBy(*key).agg(
        F.ceil(F.count("*") / BLOCK).alias("query_blocks"),
        F.ceil(F.count(F.when(F.col("home") == F.col("list"), 1)) / BLOCK).alias("member_blocks")).where("member_blocks > 0")
    queries = (probing.join(sizes, key)
               .groupBy(*key, "member_blocks", F.pmod(F.xxhash64("node"), "query_blocks").alias("query_block"))
               .agg(F.collect_list(F.struct("node", "size", "home", "vector")).alias("queries"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("member_blocks") - 1))))
    members = (entries.withColumn("list", F.col("home")).join(sizes, key)
               .groupBy(*key, F.pmod(F.xxhash64("node"), "member_blocks").alias("block"))
               .agg(F.collect_list(F.struct("node", "size", "codes", "error", "probes", "vector")).alias("members")))
    return queries.join(members, [*key, "block"]).select("dims", "list", "queries", "members")


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, sample_rows: int = SAMPLE,
                 deviations: float = DEVIATIONS, trial_rows: int = TRIALS) -> DataFrame:
    """Links of each row of ``vectors`` (vec_id, embedding, label).

    Returns vec_id, n_links, component_id and kept.
    """
    spark = vectors.sparkSession
    python_tasks(spark)
    rows = materialize(vectors.select("vec_id", "label", _unit_bytes("embedding").alias("vector")), "vectors")
    usable = rows.where(F.col("vector").isNotNull() & F.col("label").isNotNull())
    # Equal vectors of a label are one node; its id is that of its first row.
    nodes = materialize(usable.groupBy("label", "vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("size")).withColumn(
        "node", F.monotonically_increasing_id()).withColumn("dims", (F.length("vector") / 8).cast("int")), "vector-nodes")
    lengths = nodes.groupBy("dims").count().where(F.col("count") > BLOCK // 8).orderBy(F.desc("count"), "dims").limit(LENGTHS)
    indexes = spark.sparkContext.broadcast({
        r["dims"]: _fitted(nodes.where(F.col("dims") == r["dims"]), r["count"], r["dims"], min_cosine, sample_rows,
                           deviations, trial_rows) for r in lengths.collect()})
    placed = nodes.select("label", "dims", "node", "size", "vector")
    entries = materialize(placed.mapInPandas(_place(indexes), T.StructType(placed.schema.fields + [
        T.StructField("home", T.IntegerType()), T.StructField("codes", T.BinaryType()),
        T.StructField("error", T.DoubleType()), T.StructField("probes", T.ArrayType(T.IntegerType()))])), "vector-lists")
    found = materialize(_block_pairs(entries).mapInPandas(
        _compare(indexes, min_cosine), "u bigint, v bigint, links bigint"), "vector-links")
    links = found.where("u = v").groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("u != v").select("u", "v"))
    placed = nodes.join(links, "node", "left").join(roots, "node", "left").select(
        "label", "vector", "first", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("root"))
    groups = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    by_vector = placed.join(groups, "root").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"), "n_links", "component_id")
    return (rows.join(by_vector, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings of equal label."""
    return link_vectors(read_table(spark, folder, "embeddings"))
