"""Running aggregates per key in arrival order, safe against hot keys.

Many jobs here fold a key's records in ``seq`` order: the twin keeps the
last state of each type, a run of equal readings is cut where the value
changes, a moving average is carried forward.  A window partitioned by the
key alone would send every record of a hot turbine (a tenth or more of the
fleet's traffic) through one task.  Instead the history of each *hot* key
is cut into chunks along the ordering column (contiguous ranges of equal
width over that key's own range), and a running aggregate is computed in
two levels:

1. inside each ``(key, chunk)`` with an ordinary window, and
2. across chunks, from a small per-``(key, chunk)`` summary whose running
   aggregate over earlier chunks is joined back as a carry-in.

Last-non-null, sum, max and min are associative, so the two levels give
exactly the single-window result.  Ordinary keys stay whole (chunk 0), so
the summaries hold one row per ordinary key plus one per hot chunk.  Hot
keys are found by one map-side-combined count per key; there are at most
``rows / rows_per_chunk`` of them, so their table is broadcast with a
proven bound.  The records are shuffled once, on ``(key, chunk)``.

Only keys with several chunks need a carry-in, so the joined summaries
hold one row per hot chunk and are broadcast.  Jobs that chain several scans
run them through :func:`apart`: the hot keys' rows are then the only ones that
are kept between scans.

Without hot keys the carry step is skipped and the plan is one exchange and
one window per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

KEY = "_scan_key"
CHUNK = "_scan_chunk"
# Sorts compare this number first and the key only where it is equal.
HASH = "_scan_hash"

# What a task sorts in memory grows with these two and not with the input.
DEFAULT_ROWS_PER_CHUNK = 500_000
ROWS_PER_PARTITION = 500_000

_HOT_COLUMNS = ("_hot_low", "_hot_width", "_hot_count")


@dataclass(frozen=True)
class Chunking:
    """Keys too busy for one task, each cut into ``count`` equal-width
    ranges of the ordering column: ``hot`` rows are ``(*key values, low,
    width, count)`` for the key columns ``keys``.  ``rows`` is the number of
    records counted, if known."""

    keys: tuple[str, ...] = ()
    hot: tuple[tuple, ...] = ()
    rows: int = 0

    @property
    def single(self) -> bool:
        return not self.hot

    @property
    def count(self) -> int:
        """Chunks over all keys (each ordinary key counts as one)."""
        return sum(h[-1] for h in self.hot)


SINGLE = Chunking()

_kept: ContextVar[list[DataFrame] | None] = ContextVar("kept", default=None)


@contextmanager
def released() -> Iterator[None]:
    """Free the rows that chunked scans inside the block kept, when it ends.

    For jobs that write their results within the block.
    """
    mine: list[DataFrame] = []
    token = _kept.set(mine)
    try:
        yield
    finally:
        _kept.reset(token)
        for df in mine:
            df.unpersist()


def plan_chunking(df: DataFrame, column: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                  by: tuple[str, ...] = ("device_key",)) -> Chunking:
    """Find the keys with more than ``rows_per_chunk`` records and cut each
    into chunks of about that many records along ``column``.

    Runs one aggregation per key (count, min, max) over ``df``; pass it the
    narrowest frame with the key and ordering columns, such as the raw
    feed's ``device_key`` and ``seq``.  At most ``rows / rows_per_chunk``
    keys come back to the driver.
    """
    stats = df.groupBy(*by).agg(F.count(F.col(column)).alias("_n"),
                                F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    busy = F.when(F.col("_n") > rows_per_chunk, F.struct(*stats.columns))
    found = stats.agg(F.sum("_n").alias("rows"), F.collect_list(busy).alias("busy")).first()
    hot = []
    for row in found["busy"]:
        n, lo, hi = row["_n"], int(row["_lo"]), int(row["_hi"])
        count = max(1, math.ceil(n / rows_per_chunk))
        width = max(1, math.ceil((hi - lo + 1) / count))
        count = max(1, math.ceil((hi - lo + 1) / width))
        if count > 1:
            hot.append(tuple(row[k] for k in by) + (lo, width, count))
    return Chunking(keys=tuple(by) if hot else (), hot=tuple(hot), rows=found["rows"] or 0)


def apart(job: Callable[[DataFrame, DataFrame | None, Chunking], DataFrame], inputs: DataFrame,
          chunking: Chunking, initial: DataFrame | None = None) -> DataFrame:
    """``job(inputs, initial, chunking)``, run for ordinary and for hot keys by themselves.

    For jobs that treat each key alone.  Ordinary keys need no chunks, so their
    rows pass all scans of the job in one go.
    """
    if chunking.single:
        return job(inputs, initial, chunking)
    hot = F.coalesce(F.col(chunking.keys[0]).isin([h[0] for h in chunking.hot]), F.lit(False))
    ordinary = job(inputs.where(~hot), None if initial is None else initial.where(~hot), Chunking(rows=chunking.rows))
    return ordinary.unionByName(job(inputs.where(hot), None if initial is None else initial.where(hot), chunking))


def _with_chunk(df: DataFrame, chunk_on: str, chunking: Chunking) -> DataFrame:
    key_fields = [df.schema[k] for k in chunking.keys]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields] + [
        T.StructField("_hot_low", T.LongType()), T.StructField("_hot_width", T.LongType()),
        T.StructField("_hot_count", T.IntegerType())])
    hot = df.sparkSession.createDataFrame([list(h) for h in chunking.hot], schema)
    out = df.join(F.broadcast(hot), on=list(chunking.keys), how="left")
    raw = F.floor((F.col(chunk_on) - F.col("_hot_low")) / F.col("_hot_width"))
    chunk = F.when(F.col("_hot_low").isNull(), F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.col("_hot_count") - 1))
    return out.withColumn(CHUNK, chunk.cast("int")).drop(*_HOT_COLUMNS)


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``value`` over the rows before
    (``inclusive=False``) or up to and including (``inclusive=True``) each row.

    ``kind`` is ``last`` (last non-null value), ``sum``, ``max`` or ``min``, or
    ``next``: the value of the row that follows, which must not be null.
    """

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def _spread(df: DataFrame, chunking: Chunking, *columns: str) -> DataFrame:
    """Shuffle by ``columns``, into more partitions than usual if there are many rows."""
    count = math.ceil(chunking.rows / ROWS_PER_PARTITION)
    if count > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(count, *columns)
    return df.repartition(*columns)


def _distinct(df: DataFrame, parts: list[str], columns: list[str]) -> DataFrame:
    """Drop rows that repeat the one before them in the order of ``columns``."""
    this = F.struct(*columns)
    before = F.lag(this).over(Window.partitionBy(*parts).orderBy(*columns))
    return df.withColumn("_copy", this.eqNullSafe(before)).where(~F.col("_copy")).drop("_copy")


def prepare(df: DataFrame, by: list[str], chunk_on: str, chunking: Chunking,
            chunk_override: Column | None = None,
            distinct_on: str | list[str] | None = None) -> DataFrame:
    """Tag rows with their scan key and chunk and shuffle them once.

    ``chunking`` must be keyed by some of the ``by`` columns.  Rows with a
    ``chunk_override`` (such as restored state that precedes all records)
    take that chunk.  ``distinct_on`` drops repeated rows of one record
    (same values of those columns, hence same key and chunk) inside the
    partitions, with no further shuffle; listing the ordering columns lets
    the windows reuse the sort of the de-duplication.
    """
    out = df.withColumn(KEY, F.struct(*[F.col(c) for c in by])).withColumn(HASH, F.xxhash64(*by))
    extra = ([] if distinct_on is None else
             [distinct_on] if isinstance(distinct_on, str) else list(distinct_on))
    if chunking.single:
        # No hot key: partition on the key alone (a constant chunk column
        # would be folded away and hide the partitioning from the planner).
        out = _spread(out, chunking, KEY)
        if extra:
            out = _distinct(out, [HASH, KEY], extra)
        return out.withColumn(CHUNK, F.lit(0))
    out = _with_chunk(out, chunk_on, chunking)
    if chunk_override is not None:
        out = out.withColumn(CHUNK, F.coalesce(chunk_override, F.col(CHUNK)))
    out = _spread(out, chunking, KEY, CHUNK)
    if extra:
        out = _distinct(out, [HASH, KEY, CHUNK], extra)
    return out


def _window_fn(kind: str, value: Column) -> Column:
    if kind == "next":
        return F.lead(value)
    if kind == "last":
        return F.last(value, ignorenulls=True)
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](value)


def _summary_fn(kind: str, value: Column, order: list[str], descending: bool) -> Column:
    if kind in ("last", "next"):
        # A chunk passes on its last value to later chunks, its first row to the one before.
        pick = F.min_by if descending == (kind == "last") else F.max_by
        return pick(value, F.when(value.isNotNull(), F.struct(*order)))
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](value)


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind in ("last", "next"):
        return F.coalesce(local, carry)
    if kind == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def running(df: DataFrame, order: list[str], aggs: list[Running],
            chunking: Chunking, descending: bool = False) -> DataFrame:
    """Add one column per running aggregate to a frame from :func:`prepare`.

    With ``descending`` the rows are folded from the end: ``last`` then
    means the nearest non-null value among the rows that follow.
    """
    sort = [F.col(c).desc() for c in order] if descending else [F.col(c) for c in order]
    parts = [HASH, KEY] if chunking.single else [HASH, KEY, CHUNK]
    base = Window.partitionBy(*parts).orderBy(*sort)
    incl = base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = base.rowsBetween(Window.unboundedPreceding, -1)
    value_cols = {a.name: f"_v_{a.name}" for a in aggs}
    out = df
    for a in aggs:
        out = out.withColumn(value_cols[a.name], a.value)

    def local(a: Running) -> Column:
        frame = base if a.kind == "next" else incl if a.inclusive else excl
        return _window_fn(a.kind, F.col(value_cols[a.name])).over(frame)

    if chunking.single:
        for a in aggs:
            out = out.withColumn(a.name, local(a))
        return out.drop(*value_cols.values())

    # The rows feed both the per-chunk summary and the final windows; keeping
    # them (memory, then local disk; rebuilt from lineage if an executor is
    # lost) stops chained scans from recomputing every earlier stage once per
    # branch.  ``released`` frees them.
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    if (kept := _kept.get()) is not None:
        kept.append(out)
    summary = out.groupBy(KEY, CHUNK).agg(*[
        _summary_fn(a.kind, F.col(value_cols[a.name]), order, descending)
        .alias(f"_s_{a.name}")
        for a in aggs])
    chunk_sort = F.col(CHUNK).desc() if descending else F.col(CHUNK)
    chunks = Window.partitionBy(KEY).orderBy(chunk_sort)
    prior = chunks.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(KEY, CHUNK, F.count(F.lit(1)).over(Window.partitionBy(KEY)).alias("_chunks"), *[
        _window_fn(a.kind, F.col(f"_s_{a.name}")).over(chunks if a.kind == "next" else prior).alias(f"_c_{a.name}")
        for a in aggs]).where("_chunks > 1").drop("_chunks")
    out = out.join(F.broadcast(carry), on=[KEY, CHUNK], how="left")
    for a in aggs:
        # A row's own chunk is always seen by the inclusive frame; earlier
        # chunks arrive through the carry.
        out = out.withColumn(a.name, _combine(a.kind, local(a), F.col(f"_c_{a.name}")))
    return out.drop(*value_cols.values(), *[f"_c_{a.name}" for a in aggs])


def finish(df: DataFrame) -> DataFrame:
    """Drop the scan bookkeeping columns."""
    return df.drop(KEY, CHUNK, HASH)


def previous(df: DataFrame, order: list[str], columns: list[str],
             chunking: Chunking, prefix: str = "prev_", following: bool = False) -> DataFrame:
    """Values of the previous row of the same key (``lag`` by one), nulls
    included, for a frame from :func:`prepare`; with ``following``, of the
    next row (``lead`` by one)."""
    packed = F.struct(*[F.col(c) for c in columns])
    # Both directions read the rows in the same order, so that chained scans sort them once.
    out = running(df, order, [Running("_prev_row", "next" if following else "last", packed, inclusive=False)], chunking)
    for c in columns:
        out = out.withColumn(prefix + c, F.col("_prev_row")[c])
    return out.drop("_prev_row")
