"""Running aggregates of the chunked scan equal a brute-force fold, for one
hot key and many small ones, nulls included, in both directions."""

import random

import pytest
from pyspark.sql import functions as F

from twinstate.operators import scan
from twinstate.operators.scan import Running, plan_chunking


def _rows(seed=3, n=400):
    rng = random.Random(seed)
    seqs = rng.sample(range(1, 10 * n), n)
    out = []
    for s in seqs:
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(25)}"
        value = None if rng.random() < 0.3 else rng.randrange(-50, 50)
        out.append((key, s, value))
    return out


def _fold(rows, kind, inclusive, descending):
    by_key = {}
    for key, seq, v in rows:
        by_key.setdefault(key, []).append((seq, v))
    want = {}
    for items in by_key.values():
        items.sort(reverse=descending)
        acc = None
        for seq, v in items:
            before = acc
            if v is not None:
                if kind == "last":
                    acc = v
                elif kind == "sum":
                    acc = (acc or 0) + v
                elif kind == "max":
                    acc = v if acc is None else max(acc, v)
                else:
                    acc = v if acc is None else min(acc, v)
            want[seq] = acc if inclusive else before
    return want


@pytest.mark.parametrize("rows_per_chunk", [10**9, 37])
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates(spark, rows_per_chunk, descending):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, seq long, v long")
    chunking = plan_chunking(df, "seq", rows_per_chunk, by=("key",))
    if rows_per_chunk < 100:
        assert not chunking.single and chunking.count >= 3
    prepared = scan.prepare(df, ["key"], "seq", chunking)
    specs = [Running(f"{k}_{'i' if inc else 'x'}", k, F.col("v"), inclusive=inc)
             for k in ("last", "sum", "max", "min") for inc in (True, False)]
    out = scan.running(prepared, ["seq"], specs, chunking, descending=descending).collect()
    for spec in specs:
        want = _fold(rows, spec.kind, spec.inclusive, descending)
        got = {r["seq"]: r[spec.name] for r in out}
        if spec.kind == "sum":
            want = {k: (v or 0) for k, v in want.items()}
            got = {k: (v or 0) for k, v in got.items()}
        assert got == want, spec.name


def test_previous_row_keeps_nulls(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "key string, seq long, v long")
    chunking = plan_chunking(df, "seq", 29, by=("key",))
    out = scan.previous(scan.prepare(df, ["key"], "seq", chunking), ["seq"], ["v", "seq"],
                        chunking).collect()
    by_key = {}
    for key, seq, v in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(key, []).append((seq, v))
    want = {}
    for items in by_key.values():
        prev = None
        for seq, v in items:
            want[seq] = prev
            prev = (v, seq)
    got = {r["seq"]: (None if r["prev_seq"] is None else (r["prev_v"], r["prev_seq"])) for r in out}
    assert got == want


def test_partitions_grow_with_the_rows(spark):
    df = spark.createDataFrame(_rows(), "key string, seq long, v long")
    many = scan.Chunking(rows=20 * scan.ROWS_PER_PARTITION)
    assert scan.prepare(df, ["key"], "seq", many).rdd.getNumPartitions() == 20


def test_only_hot_keys_are_kept_between_scans(spark):
    rows = _rows(seed=8)
    df = spark.createDataFrame(rows, "key string, seq long, v long")

    def numbered(part, _, chunks):
        prepared = scan.prepare(part, ["key"], "seq", chunks)
        return scan.finish(scan.running(prepared, ["seq"], [Running("n", "sum", F.lit(1).cast("long"))], chunks))

    with scan.released():
        out = scan.apart(numbered, df, plan_chunking(df, "seq", 37, by=("key",))).collect()
        kept = {r["key"] for frame in scan._kept.get() for r in frame.select("key").distinct().collect()}
    seqs = {}
    for key, seq, _ in sorted(rows, key=lambda r: r[1]):
        seqs.setdefault(key, []).append(seq)
    assert {r["seq"]: r["n"] for r in out} == {s: i for of_key in seqs.values() for i, s in enumerate(of_key, 1)}
    assert kept == {"hot"}
