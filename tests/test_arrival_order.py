"""Arrival order for feeds that only carry per-feed offsets.

Keys, offsets and times are made up for the test.
"""

import datetime as dt
import random

from twinstate.sources.feeds import arrival_order

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _brute(rows):
    out = {}
    by = {}
    for r in rows:
        by.setdefault((r[1], r[0]), []).append(r)
    ranked = []
    for (key, channel), items in by.items():
        items.sort(key=lambda r: r[2])
        tmax = None
        for r in items:
            tmax = r[3] if tmax is None else max(tmax, r[3])
            ranked.append((key, tmax, 0 if channel == "desired" else 1, r[2], r))
    for key in {r[0] for r in ranked}:
        mine = sorted((x for x in ranked if x[0] == key), key=lambda x: (x[1], x[2], x[3]))
        for i, x in enumerate(mine, 1):
            out[(x[4][0], x[4][2])] = i
    return out


def test_arrival_order_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for channel in ("reported", "desired"):
        for off in range(120):
            key = rng.choice(["hot", "hot", "a", "b"])
            # Clocks drift and sometimes step back.
            ts = T0 + dt.timedelta(seconds=off * 10 + rng.randrange(-40, 40))
            rows.append((channel, key, off, ts))
    df = spark.createDataFrame(rows, "channel string, device_key string, offset long, record_ts timestamp")
    got = {(r["channel"], r["offset"]): r["seq"] for r in arrival_order(df).collect()}
    assert got == _brute(rows)


def test_arrival_order_chunked(spark):
    from pyspark.sql import functions as F
    from twinstate.operators.scan import plan_chunking
    rng = random.Random(5)
    rows = [(c, rng.choice(["hot", "a"]), off,
             T0 + dt.timedelta(seconds=off * 10 + rng.randrange(-30, 30)))
            for c in ("reported", "desired") for off in range(150)]
    df = spark.createDataFrame(rows, "channel string, device_key string, offset long, record_ts timestamp")
    by_offset = plan_chunking(df, "offset", 40)
    by_time = plan_chunking(df.select("device_key", F.unix_micros("record_ts").alias("t")), "t", 40)
    got = {(r["channel"], r["offset"]): r["seq"] for r in
           arrival_order(df, offset_chunking=by_offset, time_chunking=by_time).collect()}
    assert got == _brute(rows)
