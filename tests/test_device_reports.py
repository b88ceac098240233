"""Reports on power, danger and broker topics, with answers worked out by hand."""

from datetime import date

from pyspark.sql import functions as F

from twinstate.operators import activity, alerts
from twinstate.operators.scan import plan_chunking
from twinstate.sources import topic_log

DAY = 86400


def _valid(spark, rows):
    """Rows (channel, seq, device, second, power, wind) as checked records."""
    return spark.createDataFrame(
        rows, "channel string, seq bigint, device_key string, s bigint, power string, wind_speed_mph double").select(
        "*", F.timestamp_seconds("s").alias("record_ts"), F.upper("channel").alias("type"),
        F.when((F.col("wind_speed_mph") > 65) & ~F.isnan("wind_speed_mph"), "alert").otherwise("twin").alias("route"))


def test_uptime_is_cut_at_midnight(spark):
    valid = _valid(spark, [
        ("reported", 1, "a", DAY - 10, "ON", 1.0), ("reported", 2, "a", 2 * DAY + 5, None, 1.0),
        ("reported", 2, "a", 2 * DAY + 5, None, 1.0), ("reported", 3, "a", 2 * DAY + 6, "OFF", 1.0),
        ("reported", 4, "a", 3 * DAY, "ON", 1.0), ("reported", 5, "b", 7, "ON", 1.0),
        ("desired", 6, "a", 4 * DAY, "ON", 1.0), ("reported", 7, None, 4 * DAY, "ON", 1.0)])
    want = {("a", date(1970, 1, 1), 10.0, 0.0, 0.0), ("a", date(1970, 1, 2), 86400.0, 0.0, 0.0),
            ("a", date(1970, 1, 3), 5.0, 86394.0, 1.0)}
    chunks = plan_chunking(valid.select("device_key", (F.col("s") * 1_000_000).alias("t")), "t", 2)
    assert not chunks.single
    assert {tuple(r) for r in activity.turbine_uptime_daily(valid).collect()} == want
    assert {tuple(r) for r in activity.turbine_uptime_daily(valid, chunking=chunks).collect()} == want


def test_flapping_needs_more_than_n_switches(spark):
    powers = ["ON", "OFF", None, "OFF", "ON", "OFF", "ON"]
    rows = [("reported", i, "a", i, p, 1.0) for i, p in enumerate(powers)]
    rows += [("reported", 10 + i, "b", i, p, 1.0) for i, p in enumerate(powers[:-1])]
    got = alerts.alert_flapping(_valid(spark, rows)).select("device_key", F.unix_timestamp("hour_start"), "switches")
    assert [tuple(r) for r in got.collect()] == [("a", 0, 4)]


def test_unsafe_starts_look_at_the_latest_reading(spark):
    valid = _valid(spark, [
        ("desired", 1, "a", 1, "ON", None), ("reported", 2, "a", 2, "OFF", 70.0), ("desired", 3, "a", 3, "ON", None),
        ("desired", 4, "a", 4, "OFF", None), ("desired", 5, "a", 5, "ON", 80.0), ("reported", 6, "a", 6, "ON", 65.0),
        ("desired", 7, "a", 7, "ON", None), ("reported", 8, "a", 8, "ON", float("nan")), ("desired", 9, "a", 9, "ON", None),
        ("desired", 10, "b", 10, "ON", None)])
    got = alerts.unsafe_start_commands(valid).select("seq", "reading_seq", "wind_speed_mph").collect()
    assert {tuple(r) for r in got} == {(3, 2, 70.0), (5, 2, 70.0)}


def test_danger_that_the_twin_does_not_show(spark):
    valid = _valid(spark, [("reported", 1, "a", 1, "ON", 10.0), ("reported", 2, "a", 2, "ON", 90.0),
                           ("reported", 3, "b", 3, "ON", 90.0), ("reported", 4, "b", 4, "ON", 10.0),
                           ("reported", 5, "c", 5, "ON", 66.0)])
    current = spark.createDataFrame([("a", "then", 10.0, "ON"), ("b", "now", 10.0, "ON")], (
        "device_key string, reported_timestamp string, reported_wind_speed_mph double, reported_power string"))
    got = alerts.twins_missing_danger(valid, current).drop("record_ts").collect()
    assert {tuple(r) for r in got} == {("a", 2, 90.0, "then", 10.0, "ON"), ("c", 5, 66.0, None, None, None)}


def test_arrival_follows_offsets_when_clocks_fall_back(spark, tmp_path):
    reported, desired = "reported-state-events", "desired-state-events"
    rows = [(reported, 0, 10, "a", "x", 100), (reported, 0, 12, "a", "y", 50), (reported, 0, 12, "a", "y", 50),
            (desired, 1, 3, "a", "z", 100), (desired, 1, 9, "a", None, 60), (reported, 2, 1, "a", "w", 70),
            (reported, 0, 11, None, "v", 1), ("other", 0, 1, "a", "u", 1)]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string, s bigint").select(
        "topic", "partition", "offset", "key", "value", F.timestamp_seconds("s").alias("timestamp")).write.parquet(
        f"{tmp_path}/log")
    log = topic_log.read_topic_log(spark, f"{tmp_path}/log")
    want = {("reported", 2, 1, 70, 1), ("desired", 1, 3, 100, 2), ("desired", 1, 9, 100, 3), ("reported", 0, 10, 100, 4),
            ("reported", 0, 12, 100, 5), ("reported", 0, 11, None, None)}
    chunks = {"offset_chunking": plan_chunking(log.select("device_key", "offset"), "offset", 2),
              "time_chunking": plan_chunking(log.select("device_key", F.unix_micros("record_ts").alias("t")), "t", 2)}
    for options in ({}, chunks):
        got = topic_log.number_arrivals(log, **options).select(
            "channel", "partition", "offset", F.unix_timestamp("arrival_ts"), "arrival").collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
