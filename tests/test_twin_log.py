"""The streaming run equals the batch jobs however the feeds are landed, split and stopped.

Hand-built records and payloads are made up for the tests.
"""

import os
import time

import pytest
from pyspark.sql import functions as F

from tests import helpers, model
from twinstate.plans import dataflow, reports, stream_reports
from twinstate.sources.feeds import read_feeds
from twinstate.streaming import jobs
from twinstate.streaming.twin_log import TwinLog


def rows(df, *columns):
    return sorted(map(repr, df.select(*columns).collect() if columns else df.collect()))


def land(spark, folder, target, parts):
    """Both feeds as files in the order of arrival, cut differently: ``parts`` files for each."""
    for channel, count in parts.items():
        feed = spark.read.parquet(os.path.join(folder, f"{channel}_events.parquet"))
        seqs = sorted(r.seq for r in feed.select("seq").distinct().collect())
        cuts = [seqs[len(seqs) * i // count] for i in range(count)] + [seqs[-1] + 1]
        for i in range(count):
            path = os.path.join(target, channel)
            known = set(os.listdir(path)) if os.path.exists(path) else set()
            feed.where(F.col("seq").between(cuts[i], cuts[i + 1] - 1)).coalesce(1).write.mode("append").parquet(path)
            for name in set(os.listdir(path)) - known:
                os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return jobs.StreamSources(reported=f"{target}/reported", desired=f"{target}/desired", files_per_batch=1)


@pytest.fixture(scope="module")
def batch(spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, "odd")
    paths = dataflow.run_dataflow(read_feeds(spark, folder), str(tmp_path_factory.mktemp("batch")))
    return rows(dataflow.read_outputs(spark, paths)), rows(spark.read.parquet(paths.quarantine), "seq", "reason")


def expected_deletions(folder):
    """Deleted twins, from the inputs of each key one by one."""
    inputs = helpers.twin_inputs(folder)
    end = max(model.ts_us(r["record_ts"]) for r in inputs)
    by_key, out, period = {}, [], 5 * model.MINUTE
    for record in sorted(inputs, key=lambda r: r["seq"]):
        by_key.setdefault(record["device_key"], []).append(record)
    for records in by_key.values():
        desired = reported = None
        for record, following in zip(records, [*records[1:], None]):
            if record["state"]["type"] == "DESIRED":
                desired = record["state"]
            elif record["state"]["type"] == "REPORTED":
                reported = record["state"]
            instant = reported and model.instant_us(reported["timestamp"])
            if instant is None:
                continue
            time = model.ts_us(record["record_ts"])
            swept = max(-(-(instant + 7 * model.DAY) // period), time // period + 1) * period
            if swept <= (model.ts_us(following["record_ts"]) if following else end):
                out.append((record["seq"], swept, desired is not None, reported["timestamp"]))
                desired = reported = None
    return sorted(out)


@pytest.mark.parametrize("parts", [{"reported": 4, "desired": 1}, {"reported": 1, "desired": 3}])
def test_any_split_gives_the_batch_rows(spark, data_dir, tmp_path, batch, parts):
    folder = os.path.join(data_dir, "odd")
    source = jobs.read_stream(spark, land(spark, folder, str(tmp_path / "landing"), parts))
    log = TwinLog(spark, str(tmp_path / "log")).run(source)
    assert rows(log.outputs()) == batch[0]
    assert rows(log.quarantine(), "seq", "reason") == batch[1]
    deleted = log.expired().select("last_seq", F.unix_micros("swept_at"), F.col("desired_type").isNotNull(), "reported_timestamp")
    got = sorted(map(tuple, deleted.collect()))
    assert [(s, t, r) for s, t, _, r in got] == [(s, t, r) for s, t, _, r in expected_deletions(folder)]
    # A new reader of the folder sees the same.
    assert rows(TwinLog(spark, str(tmp_path / "log")).expired()) == rows(log.expired())


def made_up_feeds(folder):
    """Five days of one busy and one silent turbine."""
    def record(seq, day, hour, key, channel, wind, stamp=None):
        stamp = stamp or f"2025-03-{day:02d}T{hour:02d}:00:00Z"
        return {"seq": seq, "device_key": key, "channel": channel, "record_ts": f"2025-03-{day:02d} {hour:02d}:00:00",
                "payload": f'{{"timestamp":"{stamp}","wind_speed_mph":{wind},"power":"ON","type":"{channel.upper()}"}}'}
    return [record(1, 1, 1, "A", "desired", "null"), record(2, 1, 2, "A", "reported", 20), record(3, 1, 3, "A", "reported", 90),
            record(4, 2, 1, "B", "reported", 10, "2025-02-24T12:00:00Z"), record(5, 2, 2, "B", "desired", "null"),
            record(6, 3, 1, "A", "reported", 70), record(7, 3, 5, "A", "reported", 30), record(8, 4, 1, "A", "reported", 31),
            record(9, 4, 9, "A", "desired", 5), record(10, 5, 1, "A", "reported", 32)]


@pytest.fixture
def small_tables(spark, tmp_path):
    feeds = made_up_feeds(tmp_path)
    for channel in ("reported", "desired"):
        part = [(r["seq"], r["device_key"], r["payload"], r["record_ts"]) for r in feeds if r["channel"] == channel]
        (spark.createDataFrame(part * 2, "seq bigint, device_key string, payload string, ts string")
         .select("seq", "device_key", "payload", F.to_timestamp("ts").alias("record_ts"))
         .coalesce(1).write.parquet(f"{tmp_path}/{channel}_events.parquet"))
    stored = '{"desired":{"timestamp":null,"wind_speed_mph":null,"power":null,"type":null},"reported":%s}'
    state = '{"timestamp":"2025-02-27T00:00:00Z","wind_speed_mph":1.5,"power":"OFF","type":"REPORTED"}'
    (spark.createDataFrame([("A", stored % state, "2025-02-28 23:59:00"), ("C", stored % state, "2025-02-28 23:59:00"), ("D", "{", "2025-02-28 23:59:00")],
                           "device_key string, twin_json string, ts string")
     .select("device_key", "twin_json", F.to_timestamp("ts").alias("dumped_at")).write.parquet(f"{tmp_path}/twin_store_dump.parquet"))
    return str(tmp_path)


def test_stopped_run_never_shows_one_output_alone(spark, small_tables):
    got = stream_reports.joint_output_commit(spark, small_tables, stop_day="2025-03-03")
    assert sorted((r.seq, r.output, r.seen_at_stop) for r in got.collect()) == [
        (2, "twin", True), (3, "alert", True), (5, "twin", True), (6, "alert", False), (7, "twin", False), (8, "twin", False),
        (9, "twin", False), (10, "twin", False)]
    assert all(r.seen_at_stop for r in stream_reports.joint_output_commit(spark, small_tables, stop_day="2025-04-01").collect())


def test_silent_twin_is_deleted_once(spark, small_tables):
    # B's report of 24 February, noon, is seven days old on 3 March, when only A still reports.
    assert [(r.device_key, r.last_seq, str(r.swept_at), r.desired_type) for r in
            stream_reports.expired_twins_stream(spark, small_tables).collect()] == [("B", 5, "2025-03-03 12:00:00", "DESIRED")]


@pytest.mark.parametrize("cut_at", ["2025-02-01T00:00:00Z", "2025-03-03T02:00:00Z", "2025-04-01T00:00:00Z"])
def test_handover_continues_the_first_run(spark, small_tables, cut_at):
    got = stream_reports.twin_stream_handover(spark, small_tables, cut_at)
    want = reports.twin_store_restore(spark, small_tables)
    assert rows(got, *want.columns) == rows(want)
    assert all((r.run == 1) == (r.record_ts.isoformat() < cut_at) for r in got.collect())


def test_every_update_has_one_lag(spark, small_tables):
    before = time.time()
    (a, b) = stream_reports.twin_update_lag(spark, small_tables).orderBy("device_key").collect()
    assert (a.updates, b.updates) == (5, 1) and a.min_lag_seconds < a.avg_lag_seconds < a.max_lag_seconds
    last = 1_741_136_400  # 5 March, one o'clock
    assert before - last <= a.min_lag_seconds <= time.time() - last


def test_copies_that_land_later_count_once(spark, small_tables, tmp_path):
    source = jobs.table_sources(small_tables)
    log = TwinLog(spark, str(tmp_path / "log"))
    raw = read_feeds(spark, small_tables)
    log.take(raw.where("seq <= 5"), 0)
    log.take(raw.where("seq between 3 and 8"), 1)
    log.take(raw.where("seq between 3 and 8"), 1)
    log.take(raw, 2)
    log.release(finish=True)
    want = jobs.run_dataflow_stream(spark, source, str(tmp_path / "other"))
    assert rows(log.outputs()) == rows(want.outputs())


def test_stored_records_are_in_order(spark, tmp_path):
    rows = spark.createDataFrame([(seq * 7 % 100, "twin") for seq in range(100)], "seq long, route string").coalesce(1)
    path = TwinLog(spark, str(tmp_path))._write_records(rows)
    assert [r["seq"] for r in spark.read.parquet(path).collect()] == list(range(100))
