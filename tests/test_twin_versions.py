"""Stored schedule and daily versions of the twin table, against the plain-Python model."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import model
from tests.helpers import rows_as_tuples, state_tuple, twin_inputs
from twinstate.operators import twin_versions, twins
from twinstate.operators.scan import plan_chunking
from twinstate.plans import reports
from twinstate.plans.tables import Tables
from twinstate.schemas import SLOT_COLUMNS
from twinstate.sources.feeds import feed_paths

TTL = 7 * model.DAY


def table_at(inputs, sweep):
    """key -> slots and last input time after all inputs before ``sweep``, which is the last sweep."""
    _, final = model.twin_run([r for r in inputs if model.ts_us(r["record_ts"]) < sweep], ttl_days=7)
    out = {}
    for key, (desired, reported, _, t) in final.items():
        p = model.instant_us(reported["timestamp"]) if reported else None
        if not (p is not None and sweep > t and sweep - p >= TTL):
            out[key] = state_tuple(desired) + state_tuple(reported)
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_daily_changes_and_tables_read_back(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, name)
    got = reports.twin_table_daily_changes(spark, folder, out_dir=str(tmp_path))
    inputs = twin_inputs(folder)
    days = [model.ts_us(r["record_ts"]) // model.DAY for r in inputs]
    want, before = [], {}
    for day in range(min(days), max(days) + 1):
        now = table_at(inputs, (day + 1) * model.DAY)
        date = dt.date(1970, 1, 1) + dt.timedelta(days=day)
        for key in before.keys() | now.keys():
            if before.get(key) != now.get(key):
                change = "insert" if key not in before else "delete" if key not in now else "update"
                want.append((date, key, change) + (now.get(key) or before[key]))
        before = now
        if day == (min(days) + max(days)) // 2:
            stored = twin_versions.table_of_day(got, date.isoformat())
            assert rows_as_tuples(stored.collect(), ["device_key", *SLOT_COLUMNS]) == sorted(
                ((k, *v) for k, v in now.items()), key=repr)
    assert {r[2] for r in want} == {"insert", "update", "delete"}
    assert rows_as_tuples(got.collect(), ["day", "device_key", "change", *SLOT_COLUMNS]) == sorted(want, key=repr)


def test_daily_changes_do_not_depend_on_chunks(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    chunks = plan_chunking(t.raw.select("device_key", "seq"), "seq", 20)
    assert not chunks.single
    whole, cut = (sorted(map(repr, twin_versions.daily_changes(t.twin_inputs, chunking=c).collect()))
                  for c in (twin_versions.SINGLE, chunks))
    assert whole == cut


def test_schedule_names_the_twins_that_a_sweep_deletes(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    schedule = reports.twin_expiry_schedule(spark, folder, out_dir=str(tmp_path))
    inputs = twin_inputs(folder)
    end = max(model.ts_us(r["record_ts"]) for r in inputs)
    first = end - end % (5 * model.MINUTE) + 5 * model.MINUTE
    current = spark.read.parquet(str(tmp_path / "table")).select("device_key").collect()
    for sweep in (first, first + 2 * model.DAY, first + 30 * model.DAY):
        at = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=sweep)).isoformat() + "Z"
        due = twin_versions.read_schedule(spark, str(tmp_path / "schedule"), due_by=at)
        assert {r.device_key for r in due.collect()} == {r.device_key for r in current} - table_at(inputs, sweep).keys()
    assert schedule.where(F.unix_micros("expires_at") % (5 * model.MINUTE) != 0).count() == 0


def test_sweeps_read_no_later_days(spark, tmp_path):
    times = ["2025-03-01T00:00:00Z", "2025-03-02T00:00:00Z", "2025-03-09T00:00:00Z", "yesterday", None]
    table = spark.createDataFrame([(str(k), t) for k, t in enumerate(times)], "device_key string, reported_timestamp string")
    table = table.withColumn("last_record_ts", F.lit("2025-03-08T12:00:00Z").cast("timestamp"))
    twin_versions.write_schedule(twin_versions.expiry_schedule(table), str(tmp_path / "schedule"))
    due = twin_versions.read_schedule(spark, str(tmp_path / "schedule"), due_by="2025-03-09T00:00:00Z")
    assert sorted(tuple(r) for r in due.select("device_key", F.col("expires_at").cast("string")).collect()) == [
        ("0", "2025-03-08 12:05:00"), ("1", "2025-03-09 00:00:00")]
    assert "PartitionFilters: [isnotnull(due_day" in due._jdf.queryExecution().toString()


@pytest.mark.parametrize("job", [twin_versions.daily_changes, twins.twin_table])
def test_payloads_are_decoded_once(spark, data_dir, job):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    assert t.last_input_us == max(model.ts_us(r["record_ts"]) for r in twin_inputs(t.folder))
    once = job(t.twin_inputs, last_input_us=t.last_input_us)
    # Each feed is one scan.
    assert once._jdf.queryExecution().executedPlan().toString().count("- FileScan") == 2
    assert sorted(map(repr, once.collect())) == sorted(map(repr, job(t.twin_inputs).collect()))


def test_last_input_before_a_long_stretch_of_rejects(spark, tmp_path):
    rows = [(1, "a", '{"power":"ON","type":"DESIRED"}', 0), (2, "a", "{", 40), (3, "a", None, 90)]
    feed = spark.createDataFrame(rows, "seq long, device_key string, payload string, day int").selectExpr(
        "seq", "device_key", "payload", "timestamp'2025-03-01 00:00:00' + make_interval(0, 0, 0, day) AS record_ts")
    for path, kept in zip(feed_paths(str(tmp_path)), (feed.where("seq > 3"), feed)):
        kept.write.parquet(path)
    assert Tables(spark, str(tmp_path)).last_input_us == model.ts_us(dt.datetime(2025, 3, 1))
