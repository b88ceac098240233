"""The batch-by-batch twin table equals the one-pass table, and replays
leave it unchanged."""

import os
from datetime import datetime

from tests import compare
from twinstate.operators import routing, twins, validate
from twinstate.plans import reports
from twinstate.sources.feeds import read_feeds


def test_batched_table_equals_one_pass(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = reports.twin_table_merge(spark, folder, batches=3)
    inputs = routing.merge_inputs(validate.check_records(read_feeds(spark, folder)))
    want = twins.twin_table(inputs)
    a = compare.spark_rows(got, got.columns)
    b = compare.spark_rows(want, got.columns)
    assert compare.same(a, b), compare.diff(a, b)


def test_replaying_a_batch_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    inputs = routing.merge_inputs(validate.check_records(read_feeds(spark, folder)))
    table = twins.upsert_twin_table(None, inputs).cache()
    again = twins.upsert_twin_table(table, inputs)
    a = compare.spark_rows(twins.flat_twin_table(table), ["device_key", "last_seq"])
    b = compare.spark_rows(twins.flat_twin_table(again), ["device_key", "last_seq"])
    assert a == b or compare.same(a, b)


def _input(seq, slot, power, minute):
    return (slot.lower(), seq, "T-1", datetime(2025, 3, 1, 0, minute), "2025-03-01T00:00:00Z", 10.0, power, slot)


def test_late_batch_fills_its_slot_and_replays_change_nothing(spark, tmp_path):
    """Commands 1 and 3 come after report 5; the later command wins its slot."""
    schema = ("channel string, seq long, device_key string, record_ts timestamp, timestamp string, "
              "wind_speed_mph double, power string, type string")
    reports_batch = spark.createDataFrame([_input(4, "REPORTED", "OFF", 4), _input(5, "REPORTED", "ON", 5)], schema)
    late = spark.createDataFrame([_input(1, "DESIRED", "ON", 1), _input(3, "DESIRED", "OFF", 3)], schema)
    older = spark.createDataFrame([_input(2, "DESIRED", "ON", 2)], schema)
    table = None
    for number, batch in enumerate((reports_batch, late, older, reports_batch, late)):
        twins.upsert_twin_table(table, batch).write.parquet(str(tmp_path / str(number)))
        table = spark.read.parquet(str(tmp_path / str(number)))
    row = table.select("desired.power", "reported.power", "desired_seq", "reported_seq", "last_seq").collect()
    assert [tuple(r) for r in row] == [("OFF", "ON", 3, 5, 5)]


def test_stored_tables_hold_the_result(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    merged = reports.twin_table_merge(spark, folder, batches=2, out_dir=str(tmp_path / "merge"))
    stored = twins.flat_twin_table(spark.read.parquet(str(tmp_path / "merge" / "table-0002")))
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, merged.collect()))
    swept = reports.twin_expiry_sweep(spark, folder, out_dir=str(tmp_path / "sweep"))
    assert spark.read.parquet(str(tmp_path / "sweep" / "table")).count() == swept.count() > 0


def test_merge_does_not_broadcast_the_table(spark):
    state = "struct<timestamp:string,wind_speed_mph:double,power:string,type:string>"
    table = spark.createDataFrame([], f"device_key string, desired {state}, reported {state}, desired_seq long, "
                                      "reported_seq long, last_seq long, last_record_ts timestamp")
    inputs = spark.range(9).selectExpr(
        "'reported' channel", "id seq", "concat('k', id % 2) device_key", "timestamp_seconds(id) record_ts", "'' timestamp",
        "1D wind_speed_mph", "'ON' power", "'REPORTED' type")
    table = table.unionByName(twins.upsert_twin_table(None, inputs))
    plan = twins.upsert_twin_table(table, inputs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
