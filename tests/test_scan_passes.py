"""The twin jobs read a turbine's history in few passes: rows are sorted once, whatever is derived from them."""

import pytest

from twinstate.operators import twins
from twinstate.schemas import EVENT_COLUMNS, RAW_COLUMNS
from twinstate.streaming.twin_log import TwinLog

INPUTS = ("channel string, seq long, device_key string, record_ts timestamp, timestamp string, wind_speed_mph double, "
          "power string, type string")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job, windows", [
    (twins.twin_history_intervals, 1), (twins.twin_change_log, 2), (twins.twin_updates, 1), (twins.twin_updates_with_ttl, 2),
    (lambda rows: twins.twin_changes(twins.twin_states(rows, ttl_days=7), 0), 2)])
def test_one_sort_and_few_windows(spark, job, windows):
    plan = _plan(job(spark.createDataFrame([], INPUTS).select(*EVENT_COLUMNS)))
    assert plan.count("- Sort [") == 1
    assert plan.count("- Window [") == windows


def records(spark):
    """Made-up records; the second and the last ones are redelivered copies."""
    report = '{"timestamp":"2025-03-01T00:00:00Z","wind_speed_mph":%d,"power":"ON","type":"REPORTED"}'
    rows = [("desired", 1, "a", '{"power":"ON","type":"DESIRED"}'), ("desired", 1, "a", '{"power":"ON","type":"DESIRED"}'),
            ("reported", 2, "a", report % 20), ("reported", 3, "a", report % 80), ("reported", 4, "a", "{"),
            ("reported", 2, "a", report % 20), ("reported", 3, "a", report % 80), ("reported", 4, "a", "{")]
    return spark.createDataFrame(rows, "channel string, seq long, device_key string, payload string").selectExpr(
        "channel", "seq", "device_key", "timestamp'2025-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, seq) AS record_ts",
        "payload").select(*RAW_COLUMNS)


def test_log_stores_a_batch_without_shuffling_it(spark, tmp_path, monkeypatch):
    log, plans = TwinLog(spark, str(tmp_path / "log")), []
    write = log._write_records
    monkeypatch.setattr(log, "_write_records", lambda rows: plans.append(_plan(rows)) or write(rows))
    log.take(records(spark), 0)
    log.release(finish=True)
    assert plans and "Exchange" not in plans[0]
    assert (log.commands().count(), log.updates().count(), log.quarantine().count()) == (1, 1, 1)
