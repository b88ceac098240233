"""The batch run of the whole dataflow over made-up records."""

from tests.test_scan_passes import records
from twinstate.plans.dataflow import run_dataflow


def test_batch_run_reads_payloads_once(spark, tmp_path):
    paths = run_dataflow(records(spark), str(tmp_path / "out"))
    assert [spark.read.parquet(p).count() for p in (paths.alerts, paths.twins, paths.quarantine)] == [1, 1, 1]
    stored = spark.read.parquet(str(tmp_path / "out" / "checked"))
    assert {r["seq"] for r in stored.where("payload IS NOT NULL").collect()} == {4}
