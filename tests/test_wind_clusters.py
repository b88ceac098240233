"""Clusters of turbines by their wind, over made-up readings."""

from datetime import datetime, timedelta

from twinstate.operators import models


def test_readings_are_profiled_once(spark):
    start = datetime(2025, 3, 1)
    rows = [(f"T-{k}", k * 100 + hour, start + timedelta(hours=hour), float(10 + (hour if k % 2 else 24 - hour)))
            for k in range(6) for hour in range(24)]
    readings = spark.createDataFrame(rows, "device_key string, seq long, record_ts timestamp, wind_speed_mph double")
    found = models.wind_clusters(readings, k=2)
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
    clusters = {row.device_key: row.cluster for row in found.collect()}
    assert {clusters[f"T-{k}"] for k in (0, 2, 4)} != {clusters[f"T-{k}"] for k in (1, 3, 5)}
    assert len(set(clusters.values())) == 2 and len(clusters) == 6
