"""Approximate fleet counts from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from twinstate.functions.instants import utc_day


def approx_distinct_devices_per_day(readings: DataFrame, alerts: DataFrame,
                                    lg_config_k: int = 14) -> DataFrame:
    """Distinct reporting and alerting devices per UTC day from HLL sketches.

    Sketches are built per partition and merged, so each day shuffles a few
    kilobytes however many readings it has.  With ``lg_config_k=14`` the
    relative error is about 1.6% and small counts are kept as exact lists.
    """
    day = utc_day(F.col("record_ts")).alias("day")
    rep = (readings.groupBy(day)
           .agg(F.hll_sketch_agg("device_key", lg_config_k).alias("_r")))
    alr = (alerts.filter(F.col("device_key").isNotNull()).groupBy(day)
           .agg(F.hll_sketch_agg("device_key", lg_config_k).alias("_a")))
    both = rep.join(alr, "day", "left")
    return both.select(
        "day",
        F.hll_sketch_estimate("_r").alias("reporting_devices"),
        F.coalesce(F.hll_sketch_estimate("_a"), F.lit(0)).cast("long").alias("alerting_devices"))


def heavy_hitter_devices(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices producing at least ``share`` of the records.

    Counting per device is a map-side-combined aggregation, so the shuffle
    carries one row per device and partition; the total is a one-row
    aggregate broadcast back.  Counts are exact, which is within any
    approximation bound.
    """
    keyed = records.filter(F.col("device_key").isNotNull())
    per_key = keyed.groupBy("device_key").agg(F.count(F.lit(1)).alias("approx_records"))
    total = keyed.agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.crossJoin(F.broadcast(total))
            .filter(F.col("approx_records") >= F.lit(share) * F.col("_n"))
            .select("device_key", "approx_records"))
