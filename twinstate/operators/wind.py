"""Wind analytics over valid reported readings.

Input of every job here is the valid reported-channel readings (dangerous
ones included) with a device key and a wind value that is not NaN; see
:func:`wind_readings`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from twinstate.functions.instants import utc_day, utc_hour_of_day, utc_hour_start
from twinstate.operators import scan
from twinstate.operators.scan import SINGLE, Chunking, Running
from twinstate.schemas import REPORTED


#: Decimal digits that the weights inside one block of the moving average may span.
_WEIGHT_DIGITS = 250


def wind_readings(valid: DataFrame) -> DataFrame:
    """Valid reported readings with a key and a real (non-NaN) wind value."""
    return valid.filter((F.col("channel") == REPORTED) & F.col("device_key").isNotNull()
                        & F.col("wind_speed_mph").isNotNull()
                        & ~F.isnan(F.col("wind_speed_mph")))


def wind_stats_per_device_hour(readings: DataFrame) -> DataFrame:
    """Count, min, mean and max wind per device and UTC hour."""
    return (readings.groupBy("device_key",
                             utc_hour_start(F.col("record_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("wind_speed_mph").alias("min_wind"),
                 F.avg("wind_speed_mph").alias("avg_wind"),
                 F.max("wind_speed_mph").alias("max_wind")))


def wind_sliding_max(readings: DataFrame, length: str = "10 minutes",
                     slide: str = "5 minutes") -> DataFrame:
    """Peak wind per device over sliding windows aligned to the epoch."""
    w = F.window("record_ts", length, slide)
    return (readings.groupBy("device_key", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.max("wind_speed_mph").alias("max_wind"))
            .select("device_key", F.col("w.start").alias("window_start"),
                    "readings", "max_wind"))


def top_windy_devices_per_day(readings: DataFrame, top: int = 10,
                              buckets: int = 64) -> DataFrame:
    """The ``top`` devices of each UTC day by peak wind (ties: key ascending).

    Ranking is two-level: a device's peak is first ranked among the devices
    of its hash bucket, and only each bucket's leaders are ranked per day,
    so no task holds a whole day's fleet.
    """
    peaks = (readings.groupBy(utc_day(F.col("record_ts")).alias("day"), "device_key")
             .agg(F.max("wind_speed_mph").alias("max_wind")))
    order = [F.col("max_wind").desc(), F.col("device_key").asc()]
    bucket = F.pmod(F.xxhash64("device_key"), F.lit(buckets))
    leaders = (peaks.withColumn("_b", bucket)
               .withColumn("_r", F.row_number().over(
                   Window.partitionBy("day", "_b").orderBy(*order)))
               .filter(F.col("_r") <= top))
    ranked = leaders.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(*order)))
    return ranked.filter(F.col("rank") <= top).select(
        "day", F.col("rank").cast("int"), "device_key", "max_wind")


def wind_ewma_per_device(readings: DataFrame, alpha: float = 0.3, *,
                         chunking: Chunking = SINGLE, block: int = 512) -> DataFrame:
    """Exponentially weighted moving average of wind per device in seq order.

    ``ewma_1 = wind_1``; ``ewma_n = alpha * wind_n + (1 - alpha) * ewma_{n-1}``.

    The recurrence is unrolled into sums.  Each key's readings are numbered
    and cut into blocks of ``block`` readings; inside a block the sum is a
    window over at most ``block`` rows.  A block starts from the value at the
    end of the one before it, which is the sum of the earlier blocks' local
    ends weighted by ``(1 - alpha) ** (block * distance)``; only the blocks
    whose weight is still above the smallest double are carried, so the
    carry is a bounded fan-out per block and exact in double precision.
    Blocks are shorter for a large ``alpha``, so that no weight overflows.
    """
    decay = 1.0 - alpha
    if decay <= 0.0:
        block = 1
    elif decay < 1.0:
        block = max(1, min(block, int(_WEIGHT_DIGITS * math.log(10) / -math.log(decay))))
    rows = scan.prepare(readings, ["device_key"], "seq", chunking, distinct_on="seq")
    rows = scan.running(rows, ["seq"], [Running("_n", "sum", F.lit(1).cast("long"))], chunking)
    rows = scan.finish(rows)
    rows = (rows.withColumn("_blk", F.floor((F.col("_n") - 1) / F.lit(block)).cast("long"))
            .withColumn("_i", ((F.col("_n") - 1) % F.lit(block)).cast("int")))
    coef = F.when(F.col("_n") == 1, F.lit(1.0)).otherwise(F.lit(alpha))
    term = coef * F.col("wind_speed_mph") * F.pow(F.lit(decay), -F.col("_i"))
    w = (Window.partitionBy("device_key", "_blk").orderBy("_i")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_local", F.pow(F.lit(decay), F.col("_i")) * F.sum(term).over(w))
    reach = _carried_blocks(decay, block)
    ends = (rows.groupBy("device_key", "_blk").agg(F.max_by("_local", "_i").alias("_end"))
            .select("device_key", "_blk", "_end",
                    F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("_m")))
    carry = (ends.groupBy("device_key", (F.col("_blk") + F.col("_m")).alias("_blk"))
             .agg(F.sum(F.col("_end") * F.pow(F.lit(decay), F.lit(block) * (F.col("_m") - 1)))
                  .alias("_carry")))
    out = rows.join(carry, ["device_key", "_blk"], "left")
    ewma = F.col("_local") + F.coalesce(
        F.pow(F.lit(decay), F.col("_i") + 1) * F.col("_carry"), F.lit(0.0))
    return out.select("seq", "device_key", "wind_speed_mph", ewma.alias("ewma"))


def _carried_blocks(decay: float, block: int) -> int:
    """Earlier blocks whose weight ``decay ** (block * (m - 1))`` is above
    the smallest positive double."""
    if decay <= 0.0:
        return 1
    if decay >= 1.0:
        raise ValueError("alpha must be positive")
    return max(1, math.ceil(math.log(5e-324) / math.log(decay) / block) + 1)


def _median_of_counts(counts: DataFrame, group: list[str], value: str, weight: str,
                      out: str) -> DataFrame:
    """Exact median per group from (value, count) rows: the middle value, or
    the mean of the two middle values for an even count."""
    w = Window.partitionBy(*group).orderBy(value)
    cum = counts.withColumn("_hi", F.sum(weight).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cum = cum.withColumn("_lo", F.col("_hi") - F.col(weight) + 1)
    total = F.sum(weight).over(Window.partitionBy(*group))
    cum = cum.withColumn("_n", total)
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    picked = cum.select(
        *group,
        F.when((F.col("_lo") <= k1) & (k1 <= F.col("_hi")), F.col(value)).alias("_a"),
        F.when((F.col("_lo") <= k2) & (k2 <= F.col("_hi")), F.col(value)).alias("_b"))
    return picked.groupBy(*group).agg(
        ((F.max("_a") + F.max("_b")) / 2).alias(out))


def wind_sensor_anomalies(readings: DataFrame, factor: float = 5.0) -> DataFrame:
    """Readings far from the device's daily median: ``|wind - median| >
    factor * mad`` with ``mad > 0`` (median absolute deviation).

    Medians are exact.  They are found from counts per distinct value, so a
    busy device-day is reduced by partial aggregation before any ranking.
    """
    r = readings.dropDuplicates(["seq"]).withColumn("day", utc_day(F.col("record_ts")))
    group = ["device_key", "day"]
    counts = r.groupBy(*group, "wind_speed_mph").agg(F.count(F.lit(1)).alias("_c"))
    med = _median_of_counts(counts, group, "wind_speed_mph", "_c", "median")
    dev = (r.join(med, group).withColumn("_dev", F.abs(F.col("wind_speed_mph") - F.col("median"))))
    dev_counts = dev.groupBy(*group, "_dev").agg(F.count(F.lit(1)).alias("_c"))
    mad = _median_of_counts(dev_counts, group, "_dev", "_c", "mad")
    flagged = dev.join(mad, group).filter(
        (F.col("mad") > 0) & (F.col("_dev") > F.lit(factor) * F.col("mad")))
    return flagged.select("seq", "device_key", "day", "wind_speed_mph", "median", "mad")


def runs_of_equal(rows: DataFrame, value: str, *, chunking: Chunking = SINGLE,
                  order: str = "seq", ts: str | None = None) -> DataFrame:
    """Maximal runs of consecutive rows (per key, in ``order``) with equal
    ``value``: ``device_key, start_seq, end_seq, value, readings`` (and
    ``start_ts`` when ``ts`` is given)."""
    prepared = scan.prepare(rows, ["device_key"], order, chunking, distinct_on="seq")
    with_prev = scan.previous(prepared, [order], [value], chunking)
    starts = F.col(f"prev_{value}").isNull() | (F.col(f"prev_{value}") != F.col(value))
    numbered = scan.running(with_prev.withColumn("_start", starts.cast("long")), [order],
                            [Running("_run", "sum", F.col("_start"))], chunking)
    aggs = [F.min("seq").alias("start_seq"), F.max("seq").alias("end_seq"),
            F.first(value).alias(value), F.count(F.lit(1)).alias("readings")]
    if ts:
        aggs.append(F.min_by(ts, "seq").alias("start_ts"))
    return scan.finish(numbered).groupBy("device_key", "_run").agg(*aggs)


def stuck_anemometer_runs(readings: DataFrame, run_length: int = 5, *,
                          chunking: Chunking = SINGLE) -> DataFrame:
    """Runs of at least ``run_length`` consecutive equal wind readings."""
    runs = runs_of_equal(readings, "wind_speed_mph", chunking=chunking)
    return runs.filter(F.col("readings") >= run_length).select(
        "device_key", "start_seq", "end_seq", "wind_speed_mph", "readings")


def approx_wind_quantiles_per_device(readings: DataFrame,
                                     accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile of wind per device from a mergeable
    quantile sketch (rank error about ``1 / accuracy``)."""
    q = F.percentile_approx("wind_speed_mph", [0.5, 0.95, 0.99], accuracy)
    return (readings.dropDuplicates(["seq"]).groupBy("device_key")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("device_key", "readings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Mean wind per device and UTC hour of day, one row per device with a
    24-value array (hours without readings take the device's mean)."""
    hourly = (readings.groupBy("device_key", F.floor(utc_hour_of_day(F.col("record_ts"))).cast("int").alias("h"))
              .agg(F.avg("wind_speed_mph").alias("w"), F.count(F.lit(1)).alias("n")))
    per_device = hourly.groupBy("device_key").agg(
        F.map_from_entries(F.collect_list(F.struct("h", "w"))).alias("_m"),
        (F.sum(F.col("w") * F.col("n")) / F.sum("n")).alias("_mean"))
    profile = F.transform(F.sequence(F.lit(0), F.lit(23)),
                          lambda h: F.coalesce(F.element_at(F.col("_m"), h), F.col("_mean")))
    return per_device.select("device_key", profile.alias("profile"), F.col("_mean").alias("mean_wind"))
