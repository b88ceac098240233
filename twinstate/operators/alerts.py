"""Analytics of shutdown alerts (dangerous readings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from twinstate.functions.instants import MICROS_PER_MINUTE, micros, utc_day, utc_hour_start
from twinstate.operators import scan
from twinstate.operators.scan import SINGLE, Chunking, Running
from twinstate.schemas import DESIRED, EVENT_COLUMNS, REPORTED


def alert_counts_per_device_day(alerts: DataFrame) -> DataFrame:
    """Alerts and peak wind per device (null key included) and UTC day."""
    return (alerts.groupBy("device_key", utc_day(F.col("record_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.max("wind_speed_mph").alias("max_wind")))


def fleet_alerts_per_hour(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct alerting devices per UTC hour.

    Distinct devices are counted from a (hour, device) pre-aggregation, so
    the shuffle carries one row per pair rather than one per alert.
    """
    pairs = (alerts.groupBy(utc_hour_start(F.col("record_ts")).alias("hour_start"),
                            "device_key")
             .agg(F.count(F.lit(1)).alias("_n")))
    return pairs.groupBy("hour_start").agg(
        F.sum("_n").alias("alerts"), F.count("device_key").alias("devices"))


def first_alert_per_device(alerts: DataFrame) -> DataFrame:
    """Each device's lowest-seq alert and its number of alerts."""
    first = F.min_by(F.struct("seq", "record_ts", "wind_speed_mph"), F.col("seq"))
    return (alerts.filter(F.col("device_key").isNotNull()).groupBy("device_key")
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("alerts"))
            .select("device_key", "_f.seq", "_f.record_ts", "_f.wind_speed_mph", "alerts"))


def alert_sessions(alerts: DataFrame, gap_minutes: float = 30, *,
                   chunking: Chunking = SINGLE) -> DataFrame:
    """Storm episodes per device: alerts ordered by record time (then seq)
    less than ``gap_minutes`` apart belong to one session.

    ``chunking`` cuts on microseconds of the record time.
    """
    gap = int(round(gap_minutes * MICROS_PER_MINUTE))
    rows = (alerts.filter(F.col("device_key").isNotNull())
            .withColumn("_t", micros(F.col("record_ts"))))
    prepared = scan.prepare(rows, ["device_key"], "_t", chunking, distinct_on="seq")
    order = ["_t", "seq"]
    with_prev = scan.previous(prepared, order, ["_t"], chunking)
    new = (F.col("prev__t").isNull() | (F.col("_t") - F.col("prev__t") >= gap)).cast("long")
    numbered = scan.running(with_prev.withColumn("_new", new), order,
                            [Running("_session", "sum", F.col("_new"))], chunking)
    return (scan.finish(numbered).groupBy("device_key", "_session")
            .agg(F.min("record_ts").alias("session_start"),
                 F.max("record_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("alerts"),
                 F.max("wind_speed_mph").alias("max_wind"))
            .drop("_session"))


def shutdown_compliance(alerts: DataFrame, valid: DataFrame, within_minutes: float = 10,
                        *, chunking: Chunking = SINGLE) -> DataFrame:
    """Did the device report power OFF within ``within_minutes`` after an alert?

    For every alert, the nearest later (by seq) valid report of the device
    with power OFF is found by a backwards running scan over the device's
    records; it complies when that report's record time is at most the
    alert's plus the allowance.  With record times rising with seq, as the
    feeds promise, the nearest later OFF report is also the earliest one,
    so it is the lowest qualifying seq.
    """
    limit = int(round(within_minutes * MICROS_PER_MINUTE))
    a = alerts.filter(F.col("device_key").isNotNull()).select(
        "device_key", "seq", "record_ts", F.lit(True).alias("_alert"),
        F.lit(False).alias("_off"))
    offs = valid.filter((F.col("channel") == REPORTED) & F.col("device_key").isNotNull()
                        & (F.col("power") == "OFF")).select(
        "device_key", "seq", "record_ts", F.lit(False).alias("_alert"),
        F.lit(True).alias("_off"))
    rows = scan.prepare(a.unionByName(offs), ["device_key"], "seq", chunking,
                        distinct_on="seq")
    nxt = scan.running(rows, ["seq"], [Running(
        "_next_off", "last", F.when(F.col("_off"), F.struct("seq", "record_ts")),
        inclusive=False)], chunking, descending=True)
    ok = (F.col("_next_off").isNotNull()
          & (micros(F.col("_next_off.record_ts")) <= micros(F.col("record_ts")) + F.lit(limit)))
    return (scan.finish(nxt).filter("_alert")
            .select("seq", "device_key", "record_ts",
                    F.coalesce(ok, F.lit(False)).alias("complied"),
                    F.when(ok, F.col("_next_off.seq")).alias("off_seq")))


def unknown_power_high_wind(valid: DataFrame, threshold: float = 65.0) -> DataFrame:
    """High-wind reports that raised no alert only because power was unknown."""
    w = F.col("wind_speed_mph")
    return valid.filter((F.col("channel") == REPORTED) & (w > threshold) & ~F.isnan(w)
                        & F.col("power").isNull()).select(*EVENT_COLUMNS)


def alert_flapping(valid: DataFrame, n: int = 3, *, chunking: Chunking = SINGLE) -> DataFrame:
    """Devices whose reported power switched more than ``n`` times in a UTC hour,
    a sign that operators and shutdown alerts fight each other.

    A switch is a reading whose power differs from the device's previous one (by
    ``seq``); readings with unknown power are passed over.
    """
    reports = valid.filter((F.col("channel") == REPORTED) & F.col("device_key").isNotNull()
                           & F.col("power").isNotNull()).select("device_key", "seq", "record_ts", "power")
    prepared = scan.prepare(reports, ["device_key"], "seq", chunking, distinct_on="seq")
    with_prev = scan.finish(scan.previous(prepared, ["seq"], ["power"], chunking))
    return (with_prev.filter(F.col("power") != F.col("prev_power"))
            .groupBy("device_key", utc_hour_start(F.col("record_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("switches")).filter(F.col("switches") > n))


def unsafe_start_commands(valid: DataFrame, threshold: float = 65.0, *,
                          chunking: Chunking = SINGLE) -> DataFrame:
    """Commands to switch a device ON although its latest earlier reading (by
    ``seq``) showed wind above ``threshold``."""
    starts = (F.col("channel") == DESIRED) & (F.col("type") == "DESIRED") & (F.col("power") == "ON")
    rows = valid.filter(F.col("device_key").isNotNull() & ((F.col("channel") == REPORTED) | starts)).select(
        "channel", "device_key", "seq", "record_ts", "wind_speed_mph")
    prepared = scan.prepare(rows, ["device_key"], "seq", chunking, distinct_on="seq")
    latest = scan.finish(scan.running(prepared, ["seq"], [Running("_reading", "last", F.when(
        F.col("channel") == REPORTED, F.struct("seq", "record_ts", "wind_speed_mph")))], chunking))
    wind = F.col("_reading.wind_speed_mph")
    return latest.filter((F.col("channel") == DESIRED) & (wind > threshold) & ~F.isnan(wind)).select(
        "seq", "device_key", "record_ts", F.col("_reading.seq").alias("reading_seq"),
        F.col("_reading.record_ts").alias("reading_ts"), wind.alias("wind_speed_mph"))


def twins_missing_danger(valid: DataFrame, current: DataFrame) -> DataFrame:
    """Devices whose latest reading was dangerous, beside the older, safe report
    that their row of ``current`` twins still shows, if any."""
    latest = (valid.filter((F.col("channel") == REPORTED) & F.col("device_key").isNotNull())
              .groupBy("device_key").agg(F.max_by(
                  F.struct("seq", "record_ts", "wind_speed_mph", "route"), F.col("seq")).alias("_l"))
              .filter(F.col("_l.route") == "alert"))
    shown = current.select("device_key", F.col("reported_timestamp").alias("twin_timestamp"),
                           F.col("reported_wind_speed_mph").alias("twin_wind_speed_mph"),
                           F.col("reported_power").alias("twin_power"))
    return latest.join(shown, "device_key", "left").select(
        "device_key", "_l.seq", "_l.record_ts", "_l.wind_speed_mph",
        "twin_timestamp", "twin_wind_speed_mph", "twin_power")
