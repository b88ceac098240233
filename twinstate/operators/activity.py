"""Fleet activity and power-state analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from twinstate.functions.instants import (MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, floor_to, micros,
                                          utc_day)
from twinstate.operators import scan
from twinstate.operators.scan import SINGLE, Chunking, Running
from twinstate.operators.wind import runs_of_equal
from twinstate.schemas import DESIRED, REPORTED


def active_devices_per_day(valid: DataFrame) -> DataFrame:
    """Distinct devices that reported and that were commanded, per UTC day."""
    pairs = (valid.filter(F.col("device_key").isNotNull())
             .groupBy(utc_day(F.col("record_ts")).alias("day"), "channel", "device_key").count())
    return pairs.groupBy("day").agg(
        F.count(F.when(F.col("channel") == REPORTED, 1)).alias("reporting_devices"),
        F.count(F.when(F.col("channel") == DESIRED, 1)).alias("commanded_devices"))


def silent_devices(valid: DataFrame, as_of: str | None = None,
                   silence_hours: float = 6) -> DataFrame:
    """Devices whose last valid report (at or before ``as_of``) is older
    than ``silence_hours`` before ``as_of``.

    Without ``as_of`` the instant is the latest record time of the input.
    """
    reports = valid.filter((F.col("channel") == REPORTED) & F.col("device_key").isNotNull())
    if as_of is None:
        at = reports.agg(F.max("record_ts").alias("_as_of"))
    else:
        at = reports.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    rows = reports.crossJoin(F.broadcast(at)).filter(F.col("record_ts") <= F.col("_as_of"))
    last = rows.groupBy("device_key").agg(
        F.max_by(F.struct("seq", "record_ts"), F.struct("record_ts", "seq")).alias("_l"),
        F.first("_as_of").alias("_as_of"))
    gap = micros(F.col("_as_of")) - micros(F.col("_l.record_ts"))
    return (last.filter(gap > F.lit(int(silence_hours * MICROS_PER_HOUR)))
            .select("device_key", F.col("_l.seq").alias("last_seq"),
                    F.col("_l.record_ts").alias("last_record_ts"),
                    F.floor(gap / F.lit(MICROS_PER_SECOND)).cast("long").alias("silent_seconds")))


def power_state_intervals(valid: DataFrame, *, chunking: Chunking = SINGLE) -> DataFrame:
    """ON/OFF intervals per device from consecutive equal power reports.

    A run ends where the next run starts (``end_ts`` null for the last).
    """
    reports = valid.filter((F.col("channel") == REPORTED) & F.col("device_key").isNotNull()
                           & F.col("power").isNotNull())
    runs = runs_of_equal(reports, "power", chunking=chunking, ts="record_ts")
    prepared = scan.prepare(runs.withColumnRenamed("start_seq", "seq"), ["device_key"], "seq",
                            chunking)
    nxt = scan.previous(prepared, ["seq"], ["start_ts"], chunking, prefix="next_",
                        following=True)
    return scan.finish(nxt).select(
        "device_key", F.col("seq").alias("start_seq"), "start_ts",
        F.col("next_start_ts").alias("end_ts"), "power", "readings")


def command_ack_latency(valid: DataFrame, *, chunking: Chunking = SINGLE) -> DataFrame:
    """For each command, the first later report (by seq) of the device with
    the commanded power, and the delay in seconds."""
    cmds = valid.filter((F.col("channel") == DESIRED) & (F.col("type") == "DESIRED")
                        & F.col("device_key").isNotNull() & F.col("power").isNotNull())
    reps = valid.filter((F.col("channel") == REPORTED) & F.col("device_key").isNotNull()
                        & F.col("power").isNotNull())
    rows = (cmds.select("device_key", "seq", "record_ts", "power", F.lit(True).alias("_cmd"))
            .unionByName(reps.select("device_key", "seq", "record_ts", "power",
                                     F.lit(False).alias("_cmd"))))
    prepared = scan.prepare(rows, ["device_key"], "seq", chunking, distinct_on="seq")
    found = scan.running(prepared, ["seq"], [
        Running("_on", "last", F.when(~F.col("_cmd") & (F.col("power") == "ON"),
                                      F.struct("seq", "record_ts")), inclusive=False),
        Running("_off", "last", F.when(~F.col("_cmd") & (F.col("power") == "OFF"),
                                       F.struct("seq", "record_ts")), inclusive=False),
    ], chunking, descending=True)
    ack = F.when(F.col("power") == "ON", F.col("_on")).otherwise(F.col("_off"))
    out = scan.finish(found).filter("_cmd").withColumn("_ack", ack)
    latency = (micros(F.col("_ack.record_ts")) - micros(F.col("record_ts"))) / F.lit(1e6)
    return out.select("seq", "device_key", "power", F.col("_ack.seq").alias("ack_seq"),
                      latency.alias("latency_seconds"))


def power_on_share_per_device(valid: DataFrame) -> DataFrame:
    """Per device: readings, readings with power ON or null, and the ON share."""
    reports = valid.filter((F.col("channel") == REPORTED) & F.col("device_key").isNotNull())
    agg = reports.groupBy("device_key").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("power") == "ON", 1)).alias("on_readings"),
        F.count(F.when(F.col("power").isNull(), 1)).alias("null_power"))
    return agg.withColumn("on_share", F.col("on_readings") / F.col("readings"))


def power_spans(valid: DataFrame, chunking: Chunking) -> DataFrame:
    """The time (``_t`` to ``next__t``, microseconds) for which each reading's power holds.

    That is until the device's next reading in order of record time; the last one holds
    for no time and has no row.
    """
    reports = (valid.filter((F.col("channel") == REPORTED) & F.col("device_key").isNotNull())
               .select("device_key", "seq", "power", micros(F.col("record_ts")).alias("_t")))
    prepared = scan.prepare(reports, ["device_key"], "_t", chunking, distinct_on="seq")
    return scan.finish(scan.previous(prepared, ["_t", "seq"], ["_t"], chunking, prefix="next_",
                                      following=True)).filter(F.col("next__t") > F.col("_t"))


def turbine_uptime_daily(valid: DataFrame, *, chunking: Chunking = SINGLE) -> DataFrame:
    """Seconds that each device was ON, OFF or in an unknown state, per UTC day.

    A reading's power holds until the device's next reading in order of record
    time; the last one holds for no time.  Spans are cut at midnight.  ``chunking``
    cuts on microseconds of the record time.
    """
    spans = power_spans(valid, chunking)

    def day_of(t):
        return (floor_to(t, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")

    days = spans.withColumn("_day", F.explode(F.sequence(day_of(F.col("_t")),
                                                         day_of(F.col("next__t") - 1))))
    start = F.col("_day").cast("long") * F.lit(MICROS_PER_DAY)
    held = F.least(F.col("next__t"), start + F.lit(MICROS_PER_DAY)) - F.greatest(F.col("_t"), start)

    def seconds(state):
        return F.sum(F.when(state, F.col("_held")).otherwise(F.lit(0))) / F.lit(1e6)

    return (days.withColumn("_held", held).groupBy("device_key", "_day")
            .agg(seconds(F.col("power") == "ON").alias("on_seconds"),
                 seconds(F.col("power") == "OFF").alias("off_seconds"),
                 seconds(F.col("power").isNull()).alias("unknown_seconds"))
            .select("device_key", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day")).alias("day"),
                    "on_seconds", "off_seconds", "unknown_seconds"))


def fleet_running_turbines(valid: DataFrame, *, chunking: Chunking = SINGLE) -> DataFrame:
    """Lowest, highest and average number of devices that were ON at once, per UTC hour.

    Starts and ends of ON spans are summed up per instant, then added up over time in two
    levels: within each hour, and over the hours' totals.  Every hour from the first reading to
    the last has a change of at least zero at its start, so hours without readings have a row.
    """
    spans = power_spans(valid, chunking).filter(F.col("power") == "ON")
    changes = spans.select(F.explode(F.array(
        F.struct(F.col("_t").alias("t"), F.lit(1).alias("change")),
        F.struct(F.col("next__t").alias("t"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
    readings = valid.filter((F.col("channel") == REPORTED) & F.col("device_key").isNotNull())
    covered = readings.agg(*[floor_to(f(micros(F.col("record_ts"))), MICROS_PER_HOUR).alias(name)
                             for f, name in ((F.min, "first"), (F.max, "last"))]).where("first IS NOT NULL")
    hours = covered.select(F.explode(F.sequence("first", "last", F.lit(MICROS_PER_HOUR))).alias("t"), F.lit(0).alias("change"))
    steps = (changes.unionByName(hours).groupBy("t").agg(F.sum("change").alias("change"))
             .withColumn("hour", floor_to(F.col("t"), MICROS_PER_HOUR)))
    # One row for each hour of the whole span of time.
    before = steps.groupBy("hour").agg(F.sum("change").alias("change")).select("hour", F.coalesce(F.sum("change").over(
        Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = Window.partitionBy("hour").orderBy("t")
    held = F.coalesce(F.lead("t").over(within), F.col("hour") + F.lit(MICROS_PER_HOUR)) - F.col("t")
    return (steps.select("hour", F.sum("change").over(within).alias("sum"), held.alias("held")).join(before, "hour")
            .withColumn("running", F.col("before") + F.col("sum")).groupBy("hour")
            .agg(F.min("running").alias("min_running"), F.max("running").alias("max_running"),
                 (F.sum(F.col("running") * F.col("held")) / F.lit(MICROS_PER_HOUR)).alias("avg_running"))
            .select(F.timestamp_micros("hour").alias("hour_start"), "min_running", "max_running", "avg_running"))
