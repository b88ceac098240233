"""Stored forms of the twin table that keep later reads small.

*Expiry schedule.*  A twin is deleted by a known sweep unless its turbine reports
again.  The schedule is stored by the day of that sweep and ordered by its time, so a
sweep reads the twins that are due and no others.

*Daily versions.*  For each UTC day only the keys whose twin differs from the day
before are stored.  The table of any day is the latest change of every key up to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from twinstate.functions.instants import (MICROS_PER_DAY, MICROS_PER_MINUTE, SWEEP_PERIOD_MINUTES, TTL_DAYS,
                                          ceil_to, floor_to, instant_micros, micros, utc_day)
from twinstate.operators.scan import SINGLE, Chunking, apart
from twinstate.operators.twins import ORDER, flat_slots, last_input, twin_states
from twinstate.schemas import SLOT_COLUMNS

SCHEDULE_SCHEMA = "device_key string, expires_at timestamp, reported_timestamp string, last_record_ts timestamp, due_day date"
CHANGE_SCHEMA = ("device_key string, change string, " + ", ".join(
    f"{c} {'double' if c.endswith('_mph') else 'string'}" for c in SLOT_COLUMNS) + ", day date")


def expiry_schedule(table: DataFrame, *, ttl_days: float = TTL_DAYS,
                    sweep_minutes: float = SWEEP_PERIOD_MINUTES) -> DataFrame:
    """When each twin of ``table`` (flat slots, ``last_record_ts``) is deleted if nothing more arrives.

    That is the first sweep after the table's latest record at which the report is
    ``ttl_days`` old.  Twins without a report, or with an unparseable report time, never
    expire and have no row.
    """
    period = int(round(sweep_minutes * MICROS_PER_MINUTE))
    latest = table.agg(F.max(micros(F.col("last_record_ts"))).alias("_end"))
    due = ceil_to(instant_micros(F.col("reported_timestamp")) + F.lit(int(round(ttl_days * MICROS_PER_DAY))), period)
    return (table.withColumn("_due", due).where(F.col("_due").isNotNull()).crossJoin(F.broadcast(latest))
            .select("device_key", F.timestamp_micros(F.greatest("_due", floor_to(F.col("_end"), period) + F.lit(period)))
                    .alias("expires_at"), "reported_timestamp", "last_record_ts"))


def write_schedule(schedule: DataFrame, path: str) -> None:
    """Store a schedule by day of expiry; files of a day hold separate ranges of time."""
    (schedule.withColumn("due_day", utc_day(F.col("expires_at")))
     .repartitionByRange("expires_at", "device_key").sortWithinPartitions("expires_at")
     .write.partitionBy("due_day").parquet(path))


def read_schedule(spark: SparkSession, path: str, due_by: str | None = None) -> DataFrame:
    """The stored schedule, or only the twins that a sweep at ``due_by`` (ISO instant) deletes.

    Later days are not read, and within the last one only row groups that begin in time.
    """
    rows = spark.read.schema(SCHEDULE_SCHEMA).parquet(path)
    if due_by is not None:
        at = F.lit(due_by).cast("timestamp")
        rows = rows.where((F.col("due_day") <= utc_day(at)) & (F.col("expires_at") <= at))
    return rows.drop("due_day")


def _day_number(t_us: Column) -> Column:
    return F.floor(t_us / F.lit(MICROS_PER_DAY)).cast("int")


def daily_changes(inputs: DataFrame, *, ttl_days: float = TTL_DAYS, sweep_minutes: float = SWEEP_PERIOD_MINUTES,
                  chunking: Chunking = SINGLE, last_input_us: int | None = None) -> DataFrame:
    """Keys whose twin at the end of a UTC day differs from the end of the day before.

    ``change`` is ``insert``, ``update`` or ``delete``; the slots are the new ones, for
    ``delete`` the old ones.  A day ends with the sweep at midnight.

    One pass over the inputs gives each key's twin after its last input of a day.  It holds
    until the key's next day with input or until the first midnight at which its report is
    ``ttl_days`` old, so all later steps see one row for a key and day.  ``last_input_us``
    is the latest record time of the inputs; if it is not given, they are read once more.
    """
    def day_ends(rows: DataFrame, _, chunks: Chunking) -> DataFrame:
        states = twin_states(rows, ttl_days=ttl_days, sweep_minutes=sweep_minutes, chunking=chunks)
        # An input that another one of the same day follows is not the day's last.
        followed = _day_number(F.col("_next._t")) == _day_number(F.col("_t"))
        return (states.where(~F.coalesce(followed, F.lit(False)))
                .groupBy("device_key", _day_number(F.col("_t")).alias("_day"))
                .agg(F.max_by(F.struct(F.col("_desired").alias("d"), F.col("_reported").alias("r")),
                              F.struct(*ORDER)).alias("_twin")))

    ends = apart(day_ends, inputs, chunking)
    # The twin is missing from the table of day _gone on.
    old = ceil_to(instant_micros(F.col("_twin.r.timestamp")) + F.lit(int(round(ttl_days * MICROS_PER_DAY))), MICROS_PER_DAY)
    ends = ends.withColumn("_gone", F.greatest(F.col("_day"), _day_number(old) - 1))
    ends = ends.withColumn("_gone", F.when(old.isNotNull(), F.col("_gone")))
    by_day = Window.partitionBy("device_key").orderBy("_day")
    last_day = last_input(inputs, last_input_us).select(_day_number(F.col("last_us")).alias("_last_day"))
    rows = (ends.withColumn("_before", F.lag(F.struct("_twin", "_gone")).over(by_day))
            .withColumn("_next", F.lead("_day").over(by_day)).crossJoin(F.broadcast(last_day)))
    had = F.col("_before").isNotNull() & F.coalesce(F.col("_before._gone") >= F.col("_day"), F.lit(True))
    has = F.coalesce(F.col("_gone") > F.col("_day"), F.lit(True))
    same = F.col("_twin").eqNullSafe(F.col("_before._twin"))

    def change(name: str, day: str, twin: str) -> Column:
        return F.struct(F.lit(name).alias("change"), F.col(day).alias("day"), F.col(twin).alias("twin"))

    arrived = (F.when(had & has & ~same, change("update", "_day", "_twin"))
               .when(~had & has, change("insert", "_day", "_twin"))
               .when(had & ~has, change("delete", "_day", "_before._twin")))
    until = F.coalesce(F.col("_next") - 1, F.col("_last_day"))
    expired = F.when(has & (F.col("_gone") <= until), change("delete", "_gone", "_twin"))
    return (rows.select("device_key", F.explode(F.array_compact(F.array(arrived, expired))).alias("_c"))
            .select(F.date_from_unix_date("_c.day").alias("day"), "device_key", "_c.change",
                    *flat_slots(F.col("_c.twin.d"), F.col("_c.twin.r"))))


def write_changes(changes: DataFrame, path: str) -> None:
    """Store changes by day; days that are stored already stay as they are."""
    changes.repartitionByRange("day", "device_key").write.mode("append").partitionBy("day").parquet(path)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(path).select("day", "device_key", "change", *SLOT_COLUMNS)


def table_of_day(changes: DataFrame, day: str) -> DataFrame:
    """The twin table at the end of ``day``, from the changes up to it."""
    latest = (changes.where(F.col("day") <= F.lit(day).cast("date")).groupBy("device_key")
              .agg(F.max_by(F.struct("change", *SLOT_COLUMNS), "day").alias("_c")))
    return latest.where(F.col("_c.change") != "delete").select("device_key", *[F.col(f"_c.{c}") for c in SLOT_COLUMNS])
