"""Routing of checked records: alerts for dangerous readings, the rest to the twin.

Every function accepts checked records (see
:func:`twinstate.operators.validate.check_records`) or valid records with
their flags; both carry ``route``.

Only the reported channel is checked for wind; a command is never turned
into an alert, whatever its payload type.  Routing is exclusive: a
dangerous reading becomes a shutdown command and never reaches the twin.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from twinstate.operators import scan
from twinstate.operators.scan import SINGLE, Chunking, Running
from twinstate.operators.validate import check_records
from twinstate.schemas import DESIRED, EVENT_COLUMNS, REPORTED


def detect_high_wind(valid: DataFrame) -> DataFrame:
    """Dangerous readings (valid records routed to the alert sink)."""
    return valid.filter(F.col("route") == "alert").select(*EVENT_COLUMNS)


def shutdown_commands(alerts: DataFrame) -> DataFrame:
    """One command per dangerous reading: power OFF, type DESIRED, the rest
    (key, seq, times, wind) unchanged."""
    return (alerts.withColumn("power", F.lit("OFF"))
            .withColumn("type", F.lit("DESIRED"))
            .select(*EVENT_COLUMNS))


def safe_reports(valid: DataFrame) -> DataFrame:
    """Valid reported-channel records that are not dangerous, unchanged."""
    return (valid.filter(F.col("route") == "twin").filter(F.col("channel") == REPORTED)
            .select(*EVENT_COLUMNS))


def commands(valid: DataFrame) -> DataFrame:
    """Valid records of the desired channel."""
    return (valid.filter(F.col("route") == "twin").filter(F.col("channel") == DESIRED)
            .select(*EVENT_COLUMNS))


def merge_inputs(valid: DataFrame) -> DataFrame:
    """Twin inputs: safe reports plus every valid command, in one frame.

    Arrival order is ``seq``; duplicates of content are kept.
    """
    return valid.filter(F.col("route") == "twin").select(*EVENT_COLUMNS)


def wind_limit_study(raw: DataFrame, limits: Iterable[float], *, chunking: Chunking = SINGLE) -> DataFrame:
    """Shutdown commands, alerting devices and twin updates (no expiry) under each wind limit.

    ``raw`` are keyed records, copies included.  All limits are answered together: a record's
    ``_level`` is the number of limits below its wind if it would then be dangerous, so it reaches
    the twin from that limit on.  An input publishes a twin under a limit that also lets an
    earlier or equal command and report through, so running minima of their levels suffice.
    """
    limits = sorted({float(limit) for limit in limits})
    windy = ((F.col("channel") == REPORTED) & (F.col("power") == "ON") & ~F.isnan("wind_speed_mph"))
    level = F.coalesce(F.when(windy, sum((F.col("wind_speed_mph") > limit).cast("int") for limit in limits)), F.lit(0))
    # With no limit on the wind, the only records refused that a limit lets through lack a key.
    rows = (check_records(raw, math.inf).where((F.col("route") == "twin") | (F.col("reason") == "null_key"))
            .select("device_key", "seq", "type", level.alias("_level")))
    alerts = rows.where("_level > 0").distinct()
    by_device = alerts.groupBy("device_key", "_level").agg(F.count("*").alias("n"))
    highest = by_device.where("device_key IS NOT NULL").groupBy("device_key").agg(F.max("_level").alias("_level"))

    inputs = scan.prepare(rows.where("device_key IS NOT NULL"), ["device_key"], "seq", chunking, distinct_on="seq")
    inputs = scan.running(inputs, ["seq"], [
        Running("_commanded", "min", F.when(F.col("type") == "DESIRED", F.col("_level"))),
        Running("_reported", "min", F.when(F.col("type") == "REPORTED", F.col("_level")))], chunking)
    published = (inputs.where("_commanded IS NOT NULL AND _reported IS NOT NULL")
                 .select(F.greatest("_level", "_commanded", "_reported").alias("_level")))

    counts = None
    for name, found in (("alerts", by_device.groupBy("_level").agg(F.sum("n").alias("n"))),
                        ("turbines", highest.groupBy("_level").agg(F.count("*").alias("n"))),
                        ("updates", published.groupBy("_level").agg(F.count("*").alias("n")))):
        found = found.select(F.lit(name).alias("what"), "_level", "n")
        counts = found if counts is None else counts.unionByName(found)

    def total(what: str, reached: Column) -> Column:
        return F.coalesce(F.sum(F.when((F.col("what") == what) & reached, F.col("n"))), F.lit(0)).cast("long")

    above, within = F.col("_level") > F.col("_position"), F.col("_level") <= F.col("_position")
    asked = raw.sparkSession.createDataFrame(list(enumerate(limits)), "_position int, wind_limit double")
    # At most one row for each level and count stands on the other side.
    return (asked.join(F.broadcast(counts), above | within, "left").groupBy("wind_limit").agg(
        total("alerts", above).alias("alerts"), total("turbines", above).alias("alerting_turbines"),
        total("updates", within).alias("twin_updates")))
