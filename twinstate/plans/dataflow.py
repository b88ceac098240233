"""The whole turbine dataflow as one batch run.

Raw records of both feeds are decoded and checked once.  Dangerous
readings become shutdown commands (alert output); safe reports and valid
commands feed the twin, published after every input once complete and
expired by sweeps on the record-time clock (twin output); invalid records
go to the quarantine with their reason, or stop the run under
``on_error="fail"``.  Outputs are written as parquet folders and read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from twinstate.operators import routing, scan, twins, validate
from twinstate.operators.scan import SINGLE, Chunking
from twinstate.schemas import EVENT_COLUMNS, OUTPUT_COLUMNS, STATE_FIELDS
from twinstate.session import write_split


@dataclass(frozen=True)
class Outputs:
    alerts: str
    twins: str
    quarantine: str


def output_paths(base: str) -> Outputs:
    base = base.rstrip("/")
    return Outputs(f"{base}/alerts", f"{base}/twins", f"{base}/quarantine")


def alert_rows(commands: DataFrame) -> DataFrame:
    """Shutdown commands in the combined output shape (state in desired_*)."""
    return commands.select(
        F.lit("alert").alias("output"), "device_key", "seq", "channel", "record_ts",
        *[F.col(f).alias(f"desired_{f}") for f in STATE_FIELDS],
        *[F.lit(None).cast(t).alias(f"reported_{f}")
          for f, t in zip(STATE_FIELDS, ("string", "double", "string", "string"))])


def twin_rows(updates: DataFrame) -> DataFrame:
    return updates.select(F.lit("twin").alias("output"), *OUTPUT_COLUMNS[1:])


def run_dataflow(raw: DataFrame, out_dir: str, *, ttl_days: float | None = 7,
                 sweep_minutes: float = 5, on_error: str = "quarantine",
                 chunking: Chunking = SINGLE, initial: DataFrame | None = None) -> Outputs:
    """Run the dataflow over raw records (copies allowed) and write the
    alert, twin and quarantine folders below ``out_dir``, which must not
    hold them yet.

    Payloads are parsed once; the checked records are written by route to ``checked``
    beside the outputs, which read them from there."""
    checked = validate.check_records(raw)
    if on_error == "fail":
        bad = validate.first_invalid(checked)
        if bad is not None:
            raise validate.InvalidRecordError(f"invalid record: seq={bad[0]} reason={bad[1]}")
    rejected = F.when(F.col("route") == "reject", F.col("payload"))
    checked = checked.select(*EVENT_COLUMNS, rejected.alias("payload"), "reason", "route")
    stored = f"{out_dir.rstrip('/')}/checked"
    write_split(checked, "route", stored)
    checked = raw.sparkSession.read.schema(checked.schema).parquet(stored)
    commands = routing.shutdown_commands(routing.detect_high_wind(checked)).dropDuplicates(["seq"])
    inputs = routing.merge_inputs(checked)
    paths = output_paths(out_dir)
    alert_rows(commands).write.parquet(paths.alerts)
    with scan.released():
        if ttl_days is not None:
            updates = twins.twin_updates_with_ttl(inputs, ttl_days=ttl_days,
                                                  sweep_minutes=sweep_minutes, chunking=chunking,
                                                  initial=initial)
        else:
            updates = twins.twin_updates(inputs, chunking=chunking)
        twin_rows(updates).write.parquet(paths.twins)
    validate.quarantined(checked).dropDuplicates(["seq"]).write.parquet(paths.quarantine)
    return paths


def read_outputs(spark, paths: Outputs) -> DataFrame:
    """Both outputs (alert and twin) as one frame."""
    return (spark.read.parquet(paths.alerts).select(*OUTPUT_COLUMNS)
            .unionByName(spark.read.parquet(paths.twins).select(*OUTPUT_COLUMNS)))
