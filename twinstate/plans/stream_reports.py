"""Streaming jobs over a folder of landed tables, one function per report.

Each function reads the tables as streams, runs one job of
:mod:`twinstate.streaming.jobs` over what is available and returns its sinks,
read back.  Sinks and checkpoints lie in a fresh folder under the shared
checkpoint folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, functions as F

from twinstate.functions.instants import MICROS_PER_DAY, MICROS_PER_SECOND
from twinstate.plans.tables import Tables
from twinstate.schemas import EVENT_COLUMNS, OUTPUT_COLUMNS, UPDATE_COLUMNS
from twinstate.session import run_dir
from twinstate.sources.keyed_lines import read_line_table
from twinstate.sources.twin_store import decode_twin_store, initial_twins
from twinstate.streaming import jobs
from twinstate.streaming.twin_log import TwinLog

PAYLOAD_COLUMNS = ("seq", "device_key", "record_ts", "payload")


def _twin_log(spark: SparkSession, folder: str, name: str, **options) -> TwinLog:
    return jobs.run_dataflow_stream(spark, jobs.table_sources(folder), run_dir(spark, name), **options)


def twin_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole dataflow: shutdown commands and twin updates."""
    return _twin_log(spark, folder, "twin-stream").outputs()


def twin_ttl_stream_wall_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Twin updates with expiry on the processing machine's clock."""
    return _twin_log(spark, folder, "twin-stream-wall", clock="wall").updates().drop("output")


def twin_updates_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Twin updates without expiry."""
    return _twin_log(spark, folder, "twin-updates-stream", ttl_days=None).updates().drop("output")


def expired_twins_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every twin that the sweeps delete, silent turbines included, with the lost state."""
    return _twin_log(spark, folder, "expired-twins").expired()


def twin_update_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from each record's broker time until its twin update is written, by turbine."""
    written = _twin_log(spark, folder, "twin-update-lag", ttl_days=None).updates("written_at")
    lag = (F.unix_micros("written_at") - F.unix_micros("record_ts")) / F.lit(float(MICROS_PER_SECOND))
    return written.withColumn("lag", lag).groupBy("device_key").agg(
        F.count("*").alias("updates"), F.min("lag").alias("min_lag_seconds"), F.avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"))


class _Stopped(Exception):
    """Ends a run on purpose."""


def joint_output_commit(spark: SparkSession, folder: str, stop_day: str = "2025-03-16") -> DataFrame:
    """Alerts and twin updates published a day at a time, both or neither.

    To prove it, the run is stopped once on the first day from ``stop_day`` on, after one
    output is written and before the other.  ``seen_at_stop`` tells which rows a reader finds
    then; the run is started again and finishes.
    """
    base, source = run_dir(spark, "joint-outputs"), jobs.table_sources(folder)
    stop_us = (date.fromisoformat(stop_day) - date(1970, 1, 1)).days * MICROS_PER_DAY
    stopped = []

    def stop(output: str, until_us: int) -> None:
        if output == "alerts" and until_us >= stop_us:
            stopped.append(until_us)
            raise _Stopped(f"stopped before the twin updates of {stop_day} are written")

    try:
        log = jobs.run_dataflow_stream(spark, source, base, by_day=True, on_write=stop)
    except (_Stopped, StreamingQueryException):
        if not stopped:
            raise
        seen = TwinLog(spark, base).outputs().select("seq", F.lit(True).alias("seen_at_stop"))
        log = jobs.run_dataflow_stream(spark, source, base, by_day=True)
        return log.outputs().join(seen, "seq", "left").fillna(False, ["seen_at_stop"]).select(*OUTPUT_COLUMNS, "seen_at_stop")
    return log.outputs().withColumn("seen_at_stop", F.lit(True))


def twin_stream_handover(spark: SparkSession, folder: str, cut_at: str = "2025-03-16T00:00:00Z") -> DataFrame:
    """Twin updates of two runs: the first starts from the exported store, the second knows
    only the twins that the first one exports at ``cut_at``."""
    base = run_dir(spark, "twin-handover")
    stored, rejects = decode_twin_store(Tables(spark, folder).twin_store)
    rejects.write.parquet(f"{base}/rejected-twins")
    raw, late = jobs.read_stream(spark, jobs.table_sources(folder)), F.col("record_ts") >= F.lit(cut_at).cast("timestamp")
    first = TwinLog(spark, f"{base}/first")
    first.restore(initial_twins(stored))
    first.run(raw.where(~late)).twins().write.parquet(f"{base}/exported-twins")
    second = TwinLog(spark, f"{base}/second")
    second.restore(spark.read.parquet(f"{base}/exported-twins"))
    second.run(raw.where(late))
    return (first.updates().withColumn("run", F.lit(1)).unionByName(second.updates().withColumn("run", F.lit(2)))
            .select("run", *UPDATE_COLUMNS))


def high_wind_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Shutdown commands of the reported feed."""
    alerts, _ = jobs.run_alert_stream(spark, jobs.table_sources(folder), run_dir(spark, "alert-stream"))
    return jobs.read_sink(spark, alerts, EVENT_COLUMNS)


def quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records of both feeds with their reason."""
    return spark.read.parquet(jobs.run_quarantine_stream(
        spark, jobs.table_sources(folder), run_dir(spark, "quarantine-stream")))


def current_twins_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The current twins, read from the stream's state."""
    out = run_dir(spark, "current-twins-stream")
    jobs.run_current_twins_stream(spark, jobs.table_sources(folder), out)
    return jobs.read_current_twins_state(spark, out)


def alert_counts_stream_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and alerting devices per hour."""
    changes = jobs.run_alert_counts_stream(spark, jobs.table_sources(folder),
                                           run_dir(spark, "alert-counts-stream"))
    return jobs.alert_counts_table(spark, changes)


def write_alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Shutdown commands as published, keyed JSON records."""
    return spark.read.parquet(jobs.run_encoded_alerts(
        spark, jobs.table_sources(folder), run_dir(spark, "alert-feed"))).select(*PAYLOAD_COLUMNS)


def write_twin_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Twin updates as published, keyed JSON records."""
    return (_twin_log(spark, folder, "twin-feed", ttl_days=None, encode=True).updates("value")
            .withColumnRenamed("value", "payload").select(*PAYLOAD_COLUMNS))


def keyed_lines_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed raw records of the hand-fed lines."""
    lines = read_line_table(spark, jobs.table_stream_path(folder, "feed_lines"), stream=True)
    records, _ = jobs.run_keyed_lines_stream(lines, run_dir(spark, "keyed-lines-stream"))
    return spark.read.parquet(records).select(
        "file_path", F.col("line_no").cast("int"), "channel", "device_key", "payload", "record_ts")
