"""Streaming jobs over the two feeds (and hand-fed files).

Jobs with twins keep them in a :class:`~twinstate.streaming.twin_log.TwinLog`.
Every other job is one or more streaming queries with a checkpoint each; file
sinks are exactly-once per query.  A job stopped and started again on the same
folder resumes from its saved progress and state with no loss or duplicates.
All of them process what is available (``availableNow``) and wait for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from twinstate.functions.instants import utc_hour_start
from twinstate.operators import routing, twins, validate
from twinstate.schemas import DESIRED, OUTPUT_COLUMNS, REPORTED
from twinstate.sources.feeds import read_feed
from twinstate.sources.keyed_lines import clean_lines
from twinstate.streaming.twin_log import TwinLog


@dataclass(frozen=True)
class StreamSources:
    """Folders the two feeds land in, and how many files one batch takes."""

    reported: str
    desired: str | None = None
    files_per_batch: int | None = None
    fmt: str = "parquet"
    options: tuple[tuple[str, str], ...] = ()


def table_stream_path(folder: str, name: str) -> str:
    """Path of a landed table for the file stream source.

    That source takes a plain path for a folder; a pattern also fits a table
    that is a single file.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def table_sources(folder: str) -> StreamSources:
    """Both feed tables of a folder as streams."""
    return StreamSources(reported=table_stream_path(folder, "reported_events"),
                         desired=table_stream_path(folder, "desired_events"))


def read_stream(spark: SparkSession, src: StreamSources, reported_only: bool = False) -> DataFrame:
    opts = dict(src.options)
    raw = read_feed(spark, src.reported, REPORTED, stream=True, fmt=src.fmt, options=opts,
                    max_files_per_trigger=src.files_per_batch)
    if src.desired and not reported_only:
        raw = raw.unionByName(read_feed(spark, src.desired, DESIRED, stream=True, fmt=src.fmt,
                                        options=opts, max_files_per_trigger=src.files_per_batch))
    return raw


def _write(df: DataFrame, sink: str, checkpoint: str, name: str,
           available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 second"))
    return writer.start()


def _await(queries: list[StreamingQuery], timeout_s: float | None) -> None:
    for q in queries:
        if q.isActive:
            q.awaitTermination(timeout_s)
        if q.isActive:
            q.stop()
        if q.exception() is not None:
            raise q.exception()


def stream_commands(raw: DataFrame) -> DataFrame:
    """Shutdown commands of a raw stream; redelivered copies dropped."""
    checked = validate.check_records(raw)
    return routing.shutdown_commands(routing.detect_high_wind(checked)).dropDuplicates(["seq"])


def stream_quarantine(raw: DataFrame) -> DataFrame:
    """Invalid records of a raw stream with their reason, copies dropped."""
    return validate.quarantined(validate.check_records(raw)).dropDuplicates(["seq"])


def _stop_at_first_invalid(batch: DataFrame, batch_id: int) -> None:
    bad = validate.first_invalid(batch)
    if bad is not None:
        raise validate.InvalidRecordError(f"invalid record: seq={bad[0]} reason={bad[1]}")


def run_dataflow_stream(spark: SparkSession, src: StreamSources, out_dir: str, *, on_error: str = "quarantine",
                        finish: bool = True, timeout_s: float | None = 600, **options) -> TwinLog:
    """The whole dataflow over everything that is available: alerts, twin updates, deleted
    twins and quarantine, in a :class:`TwinLog` that takes the further ``options``.

    A run on the same folder resumes where the last one ended.  ``finish=False`` keeps
    records waiting that the other feed has not reached yet.

    Under ``on_error="fail"`` everything that is available is checked first; a
    batch with invalid records stops the run with an error naming the lowest
    ``seq`` among them, before anything of that run is published.
    """
    raw = read_stream(spark, src)
    if on_error == "fail":
        _await([validate.check_records(raw).writeStream.foreachBatch(_stop_at_first_invalid)
                .option("checkpointLocation", f"{out_dir.rstrip('/')}/checks")
                .trigger(availableNow=True).start()], timeout_s)
    return TwinLog(spark, out_dir, **options).run(raw, finish=finish, timeout_s=timeout_s)


def read_sink(spark: SparkSession, path: str, columns=OUTPUT_COLUMNS) -> DataFrame:
    """A file sink read back through its commit log (only committed files)."""
    return spark.read.parquet(path).select(*columns)


def run_alert_stream(spark: SparkSession, src: StreamSources, out_dir: str, *,
                     timeout_s: float | None = 600) -> tuple[str, str]:
    """Stateless alerting over the reported feed: shutdown commands to the
    alert sink and invalid reported records to the quarantine."""
    base = out_dir.rstrip("/")
    raw = read_stream(spark, src, reported_only=True)
    alerts_path, quarantine_path = f"{base}/alerts", f"{base}/quarantine"
    queries = [_write(stream_commands(raw), alerts_path, f"{base}/_checkpoints/alerts", "alerts"),
               _write(stream_quarantine(raw), quarantine_path,
                      f"{base}/_checkpoints/quarantine", "quarantine")]
    _await(queries, timeout_s)
    return alerts_path, quarantine_path


def run_quarantine_stream(spark: SparkSession, src: StreamSources, out_dir: str, *,
                          timeout_s: float | None = 600) -> str:
    """Route invalid records of both feeds to a quarantine sink."""
    base = out_dir.rstrip("/")
    _await([_write(stream_quarantine(read_stream(spark, src)), f"{base}/quarantine",
                   f"{base}/_checkpoints/quarantine", "quarantine")], timeout_s)
    return f"{base}/quarantine"


def run_encoded_alerts(spark: SparkSession, src: StreamSources, out_dir: str, *,
                       timeout_s: float | None = 600) -> str:
    """Publish shutdown commands as keyed JSON records to an append-only sink.

    Each record keeps its source position (``seq``) and record time.
    """
    from twinstate.plans.reports import shutdown_payloads
    base = out_dir.rstrip("/")
    rows = shutdown_payloads(stream_commands(read_stream(spark, src, reported_only=True)))
    _await([_write(rows, f"{base}/alerts", f"{base}/_checkpoints/alerts", "alerts")], timeout_s)
    return f"{base}/alerts"


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def _batch_writer(changes: str):
    """foreachBatch writer keyed by batch id: a batch whose folder is
    already committed (a replay after a restart) is skipped, so every batch
    lands exactly once and nothing is ever deleted."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{changes}/batch_id={batch_id}"
        if _committed(batch.sparkSession, path):
            return
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)

    return write


def run_current_twins_stream(spark: SparkSession, src: StreamSources, out_dir: str, *,
                             timeout_s: float | None = 600) -> str:
    """Keep the current twin per key as streaming aggregation state.

    Every micro-batch writes the twins it changed into ``out_dir/changes``
    under its batch id (a replayed batch is skipped), so the table is the
    latest change per key; the state itself can also be read with
    :func:`read_current_twins_state`.
    """
    base = out_dir.rstrip("/")
    inputs = routing.merge_inputs(validate.check_records(read_stream(spark, src)))
    state = twins.state_of()
    d = F.col("type") == "DESIRED"
    r = F.col("type") == "REPORTED"
    agg = inputs.groupBy("device_key").agg(
        F.max_by(F.when(d, state), F.when(d, F.col("seq"))).alias("desired"),
        F.max_by(F.when(r, state), F.when(r, F.col("seq"))).alias("reported"))
    changes = f"{base}/changes"

    q = (agg.writeStream.outputMode("update").foreachBatch(_batch_writer(changes))
         .option("checkpointLocation", f"{base}/_checkpoints/current")
         .trigger(availableNow=True).start())
    _await([q], timeout_s)
    return changes


def current_twins_table(spark: SparkSession, changes: str) -> DataFrame:
    """The latest change per key of :func:`run_current_twins_stream`."""
    rows = spark.read.parquet(changes)
    latest = rows.groupBy("device_key").agg(
        F.max_by(F.struct("desired", "reported"), F.col("batch_id")).alias("_t"))
    return latest.select("device_key", *twins.flat_slots(F.col("_t.desired"),
                                                         F.col("_t.reported")))


_STATE_VALUE = (
    "struct<desired:struct<timestamp:string,wind_speed_mph:double,power:string,type:string>,"
    "desired_seq:bigint,"
    "reported:struct<timestamp:string,wind_speed_mph:double,power:string,type:string>,"
    "reported_seq:bigint>")


def read_current_twins_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current twins read straight from the aggregation state of
    :func:`run_current_twins_stream` (its last committed batch)."""
    state = spark.read.format("statestore").load(f"{out_dir.rstrip('/')}/_checkpoints/current")
    # The buffers of the two max_by aggregates share field names; a cast
    # renames them by position.
    value = F.col("value").cast(_STATE_VALUE)
    return state.select(F.col("key.device_key").alias("device_key"),
                        *twins.flat_slots(value["desired"], value["reported"]))


def run_alert_counts_stream(spark: SparkSession, src: StreamSources, out_dir: str, *,
                            timeout_s: float | None = 600) -> str:
    """Running hourly fleet alert counts (alerts and distinct devices).

    The stream keeps, per hour, the set of (hour, device) pairs and their
    alert counts as aggregation state; no watermark, so late alerts still
    update their hour.  Each batch writes the hours it changed.
    """
    base = out_dir.rstrip("/")
    commands = stream_commands(read_stream(spark, src, reported_only=True))
    pairs = (commands.groupBy(utc_hour_start(F.col("record_ts")).alias("hour_start"),
                              "device_key").agg(F.count(F.lit(1)).alias("alerts")))
    changes = f"{base}/changes"

    q = (pairs.writeStream.outputMode("update").foreachBatch(_batch_writer(changes))
         .option("checkpointLocation", f"{base}/_checkpoints/counts")
         .trigger(availableNow=True).start())
    _await([q], timeout_s)
    return changes


def alert_counts_table(spark: SparkSession, changes: str) -> DataFrame:
    rows = spark.read.parquet(changes)
    latest = (rows.groupBy("hour_start", "device_key")
              .agg(F.max_by("alerts", "batch_id").alias("alerts")))
    return latest.groupBy("hour_start").agg(F.sum("alerts").alias("alerts"),
                                            F.count("device_key").alias("devices"))


def run_keyed_lines_stream(lines: DataFrame, out_dir: str, *,
                           timeout_s: float | None = 600) -> tuple[str, str]:
    """Ingest a stream of hand-fed lines, from text files (``read_line_files``) or a
    landed table (``read_line_table``), as keyed raw records; each file is
    processed once across restarts (the file source's log)."""
    base = out_dir.rstrip("/")
    cleaned = clean_lines(lines)
    kept = cleaned.filter(F.col("reject").isNull()).select(
        "file_path", "line_no", "channel", "device_key", "payload", "record_ts")
    rejects = cleaned.filter(F.col("reject").isNotNull()).select(
        "file_path", "line_no", "line", F.col("reject").alias("reason"))
    records, rejected = f"{base}/records", f"{base}/rejects"
    _await([_write(kept, records, f"{base}/_checkpoints/records", "lines"),
            _write(rejects, rejected, f"{base}/_checkpoints/rejects", "line_rejects")], timeout_s)
    return records, rejected
