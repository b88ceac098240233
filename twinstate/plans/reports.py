"""Batch jobs over a folder of landed tables, one function per report.

Each function takes ``(spark, folder)`` (plus optional parameters whose
defaults are the production settings) and returns a DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from twinstate.functions.instants import micros
from twinstate.functions.json_codec import encode_state, encode_twin
from twinstate.operators import (activity, alerts, models, quality, routing, scan, sketches,
                                 twin_versions, twins, validate, wind)
from twinstate.operators.scan import plan_chunking
from twinstate.plans import dataflow
from twinstate.plans.tables import Tables
from twinstate.plans.topic_dataflow import read_messages, run_topic_dataflow
from twinstate.session import run_dir
from twinstate.schemas import DESIRED, RAW_COLUMNS, REPORTED
from twinstate.sources.feeds import distinct_records, feed_paths, read_feed
from twinstate.sources.keyed_lines import ingest_lines
from twinstate.sources.topic_log import number_arrivals, read_topic_log
from twinstate.sources.twin_store import decode_twin_store, flatten_twins, initial_twins


# Feeds and codec -----------------------------------------------------------

def read_reported_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The reported feed, one row per record, tagged ``reported``."""
    return distinct_records(read_feed(spark, feed_paths(folder)[0], REPORTED)).select(
        "channel", "seq", "device_key", "record_ts", "payload")


def read_desired_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The desired feed, one row per record, tagged ``desired``."""
    return distinct_records(read_feed(spark, feed_paths(folder)[1], DESIRED)).select(
        "channel", "seq", "device_key", "record_ts", "payload")


def decode_states(spark: SparkSession, folder: str) -> DataFrame:
    """Typed state rows of every record whose payload decodes."""
    return validate.decoded_records(Tables(spark, folder).checked)


def quarantine_invalid_states(spark: SparkSession, folder: str) -> DataFrame:
    """Every record the dataflow would stop on, with its first reason."""
    return Tables(spark, folder).rejected


def validate_states_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records, or :class:`InvalidRecordError` for the first invalid one."""
    return validate.strict_records(Tables(spark, folder).checked)


def shutdown_payloads(commands: DataFrame) -> DataFrame:
    return commands.select("seq", "device_key", "record_ts",
                           encode_state(twins.state_of()).alias("payload"))


def encode_states(spark: SparkSession, folder: str) -> DataFrame:
    """Shutdown commands as flat JSON payloads for the alert feed."""
    return shutdown_payloads(routing.shutdown_commands(Tables(spark, folder).alerts))


def twin_payloads(updates: DataFrame) -> DataFrame:
    d = twins.state_of("desired_")
    r = twins.state_of("reported_")
    return updates.select("seq", "device_key", "record_ts",
                          encode_twin(d, r).alias("payload"))


def encode_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Twin updates as nested desired/reported JSON payloads."""
    t = Tables(spark, folder)
    return twin_payloads(twins.twin_updates(t.twin_inputs, chunking=t.chunking))


def decode_twins(spark: SparkSession, folder: str) -> DataFrame:
    """The exported twin store as typed flat twins (rejects left out)."""
    decoded, _ = decode_twin_store(Tables(spark, folder).twin_store)
    return flatten_twins(decoded)


def decode_twins_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored twins that do not decode, with their reason."""
    _, rejects = decode_twin_store(Tables(spark, folder).twin_store)
    return rejects


# Routing -------------------------------------------------------------------

def detect_high_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Dangerous readings."""
    return Tables(spark, folder).alerts


def shutdown_commands(spark: SparkSession, folder: str) -> DataFrame:
    """One shutdown command per dangerous reading."""
    return routing.shutdown_commands(Tables(spark, folder).alerts)


def wind_limit_study(spark: SparkSession, folder: str,
                     limits: tuple[float, ...] = (45, 50, 55, 60, 65, 70, 75, 80, 85)) -> DataFrame:
    """What each wind limit would cost in shutdowns and lost twin updates."""
    t = Tables(spark, folder)
    return routing.wind_limit_study(t.raw, limits, chunking=t.chunking)


def safe_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reports that are not dangerous."""
    return routing.safe_reports(Tables(spark, folder).valid)


def merge_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The twin's input: safe reports and valid commands."""
    return routing.merge_inputs(Tables(spark, folder).valid)


# Twins ---------------------------------------------------------------------

def twin_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The whole twin after every accepted input once both slots exist."""
    t = Tables(spark, folder)
    return twins.twin_updates(t.twin_inputs, chunking=t.chunking)


def twin_updates_with_ttl(spark: SparkSession, folder: str, ttl_days: float = 7) -> DataFrame:
    """Twin updates with 5-minute expiry sweeps on the record-time clock."""
    t = Tables(spark, folder)
    return twins.twin_updates_with_ttl(t.twin_inputs, ttl_days=ttl_days, chunking=t.chunking)


def current_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Every device's last desired and last reported state."""
    return twins.current_twins(Tables(spark, folder).twin_inputs)


def _stored(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to ``path`` and read back."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def end_of_feed(t: Tables) -> str:
    """The latest record time of the twin inputs, as ISO text (UTC)."""
    latest = t.twin_inputs.agg(F.max(F.unix_micros("record_ts"))).first()[0]
    return (datetime(1970, 1, 1) + timedelta(microseconds=latest)).isoformat(timespec="microseconds") + "Z"


def expire_twins(spark: SparkSession, folder: str, as_of: str = "2025-03-01T00:00:00Z",
                 ttl_days: float = 7) -> DataFrame:
    """One expiry sweep over the exported twin store at ``as_of``."""
    decoded, _ = decode_twin_store(Tables(spark, folder).twin_store)
    return twins.expire_twins(flatten_twins(decoded), as_of, ttl_days=ttl_days)


def twin_expiry_sweep(spark: SparkSession, folder: str, as_of: str | None = None,
                      ttl_days: float = 7, on_bad_time: str = "keep",
                      out_dir: str | None = None) -> DataFrame:
    """Sweep of the current twin table at ``as_of`` (default: end of feed).

    The kept twins are written below ``out_dir`` (default: a fresh folder under
    the shared checkpoint folder) and read back.
    """
    t = Tables(spark, folder)
    swept = twins.expire_twins(twins.current_twins(t.twin_inputs), as_of or end_of_feed(t),
                               ttl_days=ttl_days)
    if on_bad_time == "fail":
        swept = twins.assert_times_parse(swept)
    return _stored(swept, f"{(out_dir or run_dir(spark, 'twin-sweep')).rstrip('/')}/table")


def twin_snapshot_as_of(spark: SparkSession, folder: str,
                        as_of: str = "2025-03-15T00:00:00Z") -> DataFrame:
    """Every device's twin as it stood at ``as_of``."""
    return twins.twin_snapshot_as_of(Tables(spark, folder).twin_inputs, as_of)


def twin_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose reported power differs from the commanded power."""
    return twins.twin_drift(twins.current_twins(Tables(spark, folder).twin_inputs))


def incomplete_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose twin never publishes for want of a slot."""
    t = Tables(spark, folder)
    return twins.incomplete_twins(routing.merge_inputs(t.valid))


def twin_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Twin updates that change the twin."""
    t = Tables(spark, folder)
    return twins.twin_change_log(t.twin_inputs, chunking=t.chunking)


def twin_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each published twin with the interval during which it held."""
    t = Tables(spark, folder)
    return twins.twin_history_intervals(t.twin_inputs, chunking=t.chunking)


def twin_store_export(spark: SparkSession, folder: str) -> DataFrame:
    """The current twin table in the store's nested JSON form."""
    return twins.twin_store_records(twins.twin_slots(Tables(spark, folder).twin_inputs))


def twin_table_merge(spark: SparkSession, folder: str, ttl_days: float = 7,
                     batches: int = 4, out_dir: str | None = None) -> DataFrame:
    """The keyed current-twin table after all input, expired keys deleted.

    The feeds are applied in ``batches`` consecutive seq ranges; each batch
    is upserted into the table, which is written below ``out_dir`` (default:
    a fresh folder under the shared checkpoint folder) before the next one,
    so every batch starts from stored data rather than a growing lineage.
    The sweep at the end of all input then deletes expired keys; what it keeps
    is the last table written.
    """
    t = Tables(spark, folder)
    base = (out_dir or run_dir(spark, "twin-table")).rstrip("/")
    bounds = t.raw.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    width = max(1, -(-(hi - lo + 1) // batches))
    table = None
    for i in range(batches):
        start, stop = lo + i * width, lo + (i + 1) * width
        batch = t.twin_inputs.filter((F.col("seq") >= start) & (F.col("seq") < stop))
        with scan.released():
            table = _stored(twins.upsert_twin_table(table, batch, ttl_days=ttl_days,
                                                    chunking=t.chunking), f"{base}/table-{i:04d}")
    end = t.twin_inputs.agg(F.max("record_ts").alias("_end"))
    swept = twins.sweep_twin_table(table.crossJoin(F.broadcast(end)), F.col("_end"),
                                   ttl_days=ttl_days).drop("_end")
    return twins.flat_twin_table(_stored(swept, f"{base}/table-{batches:04d}"))


def twin_expiry_schedule(spark: SparkSession, folder: str, ttl_days: float = 7,
                         out_dir: str | None = None) -> DataFrame:
    """When each current twin will be deleted unless its device reports again.

    The twin table and its schedule are written below ``out_dir`` (default: a
    fresh folder under the shared checkpoint folder); sweeps find their twins
    there with :func:`twin_versions.read_schedule`.
    """
    t = Tables(spark, folder)
    base = (out_dir or run_dir(spark, "twin-schedule")).rstrip("/")
    with scan.released():
        table = _stored(twins.twin_table(t.twin_inputs, ttl_days=ttl_days, chunking=t.chunking,
                                         last_input_us=t.last_input_us), f"{base}/table")
    twin_versions.write_schedule(twin_versions.expiry_schedule(table, ttl_days=ttl_days), f"{base}/schedule")
    return twin_versions.read_schedule(spark, f"{base}/schedule")


def twin_table_daily_changes(spark: SparkSession, folder: str, ttl_days: float = 7,
                             out_dir: str | None = None) -> DataFrame:
    """What changed in the twin table on each day, stored below ``out_dir``.

    :func:`twin_versions.table_of_day` reads the table of any day back from it.
    """
    t = Tables(spark, folder)
    path = f"{(out_dir or run_dir(spark, 'twin-versions')).rstrip('/')}/changes"
    with scan.released():
        twin_versions.write_changes(twin_versions.daily_changes(
            t.twin_inputs, ttl_days=ttl_days, chunking=t.chunking, last_input_us=t.last_input_us), path)
    return twin_versions.read_changes(spark, path)


def restored_twins(t: Tables) -> DataFrame:
    """Stored twins as initial twin state (rejected documents start empty)."""
    return initial_twins(decode_twin_store(t.twin_store)[0])


def twin_store_restore(spark: SparkSession, folder: str, ttl_days: float = 7) -> DataFrame:
    """Twin updates of the feeds applied on top of the exported store."""
    t = Tables(spark, folder)
    return twins.twin_updates_with_ttl(t.twin_inputs, ttl_days=ttl_days, chunking=t.chunking,
                                       initial=restored_twins(t))


# Wind ----------------------------------------------------------------------

def _readings(spark: SparkSession, folder: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, folder)
    return t, wind.wind_readings(t.valid)


def wind_stats_per_device_hour(spark: SparkSession, folder: str) -> DataFrame:
    return wind.wind_stats_per_device_hour(_readings(spark, folder)[1])


def wind_sliding_max(spark: SparkSession, folder: str) -> DataFrame:
    return wind.wind_sliding_max(_readings(spark, folder)[1])


def top_windy_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return wind.top_windy_devices_per_day(_readings(spark, folder)[1])


def wind_ewma_per_device(spark: SparkSession, folder: str, alpha: float = 0.3) -> DataFrame:
    t, readings = _readings(spark, folder)
    return wind.wind_ewma_per_device(readings, alpha, chunking=t.chunking)


def wind_sensor_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return wind.wind_sensor_anomalies(_readings(spark, folder)[1])


def stuck_anemometer_runs(spark: SparkSession, folder: str, run_length: int = 5) -> DataFrame:
    t, readings = _readings(spark, folder)
    return wind.stuck_anemometer_runs(readings, run_length, chunking=t.chunking)


def approx_wind_quantiles_per_device(spark: SparkSession, folder: str) -> DataFrame:
    return wind.approx_wind_quantiles_per_device(_readings(spark, folder)[1])


def approx_distinct_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    t, readings = _readings(spark, folder)
    return sketches.approx_distinct_devices_per_day(readings, wind.wind_readings(t.alerts))


def approx_heavy_hitter_devices(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_devices(read_reported_feed(spark, folder))


def high_wind_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the earlier 80% of readings; score the later 20%."""
    t = Tables(spark, folder)
    examples = models.forecast_examples(t.valid, chunking=t.chunking)
    train, test = models.split_by_time(examples)
    return models.score_high_wind_forecast(models.train_high_wind_forecast(train), test)


def turbine_wind_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return models.wind_clusters(_readings(spark, folder)[1], k=k)


# Activity and power --------------------------------------------------------

def records_per_device_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.records_per_device_day(Tables(spark, folder).checked)


def active_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return activity.active_devices_per_day(Tables(spark, folder).valid)


def silent_devices(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    return activity.silent_devices(Tables(spark, folder).valid, as_of)


def power_state_intervals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return activity.power_state_intervals(t.valid, chunking=t.chunking)


def command_ack_latency(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return activity.command_ack_latency(t.valid, chunking=t.chunking)


def power_on_share_per_device(spark: SparkSession, folder: str) -> DataFrame:
    return activity.power_on_share_per_device(Tables(spark, folder).valid)


def turbine_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds ON, OFF and unknown per device and day."""
    t = Tables(spark, folder)
    return activity.turbine_uptime_daily(t.valid, chunking=t.time_chunking)


def fleet_running_turbines(spark: SparkSession, folder: str) -> DataFrame:
    """How many devices were ON at once, per hour."""
    t = Tables(spark, folder)
    return activity.fleet_running_turbines(t.valid, chunking=t.time_chunking)


# Data quality --------------------------------------------------------------

def rejects_by_reason_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rejects_by_reason_daily(Tables(spark, folder).rejected)


def reject_share_per_device(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reject_share_per_device(Tables(spark, folder).checked)


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivered_records(Tables(spark, folder).raw)


def producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.producer_retries(t.raw, chunking=t.chunking)


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.late_reports(t.twin_inputs, chunking=t.chunking)


def payload_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    return quality.payload_clock_skew(Tables(spark, folder).valid)


def unparseable_payload_times(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unparseable_payload_times(Tables(spark, folder).valid)


def unknown_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_payload_fields(Tables(spark, folder).checked)


def key_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_variants(Tables(spark, folder).records)


def stale_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stale_on_arrival(Tables(spark, folder).valid)


def type_channel_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.type_channel_mismatch(Tables(spark, folder).valid)


# Alerts --------------------------------------------------------------------

def alert_counts_per_device_day(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_counts_per_device_day(Tables(spark, folder).alerts)


def fleet_alerts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.fleet_alerts_per_hour(Tables(spark, folder).alerts)


def first_alert_per_device(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.first_alert_per_device(Tables(spark, folder).alerts)


def alert_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return alerts.alert_sessions(t.alerts, chunking=t.time_chunking)


def shutdown_compliance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return alerts.shutdown_compliance(t.alerts, t.valid, chunking=t.chunking)


def unknown_power_high_wind(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.unknown_power_high_wind(Tables(spark, folder).valid)


def alert_flapping(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Devices whose power keeps switching within an hour."""
    t = Tables(spark, folder)
    return alerts.alert_flapping(t.valid, n, chunking=t.chunking)


def unsafe_start_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Commands to start a device in dangerous wind."""
    t = Tables(spark, folder)
    return alerts.unsafe_start_commands(t.valid, chunking=t.chunking)


def twins_missing_danger(spark: SparkSession, folder: str) -> DataFrame:
    """Devices in dangerous wind whose twin still looks calm."""
    t = Tables(spark, folder)
    return alerts.twins_missing_danger(t.valid, twins.current_twins(t.twin_inputs))


# Message-broker topics -------------------------------------------------------

def topic_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed records of both input topics in one arrival order per device."""
    rows = read_topic_log(spark, Tables(spark, folder).path("topic_log"))
    return number_arrivals(
        rows, offset_chunking=plan_chunking(rows.select("device_key", "offset"), "offset"),
        time_chunking=plan_chunking(rows.select("device_key", micros(F.col("record_ts")).alias("t")), "t"))


def topic_log_twin_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shutdown commands and twin updates of the broker topics, published as messages and read back."""
    paths = run_topic_dataflow(topic_log_ingest(spark, folder), run_dir(spark, "topic-dataflow"))
    return read_messages(spark, paths)


# Hand-fed files --------------------------------------------------------------

def keyed_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed raw records of the hand-fed lines table."""
    records, _ = ingest_lines(Tables(spark, folder).feed_lines)
    return records


def keyed_lines_rejects(spark: SparkSession, folder: str) -> DataFrame:
    _, rejects = ingest_lines(Tables(spark, folder).feed_lines)
    return rejects




# The whole dataflow ------------------------------------------------------------

def twin_batch_replay(spark: SparkSession, folder: str, on_error: str = "quarantine",
                      out_dir: str | None = None) -> DataFrame:
    """Both feeds through the whole dataflow in one batch run; the alert,
    twin and quarantine folders are written below ``out_dir`` (default: a
    fresh folder under the shared checkpoint folder) and both outputs are
    returned."""
    t = Tables(spark, folder)
    paths = dataflow.run_dataflow(t.raw, out_dir or run_dir(spark, "twin-batch-replay"),
                                  on_error=on_error, chunking=t.chunking)
    return dataflow.read_outputs(spark, paths)


def keyed_lines_twin_replay(spark: SparkSession, folder: str,
                            out_dir: str | None = None) -> DataFrame:
    """The whole dataflow over records loaded from hand-fed lines."""
    records, rejects = ingest_lines(Tables(spark, folder).feed_lines)
    base = out_dir or run_dir(spark, "keyed-lines-replay")
    records = records.select(*RAW_COLUMNS)
    chunking = plan_chunking(records.select("device_key", "seq"), "seq")
    paths = dataflow.run_dataflow(records, base, chunking=chunking)
    rejects.write.parquet(f"{base.rstrip('/')}/line_rejects")
    return dataflow.read_outputs(spark, paths)
