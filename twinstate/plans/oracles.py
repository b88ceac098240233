"""DuckDB SQL stating what reports return, as a check of the Spark jobs.

Each query is a ``.sql`` file in ``sql/`` beside this module, named for the
report it computes.  Most run on top of ``checked_records.sql`` (distinct,
decoded and checked records: ``records``, ``checked``, ``valid``,
``alerts`` and ``inputs``); some use the twin updates or current twins as
further common tables.  The tables are expected as views named
``reported_events``, ``desired_events``, ``feed_lines`` and
``twin_store_dump``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

STANDALONE = ("read_reported_feed", "read_desired_feed", "redelivered_records",
              "keyed_lines_ingest", "decode_twins", "keyed_lines_rejects",
              "decode_twins_rejects")
ON_STORE = ("expire_twins",)

ON_CHECKED = (
    "decode_states", "quarantine_invalid_states", "detect_high_wind", "shutdown_commands",
    "safe_reports", "merge_inputs", "unknown_power_high_wind", "current_twins", "twin_updates",
    "twin_updates_with_ttl", "wind_stats_per_device_hour", "wind_sliding_max",
    "top_windy_devices_per_day", "records_per_device_day", "active_devices_per_day",
    "power_on_share_per_device", "rejects_by_reason_daily", "reject_share_per_device",
    "producer_retries", "late_reports", "payload_clock_skew", "unparseable_payload_times",
    "stale_on_arrival", "type_channel_mismatch", "alert_counts_per_device_day",
    "fleet_alerts_per_hour", "first_alert_per_device", "alert_sessions",
    "shutdown_compliance", "command_ack_latency", "power_state_intervals",
    "stuck_anemometer_runs", "wind_sensor_anomalies", "incomplete_twins",
    "twin_snapshot_as_of", "silent_devices", "twin_table_merge", "wind_ewma_per_device")

ON_UPDATES = ("twin_change_log", "twin_history_intervals")
ON_TWINS = ("twin_drift", "twin_expiry_sweep")
ON_TTL_UPDATES = ("twin_batch_replay",)
ON_CHECKED_AND_STORE = ("twin_store_restore",)

# Streaming reports whose final sinks equal a batch report.
SAME_AS = {
    "twin_stream_job": "twin_batch_replay",
    "twin_stream_restart": "twin_batch_replay",
    "twin_updates_stream": "twin_updates",
    "high_wind_alert_stream": "shutdown_commands",
    "alert_stream_restart": "shutdown_commands",
    "quarantine_stream": "quarantine_invalid_states",
    "current_twins_stream": "current_twins",
    "alert_counts_stream_hourly": "fleet_alerts_per_hour",
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _body(name: str) -> str:
    """A query file without its leading comment lines."""
    lines = _read(name).splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def _chain(name: str) -> tuple[str, str]:
    """(extra common tables, final select) of a query file."""
    body = _body(name).strip()
    if body.upper().startswith("WITH RECURSIVE "):
        body = "WITH " + body[len("WITH RECURSIVE "):]
    if not body.upper().startswith("WITH "):
        return "", body
    depth = 0
    i = 5
    # The final SELECT is the first one outside parentheses after WITH.
    while i < len(body):
        ch = body[i]
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif depth == 0 and body[i:i + 6].upper() == "SELECT" and body[i - 1] in " \n":
            return ",\n" + body[5:i].rstrip(), body[i:]
        i += 1
    raise ValueError(name)


def oracle(name: str) -> str:
    """The full DuckDB statement for one report."""
    name = SAME_AS.get(name, name)
    if name in STANDALONE:
        return _read(name)
    if name in ON_STORE:
        extra, final = _chain(name)
        return f"WITH stored AS ({_body('decode_twins')}){extra}\n{final}"
    checked = _read("checked_records")
    if _body(name).strip().upper().startswith("WITH RECURSIVE "):
        # A recursive common table anywhere makes the whole WITH recursive.
        checked = "RECURSIVE " + checked
    extra, final = _chain(name)
    if name in ON_CHECKED:
        return f"WITH {checked}{extra}\n{final}"
    if name in ON_UPDATES:
        return f"WITH {checked},\nupdates AS ({_body('twin_updates')}){extra}\n{final}"
    if name in ON_TWINS:
        return f"WITH {checked},\ntwins AS ({_body('current_twins')}){extra}\n{final}"
    if name in ON_CHECKED_AND_STORE:
        return f"WITH {checked},\nstored AS ({_body('decode_twins')}){extra}\n{final}"
    if name in ON_TTL_UPDATES:
        return (f"WITH {checked},\nttl_updates AS ({_body('twin_updates_with_ttl')})"
                f"{extra}\n{final}")
    raise KeyError(name)


def oracle_sql() -> dict[str, str]:
    names = STANDALONE + ON_STORE + ON_CHECKED_AND_STORE + ON_CHECKED + ON_UPDATES + ON_TWINS + ON_TTL_UPDATES + tuple(SAME_AS)
    return {name: oracle(name) for name in names}
