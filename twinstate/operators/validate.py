"""Decoding and validation of keyed records (both feeds).

:func:`check_records` decodes every raw record once and tags it with the
first reason it would stop the dataflow, in this order:

``null_payload``   the payload is SQL null
``malformed_json`` the text is not exactly one JSON object
``bad_number``     the wind value is not a number
``bad_enum``       ``power`` or ``type`` is outside its domain
``missing_wind``   a reported-channel record without a wind value
``null_key``       no device key on a record bound for the twin (every
                   desired record, and reported records that are not
                   dangerous; a dangerous reading alerts without a key)

A record with no reason is valid.  Everything is a per-row expression, so
validation is a narrow step fused into the scan; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from twinstate.functions.json_codec import parse_state, state_error, state_struct
from twinstate.schemas import EVENT_COLUMNS, RAW_COLUMNS, REPORTED

WIND_LIMIT_MPH = 65.0

REASONS = ("null_payload", "malformed_json", "bad_number", "bad_enum",
           "missing_wind", "null_key")


def dangerous_reading(channel: Column, wind: Column, power: Column,
                      threshold: float = WIND_LIMIT_MPH) -> Column:
    """Strictly above the limit, not NaN, power exactly ON, reported channel.

    Never null: an unknown wind or power is not dangerous.
    """
    return F.coalesce((channel == REPORTED) & (wind > F.lit(threshold))
                      & ~F.isnan(wind) & (power == "ON"), F.lit(False))


def _bind(df: DataFrame, keep: list[str], value: Column, name: str) -> DataFrame:
    """Evaluate ``value`` once per row into column ``name``.

    The value is the single element of an exploded array: the generator is
    a boundary the optimizer does not push filters across, so later filters
    and projections read the column instead of re-evaluating the expression.
    """
    return df.select(*keep, F.explode(F.array(value)).alias(name))


def check_records(raw: DataFrame, threshold: float = WIND_LIMIT_MPH, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw records plus decoded fields, ``decoded``, ``dangerous``,
    ``reason`` and ``route`` (``reject``, ``alert`` or ``twin``).  ``extra``
    names further columns of ``raw`` to keep.

    The payload is parsed, checked and routed exactly once per row (see
    :func:`_bind`); everything stays in generated JVM code.
    """
    keep = [*RAW_COLUMNS, *extra]
    # The next step binds what it makes of the parsed text, so that needs no boundary of its own.
    parsed = raw.select(*keep, parse_state(F.col("payload")).alias("_parsed"))
    p = F.col("_parsed")
    staged = _bind(parsed, keep, F.struct(state_error(F.col("payload"), p).alias("err"),
                                          state_struct(p).alias("state")), "_s")
    err = F.col("_s.err")
    ok = err.isNull()
    wind = F.when(ok, F.col("_s.state.wind_speed_mph"))
    power = F.when(ok, F.col("_s.state.power"))
    danger = dangerous_reading(F.col("channel"), wind, power, threshold)
    reason = F.coalesce(
        err,
        F.when((F.col("channel") == REPORTED) & wind.isNull(), F.lit("missing_wind")),
        F.when(F.col("device_key").isNull() & ~danger, F.lit("null_key")))
    route = (F.when(reason.isNotNull(), F.lit("reject"))
             .when(danger, F.lit("alert")).otherwise(F.lit("twin")))
    checked = _bind(staged, keep, F.struct(
        F.when(ok, F.col("_s.state.timestamp")).alias("timestamp"),
        wind.alias("wind_speed_mph"), power.alias("power"),
        F.when(ok, F.col("_s.state.type")).alias("type"),
        ok.alias("decoded"), danger.alias("dangerous"), reason.alias("reason"),
        route.alias("route")), "_c")
    return checked.select(*keep, "_c.*")


def decoded_records(checked: DataFrame) -> DataFrame:
    """Records whose payload decodes into a state (validity aside)."""
    return checked.filter("decoded").select(*EVENT_COLUMNS)


def valid_records(checked: DataFrame, keep_flags: bool = False) -> DataFrame:
    """Records that pass every check; with ``keep_flags``, ``dangerous`` and
    ``route`` stay."""
    cols = list(EVENT_COLUMNS) + (["dangerous", "route"] if keep_flags else [])
    return checked.filter(F.col("route") != "reject").select(*cols)


def quarantined(checked: DataFrame) -> DataFrame:
    """Records that fail, with the raw payload and the first reason."""
    return checked.filter(F.col("route") == "reject").select(*RAW_COLUMNS, "reason")


class InvalidRecordError(ValueError):
    """Raised in fail-fast mode for the lowest invalid ``seq``."""


def first_invalid(checked: DataFrame):
    """``(seq, reason)`` of the lowest invalid record, or ``None``."""
    row = (checked.filter(F.col("reason").isNotNull())
           .agg(F.min(F.struct("seq", "reason")).alias("first")).first())
    first = row["first"] if row else None
    return None if first is None else (first["seq"], first["reason"])


def strict_records(checked: DataFrame) -> DataFrame:
    """Fail-fast validation: the decoded records if none is invalid, else
    :class:`InvalidRecordError` naming the lowest invalid ``seq`` and reason."""
    bad = first_invalid(checked)
    if bad is not None:
        raise InvalidRecordError(f"invalid record: seq={bad[0]} reason={bad[1]}")
    return valid_records(checked)
