"""Data-quality views of the feeds: rejects, redeliveries, retries, clocks,
schema drift and key hygiene."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from twinstate.functions.instants import TTL_DAYS, instant_micros, micros, utc_day, whole_days
from twinstate.functions.shipping import ship_by_value
from twinstate.operators import scan
from twinstate.operators.scan import SINGLE, Chunking
from twinstate.schemas import DESIRED, REPORTED, STATE_FIELDS


def records_per_device_day(checked: DataFrame) -> DataFrame:
    """Delivered records and invalid ones per device, channel and UTC day
    (one per distinct record; a null key is its own group)."""
    return (checked.groupBy("device_key", "channel", utc_day(F.col("record_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.col("reason")).alias("invalid")))


def rejects_by_reason_daily(rejects: DataFrame) -> DataFrame:
    """Quarantined records per UTC day, channel and reason."""
    return (rejects.groupBy(utc_day(F.col("record_ts")).alias("day"), "channel", "reason")
            .agg(F.count(F.lit(1)).alias("rejects")))


def reject_share_per_device(checked: DataFrame) -> DataFrame:
    """Share of each device's records that fail validation."""
    agg = (checked.filter(F.col("device_key").isNotNull()).groupBy("device_key")
           .agg(F.count(F.lit(1)).alias("records"),
                F.count(F.col("reason")).alias("rejected")))
    return agg.withColumn("reject_share", F.col("rejected") / F.col("records"))


def redelivered_records(raw: DataFrame) -> DataFrame:
    """Records that landed more than once under one seq, with their copies."""
    return (raw.groupBy("seq")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("channel").alias("channel"),
                 F.first("device_key").alias("device_key"),
                 F.first("record_ts").alias("record_ts"))
            .filter(F.col("copies") > 1)
            .select("channel", "seq", "device_key", "record_ts", "copies"))


def producer_retries(records: DataFrame, *, chunking: Chunking = SINGLE) -> DataFrame:
    """Records repeating their key's previous record of the same channel
    byte for byte under a new seq."""
    rows = records.filter(F.col("device_key").isNotNull() & F.col("payload").isNotNull())
    prepared = scan.prepare(rows, ["channel", "device_key"], "seq", chunking,
                            distinct_on="seq")
    prev = scan.previous(prepared, ["seq"], ["seq", "payload", "record_ts"], chunking)
    same = F.col("prev_payload").isNotNull() & (
        F.encode("payload", "UTF-8") == F.encode("prev_payload", "UTF-8"))
    return scan.finish(prev).filter(same).select(
        "channel", "device_key", "seq", F.col("prev_seq").alias("previous_seq"),
        (micros(F.col("record_ts")) - micros(F.col("prev_record_ts"))).alias("gap_us"))


def late_reports(inputs: DataFrame, *, chunking: Chunking = SINGLE) -> DataFrame:
    """Reported-slot inputs whose payload time is earlier than the one they
    replace (both must parse): the last arrival still wins."""
    reps = inputs.filter(F.col("type") == "REPORTED")
    prepared = scan.prepare(reps, ["device_key"], "seq", chunking, distinct_on="seq")
    prev = scan.previous(prepared, ["seq"], ["timestamp"], chunking)
    now_us = instant_micros(F.col("timestamp"))
    before_us = instant_micros(F.col("prev_timestamp"))
    return (scan.finish(prev).filter(now_us.isNotNull() & before_us.isNotNull()
                                     & (now_us < before_us))
            .select("seq", "device_key", "timestamp",
                    F.col("prev_timestamp").alias("replaced_timestamp"),
                    (before_us - now_us).alias("behind_us")))


def payload_clock_skew(valid: DataFrame) -> DataFrame:
    """How far device clocks lag the record time, in milliseconds, per device."""
    p_us = instant_micros(F.col("timestamp"))
    rows = (valid.filter(F.col("device_key").isNotNull() & p_us.isNotNull())
            .withColumn("_lag", (micros(F.col("record_ts")) - p_us) / F.lit(1000.0)))
    return rows.groupBy("device_key").agg(
        F.count(F.lit(1)).alias("records"), F.min("_lag").alias("min_lag_ms"),
        F.avg("_lag").alias("avg_lag_ms"), F.max("_lag").alias("max_lag_ms"))


def unparseable_payload_times(valid: DataFrame) -> DataFrame:
    """Valid records whose payload timestamp is not an ISO-8601 UTC instant."""
    return (valid.filter(instant_micros(F.col("timestamp")).isNull())
            .select("channel", "seq", "device_key", "type", "timestamp"))


def unknown_payload_fields(checked: DataFrame) -> DataFrame:
    """Records carrying each top-level payload field outside the state schema."""
    objects = checked.filter(F.col("decoded") | F.col("reason").isin("bad_number", "bad_enum"))
    fields = objects.select(
        "channel", F.explode(F.array_distinct(F.json_object_keys("payload"))).alias("field"))
    return (fields.filter(~F.col("field").isin(*STATE_FIELDS))
            .groupBy("channel", "field").agg(F.count(F.lit(1)).alias("records")))


def normalize_key(key: str | None) -> str | None:
    """NFKC, every Unicode dash (category Pd) as '-', trimmed, upper case."""
    if key is None:
        return None
    text = unicodedata.normalize("NFKC", key)
    text = "".join("-" if unicodedata.category(ch) == "Pd" else ch for ch in text)
    return text.strip().upper()


@F.pandas_udf(T.StringType())
def normalized_key(keys: pd.Series) -> pd.Series:
    return keys.map(normalize_key)


def key_variants(records: DataFrame) -> DataFrame:
    """Exact keys whose normalized form is shared with another exact key.

    Normalization runs once per distinct key, after the records have been
    counted per key by a partial aggregation.
    """
    ship_by_value()
    per_key = (records.filter(F.col("device_key").isNotNull()).groupBy("device_key")
               .agg(F.count(F.lit(1)).alias("records")))
    normed = per_key.withColumn("normalized", normalized_key(F.col("device_key")))
    shared = (normed.groupBy("normalized").agg(F.count(F.lit(1)).alias("_keys"))
              .filter(F.col("_keys") >= 2))
    return normed.join(shared, "normalized").select("normalized", "device_key", "records")


def stale_on_arrival(valid: DataFrame, ttl_days: float = TTL_DAYS) -> DataFrame:
    """Reports already past the twin lifetime when they arrive."""
    p_us = instant_micros(F.col("timestamp"))
    rows = valid.filter((F.col("channel") == REPORTED) & (F.col("type") == "REPORTED")
                        & F.col("device_key").isNotNull() & p_us.isNotNull())
    age = whole_days(micros(F.col("record_ts")) - p_us)
    return (rows.withColumn("age_days", age)
            .filter(F.col("age_days") >= F.lit(ttl_days))
            .select("seq", "device_key", "timestamp", "record_ts", "age_days", "dangerous"))


def type_channel_mismatch(valid: DataFrame) -> DataFrame:
    """Valid records whose payload type disagrees with their feed, and
    whether they were routed to the alert sink or the twin."""
    mismatch = (((F.col("channel") == DESIRED) & (F.col("type") == "REPORTED"))
                | ((F.col("channel") == REPORTED) & (F.col("type") == "DESIRED")))
    return valid.filter(mismatch).select(
        "channel", "seq", "device_key", "type",
        F.when(F.col("dangerous"), "alert").otherwise("twin").alias("routed"))
