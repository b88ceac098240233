"""Exports of the twin store: one ``{"desired": STATE, "reported": STATE}``
JSON document per device key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from twinstate.functions.json_codec import (parse_state, parse_twin, slot_present,
                                            state_error, state_struct, twin_is_object)
from twinstate.schemas import STATE_FIELDS, TWIN_STORE


def read_twin_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TWIN_STORE).parquet(path)


def decode_twin_store(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed twins and rejects from ``device_key, twin_json, dumped_at`` rows.

    Each slot is null when null, missing or ``""``; otherwise it is decoded
    with the state rules (unknown fields ignored).  A document that is not a
    JSON object, or a slot that fails to decode, rejects the row with
    ``malformed_json``, ``bad_number`` or ``bad_enum``.

    Twins: ``device_key, dumped_at, desired, reported`` (STATE structs) and
    ``desired_present, reported_present``.
    """
    doc = dump.withColumn("_doc", parse_twin(F.col("twin_json")))
    cols = {}
    for slot in ("desired", "reported"):
        text = F.col("_doc")[slot]
        parsed = parse_state(text)
        doc = (doc.withColumn(f"{slot}_present", F.coalesce(slot_present(text), F.lit(False)))
               .withColumn(f"_{slot}_parsed", parsed))
        cols[slot] = F.col(f"_{slot}_parsed")
    err = F.when(~F.coalesce(twin_is_object(F.col("_doc")), F.lit(False)), F.lit("malformed_json"))
    for slot in ("desired", "reported"):
        slot_err = F.when(F.col(f"{slot}_present"),
                          state_error(F.col("_doc")[slot], cols[slot]))
        err = F.coalesce(err, slot_err)
    doc = doc.withColumn("reason", err)
    for slot in ("desired", "reported"):
        doc = doc.withColumn(slot, F.when(F.col(f"{slot}_present"), state_struct(cols[slot])))
    twins = doc.filter(F.col("reason").isNull()).select(
        "device_key", "dumped_at", "desired_present", "reported_present", "desired", "reported")
    rejects = doc.filter(F.col("reason").isNotNull()).select(
        "device_key", "twin_json", "dumped_at", "reason")
    return twins, rejects


def initial_twins(decoded: DataFrame) -> DataFrame:
    """Decoded twins as the state that a run starts from."""
    return decoded.select(
        "device_key", *[F.when(F.col(f"{slot}_present"), F.col(slot)).alias(slot) for slot in ("desired", "reported")],
        F.col("dumped_at").alias("restored_at"))


def flatten_twins(twins: DataFrame) -> DataFrame:
    """The flat columns of decoded twins."""
    return twins.select(
        "device_key", "dumped_at", "desired_present", "reported_present",
        *[F.col("desired")[f].alias(f"desired_{f}") for f in STATE_FIELDS],
        *[F.col("reported")[f].alias(f"reported_{f}") for f in STATE_FIELDS])
