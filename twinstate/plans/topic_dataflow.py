"""The turbine dataflow on message-broker topics: keyed records in, messages of the same
form out."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from twinstate.functions.instants import TTL_DAYS
from twinstate.functions.json_codec import encode_state, encode_twin, parse_state, parse_twin, slot_present, state_struct
from twinstate.operators import twins, validate
from twinstate.operators.scan import plan_chunking, released
from twinstate.plans.dataflow import Outputs, output_paths
from twinstate.sources.topic_log import from_messages, to_messages
from twinstate.schemas import STATE_FIELDS


def run_topic_dataflow(arrivals: DataFrame, out_dir: str, ttl_days: float = TTL_DAYS) -> Outputs:
    """Write shutdown commands and twin updates as messages, and invalid records with their
    reason, below ``out_dir``.

    ``arrivals`` are numbered broker rows (:func:`~twinstate.sources.topic_log.number_arrivals`).
    Their order per device takes the place of ``seq``, and expiry follows ``arrival_ts``.
    Payloads are parsed once; the checked records are written by route and read from there.
    """
    spark, paths = arrivals.sparkSession, output_paths(out_dir)
    raw = arrivals.select("channel", F.col("arrival").alias("seq"), "device_key", "record_ts", "payload",
                          F.struct("topic", "partition", "offset").alias("source"), F.col("arrival_ts").alias("clock_ts"))
    checked = validate.check_records(raw, extra=("source", "clock_ts"))
    checked.write.partitionBy("route").parquet(f"{out_dir}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{out_dir}/checked")
    dangerous = checked.where(F.col("route") == "alert").withColumns({"power": F.lit("OFF"), "type": F.lit("DESIRED")})
    to_messages(dangerous, encode_state(twins.state_of())).write.parquet(paths.alerts)
    inputs = checked.where(F.col("route") == "twin").drop("payload")
    with released():
        states = twins.twin_states(inputs, ttl_days=ttl_days, chunking=plan_chunking(inputs.select("device_key", "seq"), "seq"))
        complete = states.where(F.col("_desired").isNotNull() & F.col("_reported").isNotNull())
        to_messages(complete, encode_twin(F.col("_desired"), F.col("_reported"))).write.parquet(paths.twins)
    (checked.where(F.col("route") == "reject").select("source.*", "device_key", "record_ts", "payload", "reason")
     .write.parquet(paths.quarantine))
    return paths


def read_messages(spark, paths: Outputs) -> DataFrame:
    """Both outputs of :func:`run_topic_dataflow`, decoded again."""
    alerts, updates = (from_messages(spark.read.parquet(path)) for path in (paths.alerts, paths.twins))
    doc = parse_twin(F.col("value"))
    slot = {name: F.when(slot_present(doc[name]), state_struct(parse_state(doc[name]))) for name in ("desired", "reported")}
    both = (alerts.withColumns({"output": F.lit("alert"), "desired": state_struct(parse_state(F.col("value")))})
            .withColumn("reported", F.when(F.lit(False), F.col("desired")))
            .unionByName(updates.withColumns({"output": F.lit("twin"), **slot})))
    return both.select("output", "topic", "partition", "offset", "device_key", "record_ts",
                       *[F.col(s)[f].alias(f"{s}_{f}") for s in ("desired", "reported") for f in STATE_FIELDS])
