"""Records of message-broker topics: read with one arrival order for each device, and
written as key, value and headers.

A broker orders records within a partition only, by offset.  Partitions are merged by
record time.  Since producers' clocks can fall back, a record counts as no earlier than
those before it in its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from twinstate.functions.instants import micros
from twinstate.operators import scan
from twinstate.operators.scan import SINGLE, Chunking, Running
from twinstate.schemas import DESIRED, REPORTED

#: Topics that are read, and the channel that each one feeds.
TOPICS = {"reported-state-events": REPORTED, "desired-state-events": DESIRED}
TOPIC_LOG = ("topic string, partition int, offset bigint, key string, value string, "
             "timestamp timestamp")
POSITION = ["topic", "partition", "offset"]
_COLUMNS = ("channel", *POSITION, "device_key", "payload", "record_ts", "arrival_ts", "arrival")


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """Landed broker rows, tagged with their channel; other topics are left out."""
    rows = spark.read.schema(TOPIC_LOG).parquet(path)
    channel = F.coalesce(*[F.when(F.col("topic") == t, F.lit(c)) for t, c in TOPICS.items()])
    return rows.select(channel.alias("channel"), *POSITION, F.col("key").alias("device_key"),
                       F.col("value").alias("payload"), F.col("timestamp").alias("record_ts")
                       ).filter(F.col("channel").isNotNull())


def number_arrivals(rows: DataFrame, *, offset_chunking: Chunking = SINGLE,
                    time_chunking: Chunking = SINGLE) -> DataFrame:
    """Add ``arrival_ts`` and ``arrival`` (1, 2, 3... per device) to broker rows.

    Redelivered rows of one position count once.  At equal times commands come before
    reports.  Rows without a key belong to no device and get neither value.
    """
    keyed = scan.prepare(rows.filter(F.col("device_key").isNotNull()), ["topic", "partition", "device_key"],
                         "offset", offset_chunking, distinct_on="offset")
    timed = scan.finish(scan.running(keyed, ["offset"], [
        Running("arrival_ts", "max", F.col("record_ts"))], offset_chunking))
    merged = scan.prepare(timed.withColumn("_t", micros(F.col("arrival_ts"))).withColumn(
        "_report", (F.col("channel") == REPORTED).cast("int")), ["device_key"], "_t", time_chunking)
    numbered = scan.finish(scan.running(merged, ["_t", "_report", "partition", "offset"], [
        Running("arrival", "sum", F.lit(1).cast("long"))], time_chunking))
    unkeyed = (rows.filter(F.col("device_key").isNull()).dropDuplicates(POSITION)
               .withColumn("arrival_ts", F.lit(None).cast("timestamp"))
               .withColumn("arrival", F.lit(None).cast("long")))
    return numbered.select(*_COLUMNS).unionByName(unkeyed.select(*_COLUMNS))


_HEADERS = {"source-topic": "string", "source-partition": "int", "source-offset": "bigint", "source-time-us": "bigint"}


def to_messages(rows: DataFrame, value: Column) -> DataFrame:
    """``key, value, headers`` as a broker takes them; the headers name the record that
    caused the message (``source`` with topic, partition and offset) and its time."""
    texts = [F.col("source.topic"), F.col("source.partition"), F.col("source.offset"), micros(F.col("record_ts"))]
    headers = F.array(*[F.struct(F.lit(name).alias("key"), text.cast("string").cast("binary").alias("value"))
                        for name, text in zip(_HEADERS, texts)])
    return rows.select(F.col("device_key").alias("key"), value.alias("value"), headers.alias("headers"))


def from_messages(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, device_key, record_ts`` of the causing record, and the ``value``."""
    read = F.map_from_entries("headers")
    topic, partition, offset, time_us = (read[name].cast("string").cast(kind) for name, kind in _HEADERS.items())
    return messages.select(topic.alias("topic"), partition.alias("partition"), offset.alias("offset"),
                           F.col("key").alias("device_key"), F.timestamp_micros(time_us).alias("record_ts"), "value")
