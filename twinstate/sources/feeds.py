"""Readers of the two keyed feeds (reported telemetry, desired commands).

A landed feed has one row per delivered record: ``seq`` (arrival number,
one sequence across both feeds), ``device_key``, ``payload`` (JSON text)
and ``record_ts`` (broker time).  Redelivered records repeat the whole row
under the same ``seq``.  Readers apply a fixed schema (no inference), tag
the channel, and work as batch or as stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from twinstate.schemas import DESIRED, FEED, RAW_COLUMNS, REPORTED


def tag_channel(feed: DataFrame, channel: str) -> DataFrame:
    """Raw keyed records: the feed's columns plus its channel, nothing parsed."""
    return feed.select(F.lit(channel).alias("channel"), "seq", "device_key",
                       "record_ts", "payload")


def read_feed(spark: SparkSession, path: str, channel: str, *, stream: bool = False,
              fmt: str = "parquet", options: dict[str, str] | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed feed with its fixed schema and tag it with ``channel``.

    Rows are returned as landed, copies included; see :func:`distinct_records`.
    """
    opts = dict(options or {})
    if stream:
        reader = spark.readStream.schema(FEED).format(fmt)
        if max_files_per_trigger:
            opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    else:
        reader = spark.read.schema(FEED).format(fmt)
    df = reader.options(**opts).load(path)
    return tag_channel(df, channel)


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per delivered record: copies share ``seq`` and are dropped.

    The shuffle spreads evenly however skewed the device keys are.  Copies are
    whole, so frames without the long payload are compared by all columns,
    which needs no sort; others by ``seq`` alone.
    """
    return raw.dropDuplicates(["seq"]) if "payload" in raw.columns else raw.distinct()


def feed_paths(folder: str) -> tuple[str, str]:
    """Paths of the two landed feeds inside a tables folder."""
    base = folder.rstrip("/")
    return f"{base}/reported_events.parquet", f"{base}/desired_events.parquet"


def read_feeds(spark: SparkSession, folder: str, *, stream: bool = False) -> DataFrame:
    """Both feeds of a tables folder as one frame of raw records, copies kept."""
    reported, desired = feed_paths(folder)
    return (read_feed(spark, reported, REPORTED, stream=stream)
            .unionByName(read_feed(spark, desired, DESIRED, stream=stream)))


def select_raw(df: DataFrame) -> DataFrame:
    return df.select(*RAW_COLUMNS)


def arrival_order(raw: DataFrame, offset: str = "offset", *, offset_chunking=None,
                  time_chunking=None) -> DataFrame:
    """Give records of feeds that only order themselves (a topic partition's
    offsets, a file's line numbers) one arrival order per device key.

    Within a key and channel, records keep their ``offset`` order; the two
    channels are interleaved by record time, using the running maximum of
    ``record_ts`` along the offsets so that a clock going backwards never
    reorders one channel; ties put desired before reported, then offset.
    ``seq`` becomes the 1-based position in that order within the key,
    which is all the twin jobs need.  Both folds are chunked running scans,
    so a hot key is spread over many tasks: ``offset_chunking`` cuts the
    offsets, ``time_chunking`` the record time in microseconds.
    """
    from twinstate.functions.instants import micros
    from twinstate.operators import scan
    from twinstate.operators.scan import SINGLE, Running

    by_offset = offset_chunking or SINGLE
    by_time = time_chunking or SINGLE
    rows = raw.withColumn("_t", micros(F.col("record_ts")))
    per_channel = scan.prepare(rows, ["channel", "device_key"], offset, by_offset)
    per_channel = scan.finish(scan.running(per_channel, [offset], [
        Running("_tmax", "max", F.col("_t"))], by_offset))
    ranked = per_channel.withColumn("_ch", F.when(F.col("channel") == DESIRED, 0).otherwise(1))
    per_key = scan.prepare(ranked, ["device_key"], "_tmax", by_time)
    numbered = scan.running(per_key, ["_tmax", "_ch", offset], [
        Running("_n", "sum", F.lit(1).cast("long"))], by_time)
    return scan.finish(numbered).withColumn("seq", F.col("_n")).drop("_t", "_tmax", "_ch", "_n")
