"""Hand-fed ``key|json`` text files, one record per line.

Files live under ``.../<channel>-state-events/...``; the folder names the
channel.  Line rules: one leading byte-order mark (U+FEFF) is dropped from
the first line of a file and one trailing carriage return from every line;
empty lines are skipped; a line without ``|`` is rejected
(``no_separator``); otherwise the key is the text before the first ``|``
(verbatim, possibly empty) and the payload everything after it (verbatim,
it may contain further ``|``).  The record time is the file's modification
time.  Records are numbered 1, 2, 3... in order of file time, file path and
line number, which gives hand-fed files an arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from twinstate.schemas import FEED_LINES

CHANNEL_PATTERN = r"(^|/)(reported|desired)-state-events/"
BOM = "﻿"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Apply the line rules to ``file_path, line_no, line, file_mtime`` rows.

    Returns every non-empty line with ``channel``, ``device_key``,
    ``payload`` and ``reject`` (``no_separator`` or null).
    """
    out = (lines.withColumn("_t", F.when((F.col("line_no") == 1) & F.col("line").startswith(BOM),
                                         F.expr("substring(line, 2)"))
                            .otherwise(F.col("line")))
           .withColumn("_t", F.when(F.col("_t").endswith("\r"),
                                    F.expr("substring(_t, 1, length(_t) - 1)"))
                       .otherwise(F.col("_t")))
           .filter(F.col("_t") != ""))
    sep = F.instr(F.col("_t"), "|")
    return (out
            .withColumn("channel", F.regexp_extract("file_path", CHANNEL_PATTERN, 2))
            .withColumn("reject", F.when(sep == 0, F.lit("no_separator")))
            .withColumn("device_key", F.when(sep > 0, F.expr("substring(_t, 1, instr(_t, '|') - 1)")))
            .withColumn("payload", F.when(sep > 0, F.expr("substring(_t, instr(_t, '|') + 1)")))
            .withColumn("record_ts", F.col("file_mtime"))
            .drop("_t"))


def number_records(kept: DataFrame) -> DataFrame:
    """``seq`` = 1, 2, 3... in order of (file_mtime, file_path, line_no).

    Lines are ranked inside their file, and each file is offset by the
    kept lines of all files before it; only the per-file counts (one row
    per file) go through a global ordering.
    """
    files = kept.groupBy("file_mtime", "file_path").agg(F.count(F.lit(1)).alias("_lines"))
    order = Window.orderBy("file_mtime", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file_path", F.coalesce(F.sum("_lines").over(order), F.lit(0))
                           .alias("_offset"))
    in_file = F.row_number().over(Window.partitionBy("file_path").orderBy("line_no"))
    return (kept.withColumn("_rank", in_file).join(offsets, "file_path")
            .withColumn("seq", (F.col("_offset") + F.col("_rank")).cast("long"))
            .drop("_rank", "_offset"))


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyed raw records and rejected lines from a frame of physical lines.

    Records: ``channel, seq, device_key, record_ts, payload, file_path,
    line_no``.  Rejects: ``file_path, line_no, line, reason``.
    """
    cleaned = clean_lines(lines)
    kept = cleaned.filter(F.col("reject").isNull())
    records = number_records(kept).select(
        "channel", "seq", "device_key", "record_ts", "payload", "file_path",
        F.col("line_no").cast("int"))
    rejects = cleaned.filter(F.col("reject").isNotNull()).select(
        "file_path", F.col("line_no").cast("int"), "line", F.col("reject").alias("reason"))
    return records, rejects


def read_line_table(spark: SparkSession, path: str, *, stream: bool = False) -> DataFrame:
    """A landed table of lines (``line_id, file_path, line_no, line, file_mtime``)."""
    return (spark.readStream if stream else spark.read).schema(FEED_LINES).parquet(path)


def split_files(files: DataFrame, root: str | None = None) -> DataFrame:
    """Physical lines of whole text files read with ``wholetext``.

    ``files`` has ``value`` (file content) and the file source's
    ``_metadata``; ``root`` is stripped from the file path.
    """
    path = F.col("_metadata.file_path")
    if root:
        path = F.regexp_replace(path, "^.*?" + _escape(root.rstrip("/")) + "/", "")
    exploded = files.select(path.alias("file_path"),
                            F.col("_metadata.file_modification_time").alias("file_mtime"),
                            F.posexplode(F.split(F.col("value"), "\n", -1)).alias("_pos", "line"))
    return exploded.select("file_path", (F.col("_pos") + 1).cast("int").alias("line_no"),
                           "line", "file_mtime")


def _escape(text: str) -> str:
    import re
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


def read_line_files(spark: SparkSession, root: str, *, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole hand-fed files under ``root`` (recursively), as physical lines."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if stream:
        # Hand-fed files may be landed long after they were written.
        reader = reader.option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(root).select("value", "_metadata")
    return split_files(files, root)
