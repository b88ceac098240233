"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstate.functions.shipping import ship_by_value
from twinstate.session import run_dir

#: Bytes of one Arrow batch handed to a Python task, so that a batch of very
#: long texts needs no more memory than one of short texts.
BATCH_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str, bucket_by: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: later steps reread the files, also after an executor was
    lost, and values such as generated row numbers stay as written.  Shuffle files
    of the write are removed with it.  With ``bucket_by`` a later join or grouping
    by that column needs no shuffle of this table.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        if bucket_by is None:
            df.write.option("compression", "zstd").parquet(path)
            return spark.read.schema(df.schema).parquet(path)
        # Only the catalog knows of buckets; the files stay when the table is dropped.
        table = "bucketed_" + uuid.uuid4().hex
        (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), bucket_by)
         .option("compression", "zstd").option("path", path).format("parquet").saveAsTable(table))
        written = spark.table(table)
        spark.sql(f"DROP TABLE {table}")
        return written
    finally:
        spark.conf.set(cleanup, before)


def python_tasks(spark: SparkSession) -> None:
    """Prepare the session for operators that run Python on Arrow batches."""
    ship_by_value()
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))
