"""The landed tables of one folder, and the frames every job starts from."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from twinstate.functions.instants import MICROS_PER_HOUR
from twinstate.operators import routing, validate
from twinstate.operators.scan import DEFAULT_ROWS_PER_CHUNK, Chunking, plan_chunking
from twinstate.sources.feeds import distinct_records, read_feeds
from twinstate.sources.keyed_lines import read_line_table
from twinstate.sources.twin_store import read_twin_store


@dataclass
class Tables:
    """Lazily built frames over one folder of landed tables."""

    spark: SparkSession
    folder: str
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @cached_property
    def raw(self) -> DataFrame:
        """Both feeds as landed, copies included."""
        return read_feeds(self.spark, self.folder)

    @cached_property
    def records(self) -> DataFrame:
        """One row per delivered record."""
        return distinct_records(self.raw)

    @cached_property
    def checked(self) -> DataFrame:
        """Distinct records, decoded and checked.

        Copies are dropped after decoding, so only the columns that a job
        uses are shuffled; the payload text is not, unless it is returned.
        """
        return distinct_records(self.checked_copies)

    @cached_property
    def checked_copies(self) -> DataFrame:
        """Landed rows, decoded and checked, copies not yet dropped.

        Jobs that shuffle by device anyway drop copies there.
        """
        return validate.check_records(self.raw)

    @cached_property
    def valid(self) -> DataFrame:
        return distinct_records(validate.valid_records(self.checked_copies, keep_flags=True))

    @cached_property
    def rejected(self) -> DataFrame:
        """Distinct invalid records with their reason."""
        return distinct_records(validate.quarantined(self.checked_copies))

    @cached_property
    def twin_inputs(self) -> DataFrame:
        """Twin inputs with copies; the twin scans drop them in place."""
        return routing.merge_inputs(self.checked_copies)

    @cached_property
    def last_input_us(self) -> int | None:
        """Latest record time of the twin inputs, in microseconds.

        Payloads tell which records are inputs.  They are decoded from the end of the feeds
        backwards, for a longer time each step, until an input is found.
        """
        first, last = self.raw.agg(F.min(F.unix_micros("record_ts")), F.max(F.unix_micros("record_ts"))).first()
        span, found = MICROS_PER_HOUR, None
        while found is None and last is not None:
            recent = self.twin_inputs.where(F.col("record_ts") >= F.timestamp_micros(F.lit(last - span)))
            found = recent.agg(F.max(F.unix_micros("record_ts"))).first()[0]
            if last - span <= first:
                break
            span *= 24
        return found

    @cached_property
    def alerts(self) -> DataFrame:
        return distinct_records(routing.detect_high_wind(self.checked_copies))

    @cached_property
    def chunking(self) -> Chunking:
        """Chunks of the hot keys' arrival order, planned from the feeds'
        device_key and seq columns."""
        return plan_chunking(self.raw.select("device_key", "seq"), "seq", self.rows_per_chunk)

    @cached_property
    def time_chunking(self) -> Chunking:
        """Chunks of record time (microseconds), for folds in time order."""
        return plan_chunking(
            self.raw.select("device_key", F.unix_micros("record_ts").alias("t")), "t",
            self.rows_per_chunk)

    @cached_property
    def feed_lines(self) -> DataFrame:
        return read_line_table(self.spark, self.path("feed_lines"))

    @cached_property
    def twin_store(self) -> DataFrame:
        return read_twin_store(self.spark, self.path("twin_store_dump"))
