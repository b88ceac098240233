"""The twin dataflow as a stream whose outputs and state are committed together.

A run keeps a folder of steps.  A step writes its outputs and the twins after it into a
folder of its own; a small file in ``commits``, put in place by one rename, then makes all
of them visible at once.  Readers take only what commits name, so whatever a stopped run
left half-written is never seen, and nothing is ever overwritten or deleted.

Two kinds of steps alternate:

``take``     stores what a micro-batch landed, decoded and routed once.  Copies of records that
             landed before are dropped; those within a batch are when the records are used.
``release``  lets stored records take effect on the twins, in the order of ``seq``.

Records wait until both feeds have landed up to their ``seq``.  The updates are therefore the
same however the feeds are split into files and batches, as long as each feed by itself lands
in order; a record that comes later than that is applied when it lands.  Sweeps follow the
record time that has been reached, so silent turbines expire too.  Twins change in the same
running scans as in batch jobs: a busy turbine is spread over tasks.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from twinstate.functions.instants import SWEEP_PERIOD_MINUTES, TTL_DAYS, utc_day
from twinstate.functions.json_codec import encode_twin
from twinstate.operators import routing, twins, validate
from twinstate.operators.scan import DEFAULT_ROWS_PER_CHUNK, SINGLE, Chunking, apart, plan_chunking, released
from twinstate.plans.dataflow import alert_rows
from twinstate.schemas import DESIRED, EVENT_COLUMNS, OUTPUT_COLUMNS, REPORTED
from twinstate.session import write_split
from twinstate.sources.feeds import distinct_records

_STATE = "struct<timestamp:string,wind_speed_mph:double,power:string,type:string>"
_RECORDS = ("channel string, seq bigint, device_key string, record_ts timestamp, timestamp string, wind_speed_mph double, "
            "power string, type string, payload string, reason string, route string")
_CHANGES = ("device_key string, seq bigint, channel string, record_ts timestamp, clock_ts timestamp, swept_at timestamp, "
            f"written_at timestamp, value string, desired {_STATE}, reported {_STATE}, kind string")


@dataclass
class Stored:
    """Landed records of one step: their range of ``seq``, and up to where they took effect."""

    path: str
    low: int
    high: int
    done: int | None = None


@dataclass
class Commit:
    """What a step wrote, and the state of the run after it."""

    step: int = 0
    batch: int = -1
    landed: dict[str, int] = field(default_factory=dict)
    clock: int | None = None
    twins: str | None = None
    waiting: list[Stored] = field(default_factory=list)
    records: Stored | None = None
    alerts: str | None = None
    changes: str | None = None


class TwinLog:
    """One deployment of the dataflow, in ``folder``.

    ``by_day`` makes whole UTC days of record time take effect at a time, alerts included;
    otherwise alerts are published as soon as they land.  With the ``wall`` clock, expiry
    follows the time at which records take effect instead of their record time.
    With ``encode``, updates also carry the twin as JSON text.
    ``on_write`` is called with the name of each output that a release has written and the
    record time reached, in microseconds, before the step is committed.
    """

    def __init__(self, spark: SparkSession, folder: str, *, ttl_days: float | None = TTL_DAYS,
                 sweep_minutes: float = SWEEP_PERIOD_MINUTES, clock: str = "record", by_day: bool = False, encode: bool = False,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, on_write: Callable[[str, int], None] | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.ttl_days, self.sweep_minutes, self.wall, self.by_day = ttl_days, sweep_minutes, clock == "wall", by_day
        self.encode, self.rows_per_chunk = encode, rows_per_chunk
        self.on_write = on_write or (lambda output, until: None)
        self.commits = self._read_commits()

    # Commits ---------------------------------------------------------------

    def _file(self, path: str):
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def _read_commits(self) -> list[Commit]:
        files, place = self._file(f"{self.folder}/commits")
        if not files.exists(place):
            return []
        texts = self.spark.read.text(f"{self.folder}/commits/*.json", wholetext=True).collect()
        commits = []
        for values in sorted((json.loads(text.value) for text in texts), key=lambda values: values["step"]):
            values["waiting"] = [Stored(**stored) for stored in values["waiting"]]
            values["records"] = values["records"] and Stored(**values["records"])
            commits.append(Commit(**values))
        return commits

    @property
    def last(self) -> Commit:
        return self.commits[-1] if self.commits else Commit()

    def _commit(self, **changed) -> None:
        state = {k: getattr(self.last, k) for k in ("batch", "landed", "clock", "twins", "waiting")}
        commit = Commit(**{**state, "step": self.last.step + 1, **changed})
        path = f"{self.folder}/commits/{commit.step:012d}"
        files, draft = self._file(f"{path}.{uuid.uuid4().hex}.draft")
        out = files.create(draft, False)
        out.write(json.dumps(asdict(commit)).encode())
        out.close()
        if not files.rename(draft, self._file(f"{path}.json")[1]):
            raise RuntimeError(f"step {commit.step} was committed by another run of {self.folder}")
        self.commits.append(commit)

    def _new_folder(self, name: str) -> str:
        return f"{self.folder}/{name}/step={self.last.step + 1:012d}-{uuid.uuid4().hex[:8]}"

    def _read(self, name: str, schema: str | StructType, *paths: str) -> DataFrame:
        columns = self.spark.createDataFrame([], schema)
        if not paths:
            return columns
        return (self.spark.read.schema(schema).option("basePath", f"{self.folder}/{name}")
                .parquet(*paths).select(*columns.columns))

    # Running ---------------------------------------------------------------

    def restore(self, stored: DataFrame) -> None:
        """Start from twins of another run or an exported store (``device_key, desired,
        reported, restored_at`` and, if known, ``last_seq, last_record_ts``)."""
        known = {c: F.col(c) if c in stored.columns else F.lit(None) for c in ("last_seq", "last_record_ts")}
        path = self._new_folder("changes")
        stored.select(
            "device_key", known["last_seq"].cast("long").alias("seq"), F.lit(None).cast("string").alias("channel"),
            known["last_record_ts"].cast("timestamp").alias("record_ts"), F.col("restored_at").alias("clock_ts"),
            F.lit(None).cast("timestamp").alias("swept_at"), F.lit(None).cast("timestamp").alias("written_at"),
            F.lit(None).cast("string").alias("value"), "desired", "reported", F.lit("twin").alias("kind")).write.partitionBy("kind").parquet(path)
        self._commit(twins=path)

    def start(self, raw: DataFrame, **trigger) -> StreamingQuery:
        """Stream raw records into the log; by default all that are available."""
        return (raw.writeStream.foreachBatch(self.take).option("checkpointLocation", f"{self.folder}/stream")
                .trigger(**(trigger or {"availableNow": True})).start())

    def run(self, raw: DataFrame, *, finish: bool = True, timeout_s: float | None = None) -> TwinLog:
        """Process all that is available.  ``finish`` then releases records that still wait
        for the other feed; leave it out if that feed has more to come."""
        query = self.start(raw)
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            query.stop()
            raise TimeoutError(f"the stream into {self.folder} took more than {timeout_s} s")
        if finish:
            self.release(finish=True)
        return self

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and release what no longer has to wait.  A batch that is
        replayed after a stop is not stored again."""
        if batch_id > self.last.batch:
            self._store(batch, batch_id)
        self.release()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        rejected = F.when(F.col("route") == "reject", F.col("payload"))
        rows = validate.check_records(batch).select(*EVENT_COLUMNS, rejected.alias("payload"), "reason", "route")
        path = self._write_records(rows)
        ranges = self._ranges(path)
        low, high = min((r[1] for r in ranges), default=0), max((r[2] for r in ranges), default=0)
        seen = [c.records.path for c in self.commits if c.records and c.records.low <= high and c.records.high >= low]
        if seen and any(lowest <= self.last.landed.get(channel, lowest - 1) for channel, lowest, _ in ranges):
            path = self._write_records(self._records(path).join(self._records(*seen).select("seq"), "seq", "left_anti"))
            ranges = self._ranges(path)
        if not ranges:
            return self._commit(batch=batch_id)
        landed = {**self.last.landed}
        for channel, _, highest in ranges:
            landed[channel] = max(highest, landed.get(channel, highest))
        stored = Stored(path, min(r[1] for r in ranges), max(r[2] for r in ranges))
        alerts = None if self.by_day else self._write_alerts(self._records(path))
        self._commit(batch=batch_id, landed=landed, records=stored, waiting=[*self.last.waiting, stored], alerts=alerts)

    def _write_records(self, rows: DataFrame) -> str:
        path = self._new_folder("records")
        # In order of seq, so that a step that takes a range of it can skip the rest.
        write_split(rows.sortWithinPartitions("seq"), "route", path)
        return path

    def _records(self, *paths: str) -> DataFrame:
        return self._read("records", _RECORDS, *paths)

    def _ranges(self, path: str) -> list[tuple[str, int, int]]:
        """Lowest and highest ``seq`` of each channel."""
        return [tuple(r) for r in self._records(path).groupBy("channel").agg(F.min("seq"), F.max("seq")).collect()]

    def _write_alerts(self, rows: DataFrame) -> str:
        path = self._new_folder("alerts")
        alert_rows(routing.shutdown_commands(distinct_records(routing.detect_high_wind(rows)))).write.parquet(path)
        return path

    def release(self, *, finish: bool = False) -> None:
        """Let waiting records take effect: those that both feeds have reached, or all."""
        rows = self._waiting(None)
        if finish:
            bound = max((stored.high for stored in self.last.waiting), default=None)
        else:
            bound = min(self.last.landed.values()) if len(self.last.landed) == len((REPORTED, DESIRED)) else None
        if bound is None:
            return
        if not self.by_day:
            return self._apply(bound)
        days = (rows.groupBy(utc_day(F.col("record_ts")).alias("day")).agg(F.max("seq").alias("last"))
                .orderBy("day").collect())
        # The last day that is reached may still get records.
        for day in days if finish else [day for day in days if day["last"] < bound][:-1]:
            self._apply(day["last"])

    def _waiting(self, bound: int | None) -> DataFrame:
        """Records up to ``bound`` that have not taken effect."""
        rows = self._records()
        for done in {stored.done for stored in self.last.waiting}:
            part = self._records(*[stored.path for stored in self.last.waiting if stored.done == done])
            rows = rows.unionByName(part if done is None else part.where(F.col("seq") > done))
        return rows if bound is None else rows.where(F.col("seq") <= bound)

    def _apply(self, bound: int) -> None:
        rows = self._waiting(bound)
        inputs = routing.merge_inputs(rows)
        count, latest = inputs.agg(F.count("*"), F.max(F.unix_micros("record_ts"))).first()
        clock = time.time_ns() // 1000 if self.wall else max(filter(None, (latest, self.last.clock)), default=None)
        alerts = changes = None
        with released():
            if self.by_day:
                alerts = self._write_alerts(rows)
                self.on_write("alerts", clock or 0)
            if count or self.wall:
                if self.wall:
                    inputs = inputs.withColumn("clock_ts", F.timestamp_micros(F.lit(clock)))
                chunking = SINGLE if count <= self.rows_per_chunk else plan_chunking(
                    inputs.select("device_key", "seq"), "seq", self.rows_per_chunk)

                def changed(rows: DataFrame, stored: DataFrame | None, chunks: Chunking) -> DataFrame:
                    options = {"ttl_days": self.ttl_days, "sweep_minutes": self.sweep_minutes}
                    return twins.twin_changes(twins.twin_states(rows, initial=stored, chunking=chunks, **options), clock, **options)

                changes = self._new_folder("changes")
                text = F.when(F.col("kind") == "update", encode_twin(F.col("desired"), F.col("reported"))) if self.encode else F.lit(None)
                write_split(apart(changed, inputs, chunking, self.twins() if self.last.twins else None)
                            .withColumns({"written_at": F.current_timestamp(), "value": text.cast("string")}), "kind", changes)
                self.on_write("twins", clock)
        waiting = [Stored(s.path, s.low, s.high, bound) for s in self.last.waiting if s.high > bound]
        self._commit(clock=clock, twins=changes or self.last.twins, waiting=waiting, alerts=alerts, changes=changes)

    # Results ---------------------------------------------------------------

    def _changes(self, kind: str) -> DataFrame:
        return self._read("changes", _CHANGES, *[c.changes for c in self.commits if c.changes]).where(F.col("kind") == kind)

    def twins(self) -> DataFrame:
        """The twins after the last step, in the form that :meth:`restore` takes."""
        rows = self._read("changes", _CHANGES, *filter(None, [self.last.twins])).where(F.col("kind") == "twin")
        return rows.select("device_key", "desired", "reported", F.col("clock_ts").alias("restored_at"),
                           F.col("seq").alias("last_seq"), F.col("record_ts").alias("last_record_ts"))

    def commands(self) -> DataFrame:
        """Shutdown commands, as rows of the combined output."""
        return self._read("alerts", self.updates().schema, *[c.alerts for c in self.commits if c.alerts])

    def updates(self, *more: str) -> DataFrame:
        """Twin updates, as rows of the combined output."""
        slots = twins.flat_slots(F.col("desired"), F.col("reported"))
        return self._changes("update").select(F.lit("twin").alias("output"), *OUTPUT_COLUMNS[1:5], *slots, *more)

    def expired(self) -> DataFrame:
        """Every twin that a sweep deleted, with its last input and the sweep's time."""
        return self._changes("expired").select(
            "device_key", F.col("seq").alias("last_seq"), F.col("record_ts").alias("last_record_ts"), "swept_at",
            *twins.flat_slots(F.col("desired"), F.col("reported")))

    def quarantine(self) -> DataFrame:
        """Invalid records with their reason."""
        paths = [c.records.path for c in self.commits if c.records]
        return distinct_records(validate.quarantined(self._records(*paths)))

    def outputs(self) -> DataFrame:
        """Shutdown commands and twin updates together."""
        return self.commands().unionByName(self.updates())
