"""The twin of every turbine: last desired and last reported state.

Per device key, in ``seq`` order, a twin input of type DESIRED replaces the
desired slot whole (null fields included), one of type REPORTED the
reported slot, whatever channel it came on; an input with a null type
changes no slot.  The last arrival wins: payload timestamps are never
compared.  After each input, once both slots are filled, the whole twin is
published with the input's key, seq, channel and record time.

Expiry sweeps run at every multiple of the sweep period since the epoch,
on the record-time clock, before the records of that instant.  A sweep
deletes a twin (both slots, nothing published) when its reported slot's
payload instant is ``ttl`` or more before the sweep.  An unparseable
reported timestamp never expires; twins without a report never expire.

The batch form has no loop.  A row of a key *clears* if its twin is deleted
just before it, and a slot holds if it was filled at or after the last such
row.  Whether a sweep deletes before row ``j`` only depends on the last report before ``j``: with ``s_j`` the latest
sweep at or before ``j``'s record time, and ``j`` following the previous
input's time ``t0 < s_j``, the report ``r`` is deleted at ``j`` when
``s_j`` is at or past its deadline ``c_r`` (the first grid instant at
least ``ttl`` after its payload time) and no earlier input since ``r`` had
already seen such a sweep.  All of that is running last / sum / max over
the key's rows (see :mod:`twinstate.operators.scan`), so hot keys are
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from twinstate.functions.instants import (MICROS_PER_DAY, MICROS_PER_MINUTE,
                                          SWEEP_PERIOD_MINUTES, TTL_DAYS, ceil_to,
                                          floor_to, instant_micros, micros, whole_days)
from twinstate.operators import scan
from twinstate.operators.scan import SINGLE, Chunking, Running
from twinstate.schemas import STATE_FIELDS, TWIN_COLUMNS

_MIN_LONG = -(2 ** 63)


def state_of(prefix: str = "") -> Column:
    """STATE struct from the four state columns (optionally prefixed)."""
    return F.struct(*[F.col(prefix + f).alias(f) for f in STATE_FIELDS])


def flat_slots(desired: Column, reported: Column) -> list[Column]:
    """The eight slot columns of a twin from its two STATE structs."""
    return ([desired[f].alias(f"desired_{f}") for f in STATE_FIELDS]
            + [reported[f].alias(f"reported_{f}") for f in STATE_FIELDS])


def _slot(type_col: Column) -> Column:
    return F.when(type_col == "DESIRED", "D").when(type_col == "REPORTED", "R")


def current_twins(inputs: DataFrame) -> DataFrame:
    """Current twin per key, incomplete twins included (no expiry).

    One aggregation with partial (map-side) combine: each slot is the state
    of the key's highest-seq input of that type.
    """
    state = state_of()
    d = F.col("type") == "DESIRED"
    r = F.col("type") == "REPORTED"
    twins = inputs.groupBy("device_key").agg(
        F.max_by(F.when(d, state), F.when(d, F.col("seq"))).alias("_d"),
        F.max_by(F.when(r, state), F.when(r, F.col("seq"))).alias("_r"))
    return twins.select("device_key", *flat_slots(F.col("_d"), F.col("_r")))


def twin_slots(inputs: DataFrame) -> DataFrame:
    """``device_key, desired, reported`` (STATE structs) of the current twins."""
    state = state_of()
    d = F.col("type") == "DESIRED"
    r = F.col("type") == "REPORTED"
    return inputs.groupBy("device_key").agg(
        F.max_by(F.when(d, state), F.when(d, F.col("seq"))).alias("desired"),
        F.max_by(F.when(r, state), F.when(r, F.col("seq"))).alias("reported"),
        F.count(F.lit(1)).alias("_rows"))


def _tagged(inputs: DataFrame) -> DataFrame:
    return (inputs
            .withColumn("_phase", F.lit(1))
            .withColumn("_ord", F.col("seq"))
            .withColumn("_slot", _slot(F.col("type")))
            .withColumn("_state", state_of())
            # Read before the shuffle, so that later steps that use it twice do not parse it twice.
            .withColumn("_reported_us", F.when(F.col("type") == "REPORTED", instant_micros(F.col("timestamp"))))
            .withColumn("_t", micros(F.col("clock_ts" if "clock_ts" in inputs.columns else "record_ts")))
            .drop(*STATE_FIELDS))


def _seeded(inputs: DataFrame, initial: DataFrame | None) -> DataFrame:
    """Twin inputs, preceded per key by pseudo-inputs that restore a stored
    twin (``device_key, desired, reported, restored_at`` and, if the twin's last
    input is known, ``last_seq, last_record_ts``)."""
    rows = _tagged(inputs).withColumn("_real", F.lit(True))
    if initial is None:
        return rows.withColumn("_chunk_hint", F.lit(None).cast("int"))
    rows = rows.withColumn("_chunk_hint", F.lit(None).cast("int"))
    cols = [c for c in rows.columns if c != "clock_ts"]
    rows = rows.select(*cols)
    known = "last_seq" in initial.columns

    def pseudo(slot: str, state_col: str, sub: int) -> DataFrame:
        seeded = initial.filter(F.col(state_col).isNotNull())
        out = seeded.select(
            "device_key",
            (F.col("last_seq") if known else F.lit(None)).cast("long").alias("seq"),
            F.lit(None).cast("string").alias("channel"),
            F.col("last_record_ts" if known else "restored_at").alias("record_ts"),
            F.lit(0).alias("_phase"), F.lit(sub).cast("long").alias("_ord"),
            F.lit(slot).alias("_slot"), F.col(state_col).alias("_state"),
            (instant_micros(F.col(state_col)["timestamp"]) if slot == "R" else F.lit(None).cast("long")).alias("_reported_us"),
            micros(F.col("restored_at")).alias("_t"),
            F.lit(False).alias("_real"), F.lit(-1).alias("_chunk_hint"))
        return out.select(*cols)

    return rows.unionByName(pseudo("D", "desired", 0)).unionByName(pseudo("R", "reported", 1))


ORDER = ["_phase", "_ord"]


def _with_stale(prepared: DataFrame, chunking: Chunking, ttl_us: int, period_us: int) -> DataFrame:
    """Add ``_stale``: whether a sweep since the key's previous input finds its last report too
    old, and ``_rseg``, the number of reports before the row."""
    rep = F.col("_slot") == "R"
    deadline = ceil_to(F.col("_reported_us") + F.lit(ttl_us), period_us)
    rows = scan.running(prepared, ORDER, [
        Running("_tprev", "last", F.col("_t"), inclusive=False),
        Running("_rseg", "sum", F.when(rep, 1).otherwise(0).cast("long"), inclusive=False),
        Running("_rlast", "last", F.when(rep, F.struct(deadline.alias("c"))), inclusive=False),
    ], chunking)
    sweep = floor_to(F.col("_t"), period_us)
    stale = F.coalesce((sweep > F.col("_tprev")) & (sweep >= F.col("_rlast")["c"]), F.lit(False))
    return rows.withColumn("_stale", stale).drop("_tprev", "_rlast")


def _with_slots(rows: DataFrame, chunking: Chunking, expiring: bool) -> DataFrame:
    """Add the twin after each row and the key's next row, and drop repeated rows of a record.

    The first stale row after a report is the one before which the twin is deleted.  The latest
    such row is thus the lowest one of the highest ``_rseg``: a maximum with the order negated.
    """
    packed = F.struct(*ORDER, F.col("_state").alias("s"), F.col("_reported_us").alias("us"))
    cleared = [Running("_cleared", "max", F.when(F.col("_stale"), F.struct(
        "_rseg", *[(-F.col(c)).alias(c) for c in ORDER])))] if expiring else []
    rows = scan.running(rows, ORDER, [
        Running("_dl", "last", F.when(F.col("_slot") == "D", packed)),
        Running("_rl", "last", F.when(F.col("_slot") == "R", packed)),
        Running("_next", "next", F.struct(*ORDER, "_t", "record_ts")), *cleared], chunking)
    # Copies change nothing about the twin; the last one knows the next record.
    last_copy = F.coalesce(F.struct(*[F.col("_next")[c] for c in ORDER]) != F.struct(*ORDER), F.lit(True))

    def held(slot: str, part: str = "s") -> Column:
        if not expiring:
            return F.col(slot)[part]
        at, since = (F.struct(*[sign * F.col(c)[o] for o in ORDER]) for c, sign in ((slot, 1), ("_cleared", -1)))
        return F.when(F.col("_cleared").isNull() | (at >= since), F.col(slot)[part])

    return rows.where(last_copy).withColumns(
        {"_desired": held("_dl"), "_reported": held("_rl"), "_held_us": held("_rl", "us")})


def twin_states(inputs: DataFrame, *, ttl_days: float | None = None,
                sweep_minutes: float = SWEEP_PERIOD_MINUTES,
                chunking: Chunking = SINGLE, initial: DataFrame | None = None) -> DataFrame:
    """Every twin input with the twin right after it (``_desired``, ``_reported``,
    and the latter's payload time ``_held_us``) and the times of the key's ``_next`` input,
    still partitioned for further scans by key.

    ``ttl_days=None`` disables expiry.  ``initial`` restores stored twins
    (``device_key, desired, reported, restored_at``) before the inputs; its
    ``restored_at`` is the previous record time of the key's first input.
    Repeated rows of one record (same ``seq``) are applied once.
    """
    rows = scan.prepare(_seeded(inputs, initial), ["device_key"], "seq", chunking, chunk_override=F.col("_chunk_hint"))
    expiring = ttl_days is not None
    if expiring:
        rows = _with_stale(rows, chunking, int(round(ttl_days * MICROS_PER_DAY)),
                           int(round(sweep_minutes * MICROS_PER_MINUTE)))
    return _with_slots(rows, chunking, expiring)


def _updates(states: DataFrame) -> DataFrame:
    emitted = states.filter(F.col("_real") & F.col("_desired").isNotNull()
                            & F.col("_reported").isNotNull())
    return emitted


def select_updates(states: DataFrame) -> DataFrame:
    return states.select("device_key", "seq", "channel", "record_ts",
                         *flat_slots(F.col("_desired"), F.col("_reported")))


def twin_updates(inputs: DataFrame, *, chunking: Chunking = SINGLE) -> DataFrame:
    """The whole twin after every input once both slots exist (no expiry)."""
    return scan.apart(lambda rows, _, chunks: select_updates(_updates(twin_states(rows, chunking=chunks))),
                      inputs, chunking)


def twin_updates_with_ttl(inputs: DataFrame, *, ttl_days: float = TTL_DAYS,
                          sweep_minutes: float = SWEEP_PERIOD_MINUTES,
                          chunking: Chunking = SINGLE,
                          initial: DataFrame | None = None) -> DataFrame:
    """Twin updates with expiry sweeps on the record-time clock."""
    def job(rows: DataFrame, stored: DataFrame | None, chunks: Chunking) -> DataFrame:
        return select_updates(_updates(twin_states(rows, ttl_days=ttl_days, sweep_minutes=sweep_minutes,
                                                   chunking=chunks, initial=stored)))

    return scan.apart(job, inputs, chunking, initial)


def twin_changes(states: DataFrame, until_us: int, *, ttl_days: float | None = TTL_DAYS,
                 sweep_minutes: float = SWEEP_PERIOD_MINUTES) -> DataFrame:
    """All that twin inputs (:func:`twin_states`) lead to, told apart by ``kind``.

    ``update``   a twin that is published after an input
    ``expired``  a twin that a sweep deletes before the key's next input or, without one,
                 up to ``until_us``; ``seq`` and ``record_ts`` are those of its last input
    ``twin``     a key's twin at ``until_us``, untouched ones included

    A twin is deleted by the first sweep after its last input at which its report is
    ``ttl_days`` old; ``swept_at`` is that sweep's time.
    """
    period_us = int(round(sweep_minutes * MICROS_PER_MINUTE))
    next_t = F.col("_next")["_t"]
    swept = F.lit(None).cast("long")
    if ttl_days is not None:
        due = ceil_to(F.col("_held_us") + F.lit(int(round(ttl_days * MICROS_PER_DAY))), period_us)
        swept = F.when(due.isNotNull(), F.greatest(due, floor_to(F.col("_t"), period_us) + F.lit(period_us)))
    expired = F.coalesce(swept <= F.coalesce(next_t, F.lit(until_us)), F.lit(False))
    desired, reported = F.col("_desired").isNotNull(), F.col("_reported").isNotNull()
    kinds = F.array_compact(F.array(
        F.when(F.col("_real") & desired & reported, "update"), F.when(expired, "expired"),
        F.when(next_t.isNull() & ~expired & (desired | reported), "twin")))
    return states.select(
        "device_key", "seq", "channel", "record_ts", F.timestamp_micros("_t").alias("clock_ts"),
        F.when(expired, F.timestamp_micros(swept)).alias("swept_at"), F.col("_desired").alias("desired"),
        F.col("_reported").alias("reported"), F.explode(kinds).alias("kind"))


def last_input(inputs: DataFrame, known_us: int | None = None) -> DataFrame:
    """One row with ``last_us``, the largest record time of the inputs, which are not read if it is known."""
    if known_us is None:
        return inputs.agg(F.max(micros(F.col("record_ts"))).alias("last_us"))
    return inputs.sparkSession.range(1).select(F.lit(known_us).cast("long").alias("last_us"))


def twin_table(inputs: DataFrame, *, ttl_days: float = TTL_DAYS,
               sweep_minutes: float = SWEEP_PERIOD_MINUTES, chunking: Chunking = SINGLE,
               initial: DataFrame | None = None, last_input_us: int | None = None) -> DataFrame:
    """The keyed current-twin table after all input, with expiry.

    State per key follows :func:`twin_updates_with_ttl`, plus one more sweep
    at the grid instant at or before the largest record time of all inputs.
    Keys deleted by it and never touched again have no row; a key whose
    twin exists has a row even if both slots are empty.

    ``last_input_us`` is that largest record time in microseconds; if it is not
    given, the inputs are read once more to find it.
    """
    period_us = int(round(sweep_minutes * MICROS_PER_MINUTE))
    ttl_us = int(round(ttl_days * MICROS_PER_DAY))

    def latest(rows: DataFrame, stored: DataFrame | None, chunks: Chunking) -> DataFrame:
        states = twin_states(rows, ttl_days=ttl_days, sweep_minutes=sweep_minutes,
                             chunking=chunks, initial=stored)
        return states.filter("_real").groupBy("device_key").agg(F.max_by(
            F.struct("seq", "record_ts", "_t", "_desired", "_reported"),
            F.struct(*ORDER)).alias("_last"))

    last = scan.apart(latest, inputs, chunking, initial)
    end = last_input(inputs, last_input_us).select(F.col("last_us").alias("_t_end"))
    final_sweep = floor_to(F.col("_t_end"), period_us)
    p_us = instant_micros(F.col("_last._reported.timestamp"))
    expired = F.coalesce(F.col("_last._reported").isNotNull() & (final_sweep > F.col("_last._t"))
                         & (final_sweep - p_us >= F.lit(ttl_us)), F.lit(False))
    return (last.crossJoin(F.broadcast(end))
            .filter(~expired)
            .select("device_key",
                    *flat_slots(F.col("_last._desired"), F.col("_last._reported")),
                    F.col("_last.seq").alias("last_seq"),
                    F.col("_last.record_ts").alias("last_record_ts")))


def expire_twins(twins: DataFrame, as_of: str, *, ttl_days: float = TTL_DAYS) -> DataFrame:
    """One expiry sweep at ``as_of`` over a table of flat twins.

    ``age_days``: whole days from the reported payload instant to ``as_of``,
    truncated toward zero.  Kept: twins without a report (age null), with
    an unparseable reported timestamp (``bad_time``), or younger than the
    lifetime.
    """
    as_of_us = micros(F.lit(as_of).cast("timestamp"))
    has_report = _slot_present(twins, "reported")
    p_us = instant_micros(F.col("reported_timestamp"))
    age = whole_days(as_of_us - p_us)
    ttl = F.lit(int(ttl_days)) if float(ttl_days).is_integer() else F.lit(ttl_days)
    out = (twins
           .withColumn("age_days", F.when(has_report, age).cast("long"))
           .withColumn("bad_time", has_report & p_us.isNull()))
    keep = ~has_report | F.col("bad_time") | (F.col("age_days") < ttl)
    return out.filter(keep).select(*TWIN_COLUMNS, "age_days", "bad_time")


def _slot_present(twins: DataFrame, slot: str) -> Column:
    if f"{slot}_present" in twins.columns:
        return F.col(f"{slot}_present")
    present = F.lit(False)
    for f in STATE_FIELDS:
        present = present | F.col(f"{slot}_{f}").isNotNull()
    return present


def assert_times_parse(swept: DataFrame) -> DataFrame:
    """Fail on the first kept twin with an unparseable reported timestamp,
    as a sweep that parses it strictly would stop."""
    return swept.withColumn(
        "bad_time", F.when(F.col("bad_time"), F.raise_error(F.concat(
            F.lit("unparseable reported timestamp for device "),
            F.coalesce(F.col("device_key"), F.lit("<null>")), F.lit(": "),
            F.coalesce(F.col("reported_timestamp"), F.lit("<null>"))))).otherwise(F.lit(False)))


def twin_snapshot_as_of(inputs: DataFrame, as_of: str) -> DataFrame:
    """Current twins computed only from inputs recorded at or before ``as_of``."""
    return current_twins(inputs.filter(F.col("record_ts") <= F.lit(as_of).cast("timestamp")))


def twin_drift(twins: DataFrame) -> DataFrame:
    """Complete twins whose reported power differs (null-safe) from the
    power last asked for."""
    both = _slot_present(twins, "desired") & _slot_present(twins, "reported")
    return (twins.filter(both & ~F.col("desired_power").eqNullSafe(F.col("reported_power")))
            .select("device_key", "desired_power", "reported_power",
                    "desired_timestamp", "reported_timestamp"))


def incomplete_twins(distinct_inputs: DataFrame) -> DataFrame:
    """Keys whose twin lacks a slot, with which slots exist and the number
    of inputs (one per distinct record)."""
    agg = distinct_inputs.groupBy("device_key").agg(
        F.max(F.col("type") == "DESIRED").alias("has_desired"),
        F.max(F.col("type") == "REPORTED").alias("has_reported"),
        F.count(F.lit(1)).alias("inputs"))
    agg = (agg.withColumn("has_desired", F.coalesce("has_desired", F.lit(False)))
           .withColumn("has_reported", F.coalesce("has_reported", F.lit(False))))
    return agg.filter(~F.col("has_desired") | ~F.col("has_reported")) \
        .select("device_key", "has_desired", "has_reported", "inputs")


def twin_change_log(inputs: DataFrame, *, chunking: Chunking = SINGLE) -> DataFrame:
    """Twin updates that change the twin; a key's first update is kept.

    Comparison of the eight slot fields is null-safe and exact (NaN equals
    NaN, text byte for byte).
    """
    twin = F.struct(F.col("_desired").alias("d"), F.col("_reported").alias("r"))

    def job(rows: DataFrame, _, chunks: Chunking) -> DataFrame:
        updates = _updates(twin_states(rows, chunking=chunks))
        with_prev = scan.previous(updates.withColumn("_twin", twin), ORDER, ["_twin"], chunks)
        changed = F.col("prev__twin").isNull() | ~F.col("_twin").eqNullSafe(F.col("prev__twin"))
        return select_updates(with_prev.filter(changed))

    return scan.apart(job, inputs, chunking)


def twin_history_intervals(inputs: DataFrame, *, chunking: Chunking = SINGLE) -> DataFrame:
    """Each published twin with the interval it held: from its record time
    to the record time of the key's next update (null for the last)."""
    def job(rows: DataFrame, _, chunks: Chunking) -> DataFrame:
        # Without expiry, a published twin is published again after every later input.
        return _updates(twin_states(rows, chunking=chunks)).select(
            "device_key", "seq", F.col("record_ts").alias("valid_from"), F.col("_next.record_ts").alias("valid_to"),
            *flat_slots(F.col("_desired"), F.col("_reported")))

    return scan.apart(job, inputs, chunking)


def twin_store_records(slots: DataFrame) -> DataFrame:
    """Current twins in the store's nested JSON form, one record per key."""
    from twinstate.functions.json_codec import encode_twin
    return slots.select("device_key",
                        encode_twin(F.col("desired"), F.col("reported")).alias("twin_json"))


__all__ = ["current_twins", "twin_updates", "twin_updates_with_ttl", "twin_table",
           "expire_twins", "twin_snapshot_as_of", "twin_drift", "incomplete_twins",
           "twin_change_log", "twin_history_intervals", "twin_store_records",
           "twin_states", "upsert_twin_table", "sweep_twin_table", "flat_twin_table"]


TABLE_COLUMNS = ("device_key", "desired", "reported", "desired_seq", "reported_seq", "last_seq",
                 "last_record_ts")


def upsert_twin_table(table: DataFrame | None, inputs: DataFrame, *,
                      ttl_days: float = TTL_DAYS, sweep_minutes: float = SWEEP_PERIOD_MINUTES,
                      chunking: Chunking = SINGLE) -> DataFrame:
    """Merge one batch of twin inputs into a keyed twin table.

    ``table`` has the TABLE_COLUMNS: the two slots (STATE structs), the ``seq``
    of the last input of each type, and the key's last input; ``None`` starts
    empty.  Stored twins are restored as the state before the batch (their last
    record time is the previous input time of the first sweep check, so a stale
    twin is deleted before its next input applies).

    An input applies if it is newer than the last one of its type, so a record
    that comes in a later batch than others with a higher ``seq`` still fills its
    slot, and replaying a batch changes nothing.  A deletion made before a late
    record came is not undone.  Keys that the batch does not touch keep their row.
    Expired keys that get no further input are removed by
    :func:`sweep_twin_table`.
    """
    initial, fresh = None, inputs
    if table is not None:
        seen = table.select("device_key", *[F.col(c).alias(f"_{c}") for c in
                                            ("desired_seq", "reported_seq", "last_seq")])
        newest = (F.when(F.col("type") == "DESIRED", F.col("_desired_seq"))
                  .when(F.col("type") == "REPORTED", F.col("_reported_seq"))
                  .otherwise(F.col("_last_seq")))
        # The table grows with the fleet, so it is never sent to all tasks.
        fresh = (inputs.join(seen.hint("merge"), "device_key", "left")
                 .filter(newest.isNull() | (F.col("seq") > newest)).select(*inputs.columns))
        initial = table.select("device_key", "desired", "reported",
                               F.col("last_record_ts").alias("restored_at"))

    def latest(rows: DataFrame, stored: DataFrame | None, chunks: Chunking) -> DataFrame:
        states = twin_states(rows, ttl_days=ttl_days, sweep_minutes=sweep_minutes,
                             chunking=chunks, initial=stored)
        return states.filter("_real").groupBy("device_key").agg(
            F.max_by(F.struct(F.col("_desired").alias("desired"), F.col("_reported").alias("reported")),
                     F.struct(*ORDER)).alias("twin"),
            F.max(F.when(F.col("_slot") == "D", F.col("seq"))).alias("desired_seq"),
            F.max(F.when(F.col("_slot") == "R", F.col("seq"))).alias("reported_seq"),
            F.max(F.struct(F.col("seq").alias("last_seq"),
                           F.col("record_ts").alias("last_record_ts"))).alias("last"))

    merged = scan.apart(latest, fresh, chunking, initial)
    if table is not None:
        stored = table.select("device_key", F.struct("desired", "reported").alias("twin"),
                              "desired_seq", "reported_seq",
                              F.struct("last_seq", "last_record_ts").alias("last"))
        merged = (merged.withColumn("_new", F.lit(1))
                  .unionByName(stored.withColumn("_new", F.lit(0))).groupBy("device_key")
                  .agg(F.max_by("twin", "_new").alias("twin"),
                       *[F.max(c).alias(c) for c in ("desired_seq", "reported_seq", "last")]))
    return merged.select("device_key", "twin.*", "desired_seq", "reported_seq", "last.*")


def sweep_twin_table(table: DataFrame, until: Column, *, ttl_days: float = TTL_DAYS,
                     sweep_minutes: float = SWEEP_PERIOD_MINUTES) -> DataFrame:
    """Run the sweep at the grid instant at or before ``until`` (a timestamp
    expression) over a keyed twin table: keys whose report is at least the
    lifetime old at that sweep, and untouched since before it, are deleted."""
    period_us = int(round(sweep_minutes * MICROS_PER_MINUTE))
    ttl_us = int(round(ttl_days * MICROS_PER_DAY))
    sweep = floor_to(micros(until), period_us)
    p_us = instant_micros(F.col("reported.timestamp"))
    expired = F.coalesce(F.col("reported").isNotNull()
                         & (sweep > micros(F.col("last_record_ts")))
                         & (sweep - p_us >= F.lit(ttl_us)), F.lit(False))
    return table.filter(~expired)


def flat_twin_table(table: DataFrame) -> DataFrame:
    """The keyed twin table with flat slot columns."""
    return table.select("device_key", *flat_slots(F.col("desired"), F.col("reported")),
                        "last_seq", "last_record_ts")
