"""Exact removal of repeated passages by prefix-free parsing.

Every byte goes that a string of LENGTH bytes covers which also starts earlier in the
corpus: in a document with a smaller id, or further ahead in the same one.

A rolling hash picks trigger positions: the smallest hash in each window of positions.
Equal strings thus have their triggers at the same places.  The triggers cut the
corpus into phrases; a phrase holds the starts of all strings that share their first
trigger, and the text that those strings cover.

1.  Phrases are compared as wholes.  One whose surroundings are unique has no repeat.
    One that equals an earlier phrase repeats in full.  Only phrases that share the
    text right of their trigger, but not all of it, stay open; these lie at the edges
    of repeats.
2.  Open phrases are cut into parts of a few starts each and compared again, which
    settles most of what a phrase shares with its neighbours by chance.
3.  For parts still open, each task sorts their suffixes (a suffix array of the
    dictionary, cut at LENGTH bytes) and keeps the first of each distinct string.
    Those firsts are merged across tasks in the order of the corpus.

In all merges a task sends one row for each distinct phrase, part or string, so a
passage in very many documents does not fill a partition.

Null texts count as empty.  Null ids come last; rows of one id count as documents of
their own in a fixed order.  Every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from twinstate.llm.common import materialize, python_tasks, read_table, text_or_empty

#: Bytes of a string that counts as repeated.
LENGTH = 100
#: Positions among which one trigger is picked, and bytes that each is hashed from.
WINDOW, GRAM = 64, 8
#: Bytes of text, and starts of open strings, that a task compares at a time.
BLOCK_BYTES = 24 << 20
BLOCK_STARTS = 400_000
#: Starts in one part of an open phrase.
PART_STARTS = 8
_CHUNK = 1 << 20
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))

# group: hash that equal items share; exact: hash of the whole item, null for a known
# repeat; span: first and last start of the strings, 32 bits each.
_ITEMS = "group bigint, exact bigint, unit bigint, span bigint"
_ITEM_TYPE = pa.schema([("group", pa.int64()), ("exact", pa.int64()), ("unit", pa.int64()), ("span", pa.int64())])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _B
    return h ^ (h >> np.uint64(29))


def _grams(data: bytes) -> np.ndarray:
    """The eight bytes at every position as a number, without copying."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def digest(grams: np.ndarray, first: np.ndarray, length: np.ndarray, seed: np.uint64) -> np.ndarray:
    """64-bit hashes of the byte ranges from ``first``, each of at least eight bytes."""
    h = length.astype(np.uint64) * _A + seed
    for k in range(0, int(length.max(initial=0)), 8):
        more = k < length
        at = first + np.minimum(k, length - 8)
        h = np.where(more, _mix((h ^ grams[at]) * _A), h)
    return h


def phrases(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and trigger of each phrase.

    ``data`` holds documents up to the offsets ``ends``; no phrase crosses them.
    """
    padded = data + bytes(WINDOW + GRAM + _CHUNK)
    grams = _grams(padded)
    bounds = np.concatenate(([0], ends))
    firsts, lasts, triggers = [], [], []
    for offset in range(0, len(data), _CHUNK):
        size = min(_CHUNK, len(data) - offset)
        # The hash stands above the place, so that the first of equal hashes wins.
        low = (_mix(grams[offset:offset + size + WINDOW - 1] * _A) & np.uint64(0xFFFFFFFF00000000))
        low |= np.arange(len(low), dtype=np.uint64)
        reach = 1
        while reach < WINDOW:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        trigger = (low & np.uint64(0xFFFFFFFF)).astype(np.int64) + offset
        start = np.arange(offset, offset + size)
        end = ends[np.searchsorted(bounds, start, side="right") - 1]
        fits = start + LENGTH <= end
        start, trigger, end = start[fits], trigger[fits], end[fits]
        if len(start):
            cut = np.flatnonzero((trigger[1:] != trigger[:-1]) | (end[1:] != end[:-1])) + 1
            firsts.append(start[np.concatenate(([0], cut))])
            lasts.append(start[np.concatenate((cut - 1, [len(start) - 1]))])
            triggers.append(trigger[np.concatenate(([0], cut))])
    if not firsts:
        return (np.zeros(0, np.int64),) * 3
    first, last, trigger = map(np.concatenate, (firsts, lasts, triggers))
    new = np.concatenate(([True], trigger[1:] != trigger[:-1]))  # else cut by the end of a chunk
    return first[new], last[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(last) - 1]))], trigger[new]


def _items(group: np.ndarray, exact: np.ndarray, known: np.ndarray, unit: np.ndarray,
           first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """Rows for a merge.  Known repeats of adjoining starts become one row each."""
    repeat = np.flatnonzero(known)
    if len(repeat):
        joins = (unit[repeat][1:] == unit[repeat][:-1]) & (first[repeat][1:] == last[repeat][:-1] + 1)
        head = np.flatnonzero(np.concatenate(([True], ~joins)))
        tail = np.concatenate((head[1:] - 1, [len(repeat) - 1]))
        head, tail = repeat[head], repeat[tail]
    else:
        head = tail = repeat
    new = np.flatnonzero(~known)
    return pa.RecordBatch.from_arrays([
        # A known repeat needs no partner; its group only spreads the rows.
        pa.array(np.concatenate((group[new].view(np.int64), group[head].view(np.int64) ^ unit[head] ^ (first[head] << 20)))),
        pa.array(np.concatenate((exact[new], exact[head])).view(np.int64),
                 mask=np.concatenate((np.zeros(len(new), bool), np.ones(len(head), bool)))),
        pa.array(np.concatenate((unit[new], unit[head]))),
        pa.array(np.concatenate((first[new] << 32 | last[new], first[head] << 32 | last[tail])))], schema=_ITEM_TYPE)


def _repeats_in_order(values: np.ndarray) -> np.ndarray:
    """Marks each value that equals one further ahead."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    known = np.zeros(len(values), bool)
    known[order[1:]] = ranked[1:] == ranked[:-1]
    return known


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (unit, text) to one row for each phrase."""
    def parse(docs: list[tuple[int, bytes]]) -> pa.RecordBatch:
        docs.sort(key=lambda d: d[0])
        data = b"".join(text for _, text in docs)
        ends = np.cumsum([len(text) for _, text in docs])
        first, last, trigger = phrases(data, ends)
        grams = _grams(data + bytes(8))
        shared = np.full(len(first), LENGTH - WINDOW + 1)
        group = digest(grams, trigger, shared, _B)
        exact = digest(grams, first, last - first + LENGTH, _C ^ (trigger - first).astype(np.uint64))
        doc = np.searchsorted(ends, first, side="right")
        begin = (ends - [len(text) for _, text in docs])[doc]
        return _items(group, exact, _repeats_in_order(exact), np.array([u for u, _ in docs], np.int64)[doc],
                      first - begin, last - begin)

    docs, size = [], 0
    for batch in batches:
        for unit, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_buffer().to_pybytes()
            if len(text) < LENGTH:
                continue
            if docs and size + len(text) > BLOCK_BYTES:
                yield parse(docs)
                docs, size = [], 0
            docs.append((unit, text))
            size += len(text)
    if docs:
        yield parse(docs)


def _triggers(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Trigger of each phrase from its first start."""
    found = [np.argmax(low == low.min(axis=1, keepdims=True), axis=1) for low in (
        _mix(grams[part[:, None] + np.arange(WINDOW)] * _A) >> np.uint64(32)
        for part in np.array_split(first, len(first) // 10_000 + 1))]
    return first + np.concatenate(found)


def _parts_of(text: bytes, spans: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group and exact hash, first and last start of each part of the open phrases."""
    first, last = spans >> 32, spans & 0xFFFFFFFF
    grams = _grams(text + bytes(WINDOW + GRAM))
    trigger = _triggers(grams, first)
    # Parts are counted from the trigger, where equal strings agree.
    low, high = (trigger - last) // PART_STARTS, (trigger - first) // PART_STARTS
    count = high - low + 1
    row = np.repeat(np.arange(len(spans)), count)
    part = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[row]
    near = trigger[row] - part * PART_STARTS
    begin, end = np.maximum(first[row], near - PART_STARTS + 1), np.minimum(last[row], near)
    group = digest(grams, near, np.full(len(near), LENGTH - PART_STARTS + 1), _B)
    return group, digest(grams, begin, end - begin + LENGTH, _C ^ (near - begin).astype(np.uint64)), begin, end


def _cut_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (unit, text, spans of open phrases) to one row for each part."""
    def parts(found: list[tuple]) -> pa.RecordBatch:
        found.sort(key=lambda f: f[0])
        unit = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
        group, exact, first, last = (np.concatenate([f[k] for f in found]) for k in range(1, 5))
        return _items(group, exact, _repeats_in_order(exact), unit, first, last)

    found, size = [], 0
    for batch in batches:
        for unit, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            found.append((unit, *_parts_of(text.as_buffer().to_pybytes(), np.sort(spans.values.to_numpy()))))
            size += len(found[-1][1])
            if size > BLOCK_STARTS:
                yield parts(found)
                found, size = [], 0
    if found:
        yield parts(found)


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (unit, text, spans of open parts) to one row for each string."""
    def strings(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found.sort(key=lambda f: f[0])
        table = np.concatenate([f[2] for f in found])
        start = np.concatenate([f[1] for f in found])
        unit = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
        known = _repeats_in_order(table.view(f"S{LENGTH}").ravel())
        grams = _grams(table.tobytes())
        at, length = np.arange(len(table)) * LENGTH, np.full(len(table), LENGTH)
        return _items(digest(grams, at, length, _B), digest(grams, at, length, _C), known, unit, start, start)

    found, size = [], 0
    for batch in batches:
        for unit, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            rows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text.as_buffer(), np.uint8), LENGTH)
            spans = np.sort(spans.values.to_numpy())
            starts = _starts(spans)
            for k in range(0, len(starts), BLOCK_STARTS):
                part = starts[k:k + BLOCK_STARTS]
                if found and size + len(part) > BLOCK_STARTS:
                    yield strings(found)
                    found, size = [], 0
                found.append((unit, part, rows[part]))
                size += len(part)
    if found:
        yield strings(found)


def _starts(spans: np.ndarray) -> np.ndarray:
    """All starts of packed spans."""
    first, last = spans >> 32, spans & 0xFFFFFFFF
    count = last - first + 1
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _merge(items: DataFrame) -> DataFrame:
    """Adds ``repeated`` (an equal item is earlier) and ``contested`` (others share the group)."""
    group = Window.partitionBy("group")
    ahead = group.orderBy("exact", "unit", "span")
    return (items.withColumn("repeated", F.col("exact").isNull() | F.coalesce(
                F.lag("exact").over(ahead) == F.col("exact"), F.lit(False)))
            .withColumn("contested", F.min("exact").over(group) != F.max("exact").over(group)))


def _remove(text: bytes, spans: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed, and what is left, for packed spans of starts."""
    spans = np.sort(spans)
    first, reach = spans >> 32, np.maximum.accumulate((spans & 0xFFFFFFFF) + LENGTH)
    new = np.flatnonzero(np.concatenate(([True], first[1:] > reach[:-1])))
    begin, end = first[new], reach[np.concatenate((new[1:] - 1, [len(spans) - 1]))]
    kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)]))
    return int((end - begin).sum()), len(new), kept


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            text = text.as_buffer().to_pybytes()
            removed, runs, kept = _remove(text, spans.values.to_numpy()) if spans.is_valid else (0, 0, text)
            rows.append((len(text), removed, runs, kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(),) * 3 + (pa.binary(),))]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _numbered(docs: DataFrame) -> DataFrame:
    """doc_id, text as bytes, and ``unit``, which orders the documents."""
    docs = docs.select("doc_id", text_or_empty("text").cast("binary").alias("text"))
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("unit", F.col("doc_id"))
    return materialize(docs.orderBy(F.asc_nulls_last("doc_id")).withColumn(
        "unit", F.monotonically_increasing_id()), "numbered-texts")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept`` bytes of every row of ``docs``."""
    spark = docs.sparkSession
    python_tasks(spark)
    texts = _numbered(docs)
    spans = []
    items = texts.select("unit", "text").mapInArrow(_parse, _ITEMS)
    for name, compare in (("phrases", _cut_phrases), ("parts", _sort_suffixes)):
        judged = materialize(_merge(items).where(F.col("repeated") | F.col("contested"))
                             .select("unit", "span", "repeated"), f"repeated-{name}")
        spans.append(judged.where("repeated"))
        items = _with_spans(texts, judged.where("not repeated"), "inner").select("unit", "text", "spans").mapInArrow(
            compare, _ITEMS)
    spans.append(materialize(_merge(items).where("repeated").select("unit", "span", "repeated"), "repeated-strings"))
    return _with_spans(texts, reduce(DataFrame.unionByName, spans), "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``texts`` with the list of each one's ``spans``."""
    own = spans.groupBy(F.col("unit").alias("_unit")).agg(F.collect_list("span").alias("spans"))
    return texts.join(own, F.col("unit") == F.col("_unit"), how)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated bytes of every document, with a digest of what is left."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
