"""Phrases whose words occur together more often than apart.

Phrases of up to four words are counted in weighted acyclic automata.  An automaton has one
level for each word of a phrase; an arc leads on by one word and carries the count of the
phrase that ends there.  Each level is sorted, so that equal arcs lie side by side: adding
up their counts builds an automaton from the words of a text and merges automata alike.

Only words that occur often enough can be in a reported phrase, so all others end a piece.
The words of the corpus are counted first.  Each gets the interval of a number line that its
count takes up; the interval's start is the word's number.  Since words are laid out by their
counts, every phrase has a place on that line too, and the line is cut into ranges that hold
about equally many phrases.  Each task sends the part of its automaton in a range to the task
that merges this range.

Scores are exact.  Null texts count as empty; a null language is ``und``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinstate.llm.common import materialize, python_tasks, read_table, text_or_empty

#: Words in the longest phrase, and uses that a phrase needs.
LONGEST = 4
LEAST_USES = 30
#: Share of a phrase's uses within a longer one, in percent, from which it is dropped.
ABSORBED_PERCENT = 80
#: Phrases reported for each language.
REPORTED = 2000
#: A phrase that never occurs without its parts scores half of this.
SCALE = 2_000_000
#: Bytes of text in one block, and uses of words for each range of phrases.
BLOCK_BYTES = 10 << 20
RANGE_WORDS = 1_000_000
_GROUPS = 64

_TO_WORDS = bytes.maketrans(b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")
_BLOCK_TYPE = pa.schema([("block", pa.int64()), ("places", pa.binary()), ("size", pa.int64()), ("words", pa.list_(pa.struct(
    [("lang", pa.string()), ("word", pa.binary()), ("uses", pa.int64())])))])
_BLOCKS = "block bigint, places binary, size bigint, words array<struct<lang:string,word:binary,uses:bigint>>"
_PIECES = "range bigint, sizes array<bigint>, numbers binary, arcs binary"
_PHRASES = "phrase array<bigint>, uses bigint"

#: For each arc of a level, the arc before it, its word and its count.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def _pack(*columns: np.ndarray) -> bytes:
    """Integers of 64 bits, compressed with all lowest bytes first, then the next ones."""
    planes = np.ascontiguousarray(np.concatenate(columns).astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as numbers into their own lists of words; 0 ends a piece."""
    def fresh():
        numbers = count(1)

        def words():
            known = defaultdict(numbers.__next__)
            known[b"\n"] = 0
            return known
        return defaultdict(words), [], 0

    def block() -> pa.RecordBatch:
        places = np.concatenate(parts)
        uses = np.bincount(places)
        words = [None] * (len(uses) - 1)
        for lang, known in langs.items():
            for word, k in known.items():
                if k:
                    words[k - 1] = {"lang": lang, "word": word, "uses": uses[k]}
        row = {"block": (TaskContext.get().partitionId() << 32) + number, "places": _pack(places), "size": len(places), "words": words}
        return pa.RecordBatch.from_pylist([row], schema=_BLOCK_TYPE)

    number, (langs, parts, size) = 0, fresh()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py()
            words = filter(None, text.translate(_TO_WORDS).replace(b"\n", b" \n ").split(b" "))
            parts += np.fromiter(map(langs[lang].__getitem__, words), np.uint32), np.zeros(1, np.uint32)
            size += len(text)
            if size > BLOCK_BYTES:
                yield block()
                number, (langs, parts, size) = number + 1, fresh()
    if parts:
        yield block()


def merge_arcs(levels: list[Level], words: int) -> list[Level]:
    """An automaton from any arcs: sorted by the arc before and the word, counts of equal arcs summed up."""
    merged, moved = [], np.zeros(1, np.int64)
    for before, word, uses in levels:
        arcs, moved = np.unique(moved[before] * words + word, return_inverse=True)
        merged.append((arcs // words, arcs % words, np.bincount(moved, uses, len(arcs)).astype(np.int64)))
    return merged


def text_arcs(words: np.ndarray) -> list[Level]:
    """Arcs of all phrases in a sequence of words, in which -1 ends a piece."""
    words = np.append(words, np.full(LONGEST, -1))
    starts = np.flatnonzero(words >= 0)
    before, levels = np.zeros(len(starts), np.int64), []
    for k in range(LONGEST):
        levels.append((before, words[starts + k], np.ones(len(starts))))
        before = np.flatnonzero(words[starts + k + 1] >= 0)
        starts = starts[before]
    return levels


def _cut(levels: list[Level], low: np.ndarray, width: np.ndarray, ranges: int) -> Iterator[tuple[int, list[Level]]]:
    """The automaton of each range of phrases.  Arcs that only lead to others there count 0."""
    at, wide, own = np.zeros(1), np.ones(1), []
    for before, word, _ in levels:
        at, wide = at[before] + wide[before] * low[word], wide[before] * width[word]
        own.append(np.minimum((at * ranges).astype(np.int64), ranges - 1))
    for number in np.unique(np.concatenate(own)).tolist():
        spans, first, last = [], 0, 0
        for (before, _, _), of in zip(reversed(levels), reversed(own)):
            a, b = np.searchsorted(of, [number, number + 1])
            if first < last:
                a, b = (min(a, first), max(b, last)) if a < b else (first, last)
            spans.append((a, b))
            first, last = (before[a], before[b - 1] + 1) if a < b else (0, 0)
        spans.reverse()
        yield number, [
            (before[a:b] - start, word[a:b], np.where(of[a:b] == number, uses[a:b], 0))
            for (before, word, uses), of, (a, b), start in zip(levels, own, spans, [0, *(a for a, _ in spans)])]


def _build_pieces(total: int, ranges: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                common = batch.column("common")[k].values
                place, start, uses = (common.field(c).to_numpy() for c in ("place", "number", "uses"))
                order = np.argsort(start)
                numbers = start[order]
                places = _unpack(batch.column("places")[k].as_py(), batch.column("size")[k].as_py())
                rank = np.full(int(places.max()) + 1, -1)
                rank[place[order] + 1] = np.arange(len(order))
                levels = merge_arcs(text_arcs(rank[places]), len(numbers))
                for number, piece in _cut(levels, numbers / total, uses[order] / total, ranges):
                    used, word = np.unique(np.concatenate([level[1] for level in piece]), return_inverse=True)
                    before, uses_of = (np.concatenate([level[k] for level in piece]) for k in (0, 2))
                    # Both rise steadily, so their steps are small.
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number]), pa.array([[len(used), *(len(level[0]) for level in piece)]]),
                        pa.array([_pack(np.diff(numbers[used], prepend=0))]),
                        pa.array([_pack(np.diff(before, prepend=0), word, uses_of)])], names=["range", "sizes", "numbers", "arcs"])
    return build


def _merge_pieces(least: int):
    def merge(pieces: pa.Table) -> pa.Table:
        """Phrases of one range with enough uses, from the pieces of all blocks."""
        sizes_of = pieces.column("sizes").to_pylist()
        numbers_of = [_unpack(packed.as_py(), sizes[0]).cumsum() for packed, sizes in zip(pieces.column("numbers"), sizes_of)]
        numbers = np.unique(np.concatenate(numbers_of))
        parts, passed = [[] for _ in range(LONGEST)], [0] * (LONGEST + 1)
        for own, (_, *sizes), packed in zip(numbers_of, sizes_of, pieces.column("arcs")):
            before, word, uses = np.split(_unpack(packed.as_py(), 3 * sum(sizes)), 3)
            before, word = before.cumsum(), np.searchsorted(numbers, own)[word]
            ends = np.cumsum(sizes)
            for k, (end, size) in enumerate(zip(ends, sizes)):
                parts[k].append((before[end - size:end] + (passed[k] if k else 0), word[end - size:end], uses[end - size:end]))
            passed = [0, *(n + size for n, size in zip(passed[1:], sizes))]
        levels = merge_arcs([tuple(map(np.concatenate, zip(*level))) for level in parts], len(numbers))
        phrases, counts = [], []
        for k, (_, _, uses) in enumerate(levels):
            arc = often = np.flatnonzero(uses >= least)
            path = []
            for before, word, _ in reversed(levels[:k + 1]):
                path.append(numbers[word[arc]])
                arc = before[arc]
            flat = np.stack(path[::-1], axis=1)
            phrases.append(pa.ListArray.from_arrays(np.arange(0, flat.size + 1, k + 1, dtype=np.int32), flat.ravel()))
            counts.append(pa.array(uses[often]))
        return pa.table({"phrase": pa.chunked_array(phrases), "uses": pa.chunked_array(counts)})
    return merge


def _number_words(words: DataFrame) -> DataFrame:
    """Add ``number``, where the interval of each word's uses begins, counted from 1.

    Sums up within the partitions first, then over one row for each partition.
    """
    words = materialize(words.withColumn("part", F.spark_partition_id()), "common-words")
    before = words.groupBy("part").agg(F.sum("uses").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = F.sum("uses").over(Window.partitionBy("part").orderBy("lang", "word")) - F.col("uses")
    return materialize(words.withColumn("within", within).join(F.broadcast(before), "part").select(
        "lang", "word", "uses", (F.col("before") + F.col("within") + 1).alias("number")), "numbered-words")


def count_phrases(docs: DataFrame, least: int = LEAST_USES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of one to LONGEST words with at least ``least`` uses, the words that their
    numbers stand for, and the number of words in each language."""
    spark = docs.sparkSession
    python_tasks(spark)
    blocks = materialize(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty("text").cast("binary").alias("text"))
                         .mapInArrow(_split_blocks, _BLOCKS), "word-blocks", bucket_by="block")
    uses = blocks.select("block", F.posexplode("words").alias("place", "w")).select("block", "place", "w.*")
    totals = uses.groupBy("lang").agg(F.sum("uses").alias("n"))
    words = _number_words(uses.groupBy("lang", "word").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= least))
    total = words.agg(F.sum("uses")).first()[0] or 1
    common = (uses.drop("uses").join(words, ["lang", "word"]).groupBy("block")
              .agg(F.collect_list(F.struct("place", "number", "uses")).alias("common")))
    pieces = blocks.drop("words").join(common, "block").mapInArrow(
        _build_pieces(total, -(-total // RANGE_WORDS)), _PIECES)
    phrases = materialize(pieces.groupBy("range").applyInArrow(_merge_pieces(least), _PHRASES), "phrases")
    return phrases, words, totals


def score_phrases(phrases: DataFrame) -> DataFrame:
    """``phrase, a, l, r, score`` of all phrases of two words or more that no longer one absorbs.

    A phrase is composed of two parts at its weakest cut, the first of them at ties.
    """
    size = F.size("phrase")
    long = phrases.where(size > 1).withColumnRenamed("uses", "a")
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "phrase", "a", "k", F.slice("phrase", 1, F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size).alias("right"))
    part = {side: phrases.select(F.col("phrase").alias(side), F.col("uses").alias(side[0])) for side in ("left", "right")}
    # Products may need more than 64 bits.
    score = F.expr(f"cast({SCALE} * cast(a as decimal(20, 0)) as decimal(38, 0)) div cast(l + r as decimal(20, 0))")
    scored = (cuts.join(part["left"], "left").join(part["right"], "right")
              .groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.slice("phrase", start, n))))
    around = long.where(size > 2).select(F.explode(inner).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    return (scored.join(around, "phrase", "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a")))
            .select("phrase", "a", "cut.l", "cut.r", "cut.score"))


def best_phrases(docs: DataFrame, least: int = LEAST_USES, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` highest-scoring phrases of each language."""
    phrases, words, totals = count_phrases(docs, least)
    spelt = (score_phrases(phrases).select("*", F.posexplode("phrase").alias("place", "number"))
             .join(words.select("number", "lang", "word"), "number").groupBy("phrase", "a", "l", "r", "score", "lang")
             .agg(F.sort_array(F.collect_list(F.struct("place", F.col("word").cast("string").alias("word")))).alias("words"))
             .withColumn("phrase", F.concat_ws(" ", "words.word")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each language's best are among the best of its groups, so no task ranks a whole language.
    grouped = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_GROUPS))).orderBy(*order)
    first = spelt.withColumn("rank", F.row_number().over(grouped)).where(F.col("rank") <= reported)
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= reported).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language in the documents."""
    return best_phrases(read_table(spark, folder, "documents"))
