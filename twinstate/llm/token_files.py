"""Token ids of a corpus as compressed, randomly readable files.

Texts are dealt by ranges of their ids, so that they lie in the files in that order, and
encoded by a tokenizer; each distinct word of a task is encoded once.  The ids are then
entropy-coded by a range asymmetric numeral system with one static frequency table for the
whole corpus.

The format is a folder with two Parquet tables.

``frequencies``  one row for each id that occurs, with its share of 2^bits slots.
``blocks``       one row for each run of documents: the position of its first id in the
                 corpus, document ids and lengths, and the coded words.

A block is cut into segments of equal length.  Each is coded by LANES interleaved states
and starts at a checkpoint, which holds these states, the place of the segment's words and a
checksum of its ids.  Segments do not depend on each other: all of a block are coded at once,
as rows of one matrix, and a reader can begin at any of them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from twinstate.llm.common import materialize, python_tasks, read_table, text_or_empty
from twinstate.session import run_dir

#: Tokenizer file, in the folder of tokenizers.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Id behind each document.
END_ID = 2
#: Interleaved states of a segment, and ids that each of them codes.
LANES = 32
STEPS = 512
#: Ids in a block; a longer document is a block of its own.
BLOCK_IDS = 1 << 20

_SEGMENT = LANES * STEPS
_LOWEST = np.uint64(1 << 31)
_WORD = np.uint64(32)
#: Words that a task remembers with their ids.
_KNOWN_WORDS = 400_000
#: New words and bytes of texts that it encodes at a time.
_NEW_WORDS = 5_000
_GROUP_BYTES = 2 << 20
#: Where splitting a text at its spaces would change the ids: white space around a space.
_WIDE_SPACE = re.compile(r"\s (?=\s|\Z)")

_RUNS = "part int, first bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"
_BLOCKS = ("start bigint, doc_ids array<bigint>, lengths array<bigint>, states binary, "
           "offsets array<bigint>, checksums array<bigint>, words binary")
_DOCUMENTS = "doc_id bigint, start bigint, ids binary"


def _words(text: str) -> list[str]:
    """Parts of a text that the tokenizer encodes independently of each other."""
    if _WIDE_SPACE.search(text):
        return [text]
    first, *others = text.split(" ")
    return [first, *(" " + word for word in others)]


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices of all ranges, one range after another."""
    return np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())


class _WordEncoder:
    """Encodes texts word by word and remembers the ids of the words."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        # A byte-level token has one character for each byte.
        tokens = self.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.bytes[list(tokens.values())] = [len(token) for token in tokens]
        self.forget()

    def forget(self) -> None:
        self.numbers = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ends, self.flat = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Add the ids of further words.

        Words are joined to texts, as one text takes less time than its words.  Their ends in
        it follow from the lengths of the tokens.
        """
        starts = [k for k, word in enumerate(words) if k == 0 or word[:1] != " "]
        texts = ["".join(words[a:b]) for a, b in zip(starts, [*starts[1:], None])]
        if any(map(_WIDE_SPACE.search, texts)):
            texts = words
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32)
        ends = np.searchsorted(np.append(0, np.cumsum(self.bytes[ids])), np.cumsum([len(w.encode()) for w in words]))
        self.ends = np.append(self.ends, self.ends[-1] + ends)
        self.flat = np.append(self.flat, ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) > _KNOWN_WORDS:
            self.forget()
        words = [_words(text) for text in texts]
        used = [np.fromiter(map(self.numbers.__getitem__, w), np.int64, len(w)) for w in words]
        new = list(islice(self.numbers, len(self.ends) - 1, None))
        for k in range(0, len(new), _NEW_WORDS):
            self._learn(new[k:k + _NEW_WORDS])
        return [self.flat[_ranges(self.ends[u], self.ends[u + 1] - self.ends[u])] for u in used]


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of a batch, about _GROUP_BYTES at a time."""
    ends = np.cumsum([len(text.as_buffer()) if text.is_valid else 0 for text in batch.column("text")])
    cuts = np.flatnonzero(np.diff(ends // _GROUP_BYTES, prepend=0))
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        part = batch.slice(a, b - a)
        yield part.column("doc_id").to_pylist(), part.column("text").to_pylist()


def _encode_runs(tokenizer, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _WordEncoder(tokenizer.value)
        first, size, doc_ids, parts = 0, 0, [], []

        def run() -> pa.RecordBatch:
            ids = pa.compress(np.concatenate(parts), codec="zstd", asbytes=True)
            row = (TaskContext.get().partitionId(), first, doc_ids, [len(p) for p in parts], ids)
            return pa.RecordBatch.from_arrays([
                pa.array([value], kind) for value, kind in zip(row, (
                    pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
                names=["part", "first", "doc_ids", "lengths", "ids"])

        for group, texts in chain.from_iterable(map(_groups, batches)):
            for doc_id, ids in zip(group, encoder.encode(texts)):
                if parts and size + len(ids) >= BLOCK_IDS:
                    yield run()
                    first, size, doc_ids, parts = first + size, 0, [], []
                doc_ids.append(doc_id)
                parts.append(np.append(ids, np.uint32(end_id)))
                size += len(parts[-1])
        if parts:
            yield run()
    return encode


def _unpack(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, decompressed_size=4 * count, codec="zstd", asbytes=True), np.uint32)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for lengths, packed in zip(batch.column("lengths"), batch.column("ids")):
            found = np.bincount(_unpack(packed.as_py(), int(lengths.values.to_numpy().sum())), minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], names=["id", "uses"])


def share_slots(uses: dict[int, int]) -> dict[int, int]:
    """Slots for each id: at least one, otherwise in proportion to its uses, and a power of two in all."""
    slots = 1 << max(16, len(uses).bit_length() + 4)
    total, spare = sum(uses.values()), slots - len(uses)
    shares = {k: 1 + n * spare // total for k, n in sorted(uses.items())}
    if shares:
        shares[max(uses, key=uses.get)] += slots - sum(shares.values())
    return shares


class Coder:
    """Range asymmetric numeral system with a static table of slots for each id."""

    def __init__(self, shares: dict[int, int]):
        self.ids = np.array(list(shares), np.uint32)
        self.share = np.array(list(shares.values()), np.uint64)
        self.start = np.cumsum(self.share) - self.share
        self.bits = np.uint64(max(int(self.share.sum()).bit_length() - 1, 0))
        self.full = (_LOWEST >> self.bits << _WORD) * self.share
        self.at = np.repeat(np.arange(len(self.ids), dtype=np.uint32), self.share.astype(np.int64))
        self.common = self.ids[self.share.argmax()] if shares else 0

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States (segment, lane) at each checkpoint, words in each segment, and all words."""
        padded = np.full(-(-len(ids) // _SEGMENT) * _SEGMENT, self.common)
        padded[:len(ids)] = ids
        numbers = np.searchsorted(self.ids, padded).reshape(-1, STEPS, LANES).transpose(1, 0, 2)
        states = np.full(numbers.shape[1:], _LOWEST)
        words, moved = np.zeros(numbers.shape, np.uint32), np.zeros(numbers.shape, bool)
        for step in reversed(range(STEPS)):
            number = numbers[step]
            share = self.share[number]
            moved[step] = states >= self.full[number]
            words[step] = states.astype(np.uint32)
            states = np.where(moved[step], states >> _WORD, states)
            whole = states // share
            states = (whole << self.bits) + (states - whole * share) + self.start[number]
        return states, moved.sum((0, 2)), words.transpose(1, 0, 2)[moved.transpose(1, 0, 2)]

    def decode(self, states: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Ids of the segments that start with ``states`` and at ``offsets`` in ``words``."""
        out = np.empty((STEPS, *states.shape), np.uint32)
        mask, place = (np.uint64(1) << self.bits) - np.uint64(1), offsets.astype(np.int64)
        words = np.append(words, np.uint32(0))
        for step in range(STEPS):
            slot = states & mask
            number = self.at[slot]
            out[step] = self.ids[number]
            states = self.share[number] * (states >> self.bits) + slot - self.start[number]
            short = states < _LOWEST
            order = place[:, None] + short.cumsum(1) - 1
            states = np.where(short, states << _WORD | words.take(order, mode="clip"), states)
            place += short.sum(1)
        if not (states == _LOWEST).all():
            raise ValueError("damaged token block: coding does not end where it began")
        return out.transpose(1, 0, 2).ravel()


def _encode_blocks(shares):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shares.value)
        for batch in batches:
            for k, packed in enumerate(batch.column("ids")):
                ids = _unpack(packed.as_py(), int(batch.column("lengths")[k].values.to_numpy().sum()))
                states, sizes, words = coder.encode(ids)
                checksums = [zlib.crc32(ids[at:at + _SEGMENT]) for at in range(0, len(ids), _SEGMENT)]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(k, 1) for c in ("start", "doc_ids", "lengths")), pa.array([states.tobytes()]),
                    pa.array([np.cumsum(sizes) - sizes]), pa.array([checksums], pa.list_(pa.int64())),
                    pa.array([words.tobytes()], pa.binary())],
                    names=["start", "doc_ids", "lengths", "states", "offsets", "checksums", "words"])
    return encode


def _decode_blocks(shares):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shares.value)
        for batch in batches:
            for k in range(batch.num_rows):
                block = {c: batch.column(c)[k] for c in batch.schema.names}
                lengths = block["lengths"].values.to_numpy()
                ids = decode_span(coder, block, 0, int(lengths.sum()))
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    block["doc_ids"].values, pa.array(block["start"].as_py() + ends - lengths),
                    pa.array([ids[end - n:end].tobytes() for end, n in zip(ends, lengths)], pa.binary())],
                    names=["doc_id", "start", "ids"])
    return decode


def decode_span(coder: Coder, block: dict[str, pa.Scalar], first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (not included) of a block, from the checkpoint before them on."""
    low, high = first // _SEGMENT, -(-last // _SEGMENT)
    states = np.frombuffer(block["states"].as_py(), np.uint64).reshape(-1, LANES)[low:high]
    ids = coder.decode(states, block["offsets"].values.to_numpy()[low:high], np.frombuffer(block["words"].as_py(), np.uint32))
    ids = ids[:int(block["lengths"].values.to_numpy().sum()) - low * _SEGMENT]
    for k, checksum in enumerate(block["checksums"].values.to_pylist()[low:high]):
        if zlib.crc32(ids[k * _SEGMENT:(k + 1) * _SEGMENT]) != checksum:
            raise ValueError("damaged token block: wrong checksum")
    return ids[first - low * _SEGMENT:last - low * _SEGMENT]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every row's text and write the ids, each document's followed by ``end_id``, in ascending ``doc_id``.

    Null texts count as empty and have the end id alone.  Rows without an id come first; rows
    that share an id follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    python_tasks(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    runs = materialize(docs.select("doc_id", text_or_empty("text").alias("text")).repartitionByRange("doc_id")
                       .sortWithinPartitions("doc_id", "text").mapInArrow(_encode_runs(tokenizer, end_id), _RUNS), "token-runs")
    # One row for each id of the vocabulary.
    uses = dict(runs.select("lengths", "ids").mapInArrow(_count_ids, "id bigint, uses bigint")
                .groupBy("id").agg(F.sum("uses")).collect())
    shares = share_slots(uses)
    spark.createDataFrame(list(shares.items()), "id bigint, slots bigint").write.parquet(f"{path}/frequencies")
    # One row for each partition of the texts, so both the window and the broadcast are small.
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)
    before = (runs.groupBy("part").agg(F.sum(size).alias("size"))
              .select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before")))
    (runs.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("first"))
     .select("start", "doc_ids", "lengths", "ids").repartitionByRange("start").sortWithinPartitions("start")
     .mapInArrow(_encode_blocks(spark.sparkContext.broadcast(shares)), _BLOCKS).write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit
    integers) of every document in a folder of :func:`write_tokens`."""
    python_tasks(spark)
    shares = dict(spark.read.parquet(f"{path}/frequencies").orderBy("id").collect())
    return spark.read.schema(_BLOCKS).parquet(f"{path}/blocks").mapInArrow(
        _decode_blocks(spark.sparkContext.broadcast(shares)), _DOCUMENTS)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the files."""
    path = run_dir(spark, "token-files")
    write_tokens(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
