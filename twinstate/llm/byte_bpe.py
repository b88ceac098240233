"""Byte-level BPE: encode each distinct word of the corpus once, then decode.

Texts are split into pre-tokens.  Their positions stay in blocks: for each block of
texts, the sequence of pre-tokens as numbers into the block's own word list.  Only
the word lists are exploded and shuffled, so that all uses of a word meet in one task.
Each distinct word of the corpus is encoded there once, its ids return to the blocks
that use it, and every text is reassembled by position.  Decoding joins the ids of a
block's words with the table of token bytes, which has one row for each token.

A very common word travels once per block, not once per use, and the rows of a word
only stream past.

Null and empty texts have no ids.  Every input row gives one output row, repeated
rows and null ids included.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinstate.llm.common import materialize, python_tasks, read_table, text_or_empty

#: Rank file of the vocabulary, in the folder of tokenizers.
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pattern that splits texts into pre-tokens for this vocabulary.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text in one block; a longer text is a block of its own.
BLOCK_CHARS = 32 << 20
_OUTPUT_BYTES = 8 << 20
#: Uses of words whose ids a task sends back at a time.
_USES = 200_000

_BLOCKS = ("block bigint, doc_ids array<bigint>, ends array<bigint>, places binary, words array<string>")
_BLOCK_TYPE = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                         ("places", pa.binary()), ("words", pa.list_(pa.string()))])
_TEXT_TYPE = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.binary())])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(places: np.ndarray) -> bytes:
    """Word numbers as compressed bytes, the low bytes first, then the higher ones."""
    planes = np.ascontiguousarray(places.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=4 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _split_blocks(pattern: str, block_chars: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern).findall
        number = 0

        def fresh():
            words = defaultdict()
            words.default_factory = words.__len__
            return words, [], [], 0

        def block() -> pa.RecordBatch:
            places = np.concatenate(parts)
            row = {"block": (TaskContext.get().partitionId() << 32) + number, "doc_ids": ids,
                   "ends": np.cumsum([len(p) for p in parts]), "places": _pack(places), "words": list(words)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_TYPE)

        words, ids, parts, chars = fresh()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                if ids and chars + len(text) > block_chars:
                    yield block()
                    number += 1
                    words, ids, parts, chars = fresh()
                found = find(text)
                parts.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                ids.append(doc_id)
                chars += len(text)
        if ids:
            yield block()
    return split


def _encode_words(ranks):
    """Uses of words (block, place, word), in the order of words, to ids for each block."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are already split, so the whole word is one piece.
        encoding = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks.value, special_tokens={})

        def packets(uses: list[tuple]) -> pa.RecordBatch:
            block, place, length = (np.concatenate([u[k] for u in uses]) for k in range(3))
            ids = np.concatenate([u[3] for u in uses])
            order = np.argsort(block, kind="stable")
            first = np.cumsum(length) - length
            block, place, length, first = block[order], place[order], length[order], first[order]
            cuts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            rows = []
            for a, b in zip(cuts, [*cuts[1:], len(block)]):
                values = np.concatenate((place[a:b], length[a:b], ids[_ranges(first[a:b], length[a:b])]))
                rows.append((block[a], b - a, len(values), _pack(values)))
            return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)],
                                              names=["block", "words", "size", "packed"])

        uses, size = [], 0
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            tokens = [encoding.encode_ordinary(word) for word in words.dictionary.to_pylist()]
            of = words.indices.to_numpy()
            length = np.array([len(t) for t in tokens])
            flat = np.concatenate([np.asarray(t, np.int64) for t in tokens])
            uses.append((batch.column("block").to_numpy(), batch.column("place").to_numpy(), length[of],
                         flat[_ranges((np.cumsum(length) - length)[of], length[of])]))
            size += len(of)
            if size >= _USES:
                yield packets(uses)
                uses, size = [], 0
        if uses:
            yield packets(uses)
    return encode


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices of all ranges, one range after another."""
    return np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())


def _assemble_texts(ranks):
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in ranks.value.items()}
        for batch in batches:
            for k in range(batch.num_rows):
                yield from _assemble_block(batch.slice(k, 1), token_bytes)
    return assemble


def _assemble_block(row: pa.RecordBatch, token_bytes: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    doc_ids, ends = row.column("doc_ids")[0].as_py(), row.column("ends")[0].values.to_numpy()
    places = _unpack(row.column("places")[0].as_py(), int(ends[-1]))
    parts = [(p["words"], _unpack(p["packed"], p["size"])) for p in row.column("pieces")[0].as_py() or []]
    place, length, flat = (np.concatenate([part[cut(n)] for n, part in parts] or [np.zeros(0, np.uint32)]).astype(np.int64)
                           for cut in (lambda n: slice(n), lambda n: slice(n, 2 * n), lambda n: slice(2 * n, None)))
    first = np.empty_like(length)
    first[place] = np.cumsum(length) - length
    length[place] = length.copy()
    tokens_of = np.split(flat, np.cumsum(length[place])[:-1]) if len(place) else []
    raw = [b""] * len(place)
    for at, ids in zip(place.tolist(), tokens_of):
        raw[at] = b"".join(map(token_bytes.__getitem__, ids.tolist()))
    start, out, size = 0, [], 0
    for doc_id, end in zip(doc_ids, ends.tolist()):
        own = places[start:end]
        start = end
        out.append((doc_id, flat[_ranges(first[own], length[own])], b"".join(map(raw.__getitem__, own.tolist()))))
        size += 4 * len(out[-1][1]) + len(out[-1][2])
        if size > _OUTPUT_BYTES:
            yield _texts(out)
            out, size = [], 0
    if out:
        yield _texts(out)


def _texts(rows: list[tuple]) -> pa.RecordBatch:
    lengths = np.cumsum([0] + [len(r[1]) for r in rows]).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array([r[0] for r in rows], pa.int64()),
        pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate([r[1] for r in rows]).astype(np.int32))),
        pa.array([r[2] for r in rows], pa.binary())], schema=_TEXT_TYPE)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, token ``ids`` and ``decoded`` bytes of every row's text."""
    spark = docs.sparkSession
    python_tasks(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    blocks = materialize(docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(
        _split_blocks(pattern, block_chars), _BLOCKS), "token-blocks", bucket_by="block")
    pieces = (blocks.select("block", F.posexplode("words").alias("place", "word"))
              .repartition("word").sortWithinPartitions("word")
              .mapInArrow(_encode_words(ranks), "block bigint, words bigint, size bigint, packed binary")
              .groupBy("block").agg(F.collect_list(F.struct("words", "size", "packed")).alias("pieces")))
    return (blocks.drop("words").join(pieces.hint("merge"), "block", "left")
            .mapInArrow(_assemble_texts(ranks), "doc_id bigint, ids array<int>, decoded binary"))


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    texts = encode_texts(read_table(spark, folder, "documents"), ranks_path())
    return texts.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized(docs: DataFrame) -> DataFrame:
    """``doc_id`` and token ids of every row."""
    return encode_texts(docs, ranks_path()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
