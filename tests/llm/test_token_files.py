"""Token files against the tokenizer itself, and their codes against exact round trips.

All texts are made up for the tests.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from twinstate.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    t.encode_special_tokens = True
    return t


@pytest.mark.parametrize("text", [
    "a  b", "a   b", " a", "a ", "a  ", "a\n \nb", "a \n b", "x  y", "x 　y", "it's 5 o'clock", "<|endoftext|> a", "é 漢字 🙂",
    "a\x1c b", "\x85 \x85", " ", "  ", "\n", "don 't", "a. B,c"])
def test_words_encode_like_whole_texts(tokenizer, text):
    encoder = token_files._WordEncoder(tokenizer.to_str())
    for _ in range(2):
        assert encoder.encode([text, "a b"])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, token_files._SEGMENT, 3 * token_files._SEGMENT + 7])
def test_codes_give_all_ids_back(size):
    ids = np.minimum(np.random.default_rng(size).geometric(0.01, size), 70_000).astype(np.uint32)
    ids[0] = 4_000_000_000
    coder = token_files.Coder(token_files.share_slots(dict(zip(*map(np.ndarray.tolist, np.unique(ids, return_counts=True))))))
    states, sizes, words = coder.encode(ids)
    offsets = np.cumsum(sizes) - sizes
    assert coder.decode(states, offsets, words)[:size].tolist() == ids.tolist()
    damaged = words.copy()
    if size > 1:
        damaged[len(words) // 2] ^= 1
        block = {"states": pa.scalar(states.tobytes()), "offsets": pa.scalar(offsets), "words": pa.scalar(damaged.tobytes()),
                 "lengths": pa.scalar([size]), "checksums": pa.scalar([
                     zlib.crc32(ids[at:at + token_files._SEGMENT]) for at in range(0, size, token_files._SEGMENT)])}
        with pytest.raises(ValueError, match="damaged"):
            token_files.decode_span(coder, block, 0, size)
        block["words"] = pa.scalar(words.tobytes())
        assert token_files.decode_span(coder, block, size - 5, size).tolist() == ids[-5:].tolist()


def test_files_hold_every_document_in_order(spark, tmp_path, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    rows = [(9, "last one", "x"), (1, "first  \n one", "x"), (3, None, "x"), (2, "", "x"), (5, "wind and sea " * 9000, None), (4, "b", "x"),
            (4, "a", "y"), (4, "a", "y"), *((k, f"number {k} of many", "z") for k in range(10, 300))]
    spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, token_files.token_files(spark, str(tmp_path)).collect()), key=lambda r: r[1])
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_files.token_files(spark, str(tmp_path)).isEmpty()
