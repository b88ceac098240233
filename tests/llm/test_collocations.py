"""Phrase counts and scores against counting every phrase.  All texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from twinstate.llm import collocations


def brute_force(docs, least, reported):
    uses, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                uses[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in uses.items():
        rows, candidates = [], {p: a for p, a in f.items() if a >= least and len(p) > 1}
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                         for q, b in candidates.items() if len(q) > len(p))
            if not inside:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:reported], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    rng = np.random.default_rng(7)
    words = ["the", "wind", "farm", "é", "hub", "Sea", "x\x01", "a-b", "off"]
    marks = [" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x1c"]
    rows = [(str(rng.choice(["en", "fr"])), "".join(w + m for w, m in zip(rng.choice(words, 80), rng.choice(marks, 80)))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), (None, "power curve " * 4000), (None, "power. Curve"), ("fr", " \n ")] + [("en", "one hot pair here")] * 200


@pytest.mark.parametrize("range_words, block_bytes", [(10 ** 6, 32 << 20), (500, 3000)])
def test_phrases_equal_counting_them_all(spark, docs, monkeypatch, range_words, block_bytes):
    monkeypatch.setattr(collocations, "RANGE_WORDS", range_words)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block_bytes)
    table = spark.createDataFrame([(*d, "clash") for d in docs], "lang string, text string, word string").repartition(4)
    got = sorted(map(tuple, collocations.best_phrases(table, 30, 60).collect()))
    assert got == brute_force(docs, 30, 60)


def test_no_documents_give_no_phrases(spark):
    assert collocations.best_phrases(spark.createDataFrame([(None, None)], "lang string, text string")).isEmpty()
    assert collocations.best_phrases(spark.createDataFrame([], "lang string, text string")).isEmpty()
