"""The audit of filter orders against running the filters one after another.

All texts are made up for the tests.
"""

import re
from collections import Counter
from itertools import permutations

import numpy as np

from twinstate.llm import filter_audit

WORDS = [f"{a}{b}" for a in "bdfgklmn" for b in "aeiou"] * 8


def made_up(seed, words, tail=""):
    return " ".join(np.random.default_rng(seed).choice(WORDS, words)) + tail


def brute_force(docs, labels):
    """Run all filters in every order over every document."""
    out = Counter()
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, t in labels if t == 1}
    texts = [(d, text or "", lang or "") for d, text, lang in docs]

    def fails(letter, doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": doc_id is not None and any(o is not None and o < doc_id and t == text for o, t, _ in texts)}[letter]

    failed = [{f for f in "ABCDE" if fails(f, d, t)} for d, t, _ in texts]
    rows = {}
    for part in {p for _, _, p in texts}:
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = [k for k, t in enumerate(texts) if t[2] == part]
            members = list(left)
            for step, letter in enumerate(order, 1):
                gone = [k for k in left if letter in failed[k]]
                left = [k for k in left if letter not in failed[k]]
                failing = [k for k in members if letter in failed[k]]
                shapley[letter] += len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(failed[k] == {letter} for k in failing),
                    sum(texts[k][0] in good for k in gone), sum(texts[k][0] in toxic for k in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return rows


def test_every_order_equals_running_the_filters(spark, tmp_path):
    copy = made_up(1, 250)
    docs = [(1, copy, "en"), (2, copy, "fr"), (3, copy, "en"), (3, copy, "en"), (4, None, None), (5, "", ""), (6, "A B", "en"),
            (7, made_up(2, 90) + " " + " ".join(f"w{k}" for k in range(300)), "en"), (8, made_up(3, 500, " 5 %"), "fr"),
            (9, "É" * 3000, "fr"), (None, copy, "en"), (None, copy, "en"), (10, "\x1c".join(WORDS), "en"),
            (11, " ".join(f"W{k}" for k in range(220)), "en"), (12, made_up(4, 50_000), "en")]
    labels = [(1, 1, 0), (3, 1, None), (6, 0, 1), (8, None, 1), (99, 1, 1)]
    spark.createDataFrame([(*d, "clash") for d in docs], "doc_id bigint, text string, lang string, part string"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.filter_audit(spark, str(tmp_path)).collect()}
    assert got == brute_force(docs, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.count_failures(docs, labels)).isEmpty()
