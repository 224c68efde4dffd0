"""Ranked search against a plain version of the scores.  All texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from landfall.llm import lexical_search
from landfall.llm.lexical_search import exact_product, search


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain_version(documents, items, top=10):
    counted = [(i, Counter(_terms(t))) for i, t in documents]
    n = sum(1 for _, c in counted if c)
    words = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = set()
    for name, text in set(items):
        scored = []
        for doc_id, c in counted:
            m = 100 - 75 + (75 * c.total() * n) // max(1, words)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) *
                        ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        scored.sort(key=lambda s: s[:3])
        rows |= {(name, rank, s[3], -s[0]) for rank, s in enumerate(scored[:top], 1)}
    return rows


def _tables():
    rng = random.Random(8)
    vocabulary = ["Alpha", "beta", "γάμμα", "42", "delta's", "Été", "x", "İ", "b_c"] + [f"w{i}" for i in range(60)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    documents = [(i, text(rng.choice([0, 1, 3, 20, 300]))) for i in range(900)]
    documents += [(i, "beta w1 w2") for i in range(2000, 2040)]  # ties
    documents += [(7, "w3 w4"), (7, "w3 w4"), (None, "beta w1 w2"), (None, "w5"), (901, None), (902, "w6 " * 60000)]
    items = [(f"i{i}", text(rng.choice([1, 5, 40]))) for i in range(60)]
    items += [("ties", "beta W1 w2"), ("twice", "w3 w3 w4"), ("twice", "w3 w3 w4"), ("twice", "w9"), ("none", "zzz"),
              ("null", None), (None, "w5 w6"), ("long", "w7 w8 " * 40000)]
    return documents, items


def _search(spark, documents, items):
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id long, text string, score int, item_id string")
    items = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id string, text string, rank int")
    return search(documents.repartition(3), items)


def test_equals_the_plain_version(spark, monkeypatch):
    documents, items = _tables()
    expected = _plain_version(documents, items)
    found = [tuple(r) for r in _search(spark, documents, items).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 200_000)  # several passes
    found = [tuple(r) for r in _search(spark, documents, items).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_empty_tables(spark):
    documents, items = _tables()
    assert _search(spark, [], items).count() == _search(spark, documents, []).count() == 0
    assert _search(spark, [(1, None)], [("a", None), ("b", "x")]).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(5)
    weights, impacts = rng.integers(0, 1 << 34, (3, 9000)), rng.integers(0, 1 << 20, (9000, 4)) >> 8
    weights[0, :] = (1 << 20) - 1
    impacts[:, 0] = (1 << 20) - 1
    weights[1:, :] >>= 10
    assert (exact_product(weights, impacts) == weights.astype(object) @ impacts.astype(object)).all()
