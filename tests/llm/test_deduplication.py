"""Exact and near duplicates, and the tree behind the near ones, against brute force.  All texts are made up."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np

from landfall.llm import near_duplicates as near_duplicates_module
from landfall.llm.content_sort import exact_duplicates
from landfall.llm.count_tree import GROUPS, count_vector, tree_join
from landfall.llm.memory import small_batches
from landfall.llm.near_duplicates import near_duplicates

DOCUMENT = "doc_id long, text string, range int, id string"  # the last two clash with internal names


def _rows(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], DOCUMENT).repartition(3)


def _texts():
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh") + rng.choice("aeiou") + str(rng.randrange(40))
    texts = [" ".join(word() for _ in range(rng.choice([1, 4, 5, 6, 30, 200]))) for _ in range(40)]
    for _ in range(120):  # copies with some words replaced, copies of copies among them
        words = rng.choice(texts).split(" ")
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [None, None, "", "", " \t\n", "A b", "a  B", "é" * 3000, "long " * 20000]
    return list(enumerate(texts, 10))


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    texts = _texts()
    sets = {i: _shingles(t) for i, t in texts}
    component = {i: i for i in sets}
    linked = [(a, b) for a, b in combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(_rows(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(component) - 40


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(_rows(spark, [])).count() == 0
    assert near_duplicates(_rows(spark, [(1, None)])).collect()[0][:] == (1, 0, 1)


def test_tree_finds_every_similar_pair():
    rng = np.random.default_rng(3)
    draw = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    base = [draw(50) for _ in range(5)]
    sets = [np.unique(np.concatenate([b[:rng.integers(30, 51)], draw(rng.integers(0, 9))])) for b in base for _ in range(40)]
    labels = rng.integers(0, 3, len(sets))
    a, b = tree_join(np.stack([count_vector(s) for s in sets]), np.array([len(s) for s in sets]), labels, 80)
    found = {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    assert all(labels[i] != labels[j] for i, j in map(tuple, found))
    similar = {frozenset((i, j)) for i, j in combinations(range(len(sets)), 2) if labels[i] != labels[j]
               and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert similar and similar <= found


def test_tree_keeps_pairs_of_sets_too_large_to_count():
    points, sizes = np.full((2, GROUPS), 65535, np.uint16), np.array([20_000_000, 20_000_000])
    assert len(tree_join(points, sizes, np.array([0, 1]), 80)[0])


def test_exact_duplicates_across_ranges(spark):
    texts = _texts() + [(i, "one  text\tfor a third") for i in range(1000, 1080)]
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for ranges in (1, 7, 40):
        assert {tuple(r) for r in exact_duplicates(_rows(spark, texts), ranges=ranges).collect()} == expected


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    found = exact_duplicates(_rows(spark, [(5, "a b"), (5, "a b"), (None, "a b")])).collect()
    assert [r.kept for r in found].count(True) == 1 and {r.keep_id for r in found} == {5}
    assert exact_duplicates(_rows(spark, [])).count() == 0


def test_near_duplicates_leave_the_batch_setting_as_it_was(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    with small_batches(spark):
        assert int(spark.conf.get(key)) <= 1000
    assert spark.conf.get(key) == before


def test_families_need_few_pairs_whatever_their_identifiers(spark, monkeypatch):
    """Copies are close to the original, which comes last, but mostly not to each other."""
    rng, compared, verified = random.Random(1), [], near_duplicates_module._verified

    def counted(pairs, *others, **settings):
        compared.append(pairs.count())
        return verified(pairs, *others, **settings)

    monkeypatch.setattr(near_duplicates_module, "_verified", counted)
    texts = []
    for family in range(4):
        words = [f"f{family}w{i}" for i in range(200)]
        for copy in range(50):
            changed = {rng.randrange(200): f"e{copy}" for _ in range(4)}
            texts.append(" ".join(changed.get(i, w) for i, w in enumerate(words)))
        texts.append(" ".join(words))
    found = near_duplicates(_rows(spark, list(enumerate(texts)))).collect()
    assert {r.component_id for r in found} == {0, 51, 102, 153}
    assert sum(compared) < 2 * len(texts)


def test_long_texts_with_a_common_part_are_not_paired(spark, monkeypatch):
    """Long texts of one length have almost the same counts, however much of them differs."""
    compared, verified = [], near_duplicates_module._verified

    def counted(pairs, *others, **settings):
        compared.append(pairs.count())
        return verified(pairs, *others, **settings)

    monkeypatch.setattr(near_duplicates_module, "_verified", counted)
    common = " ".join(f"c{i}" for i in range(5100))
    texts = [(t, common + " " + " ".join(f"t{t}w{i}" for i in range(900))) for t in range(16)]
    found = near_duplicates(_rows(spark, texts)).collect()
    assert sorted(r.component_id for r in found) == list(range(16))
    assert sum(compared) < 2 * len(texts)


def test_no_pair_is_compared_twice(spark, monkeypatch):
    """Texts that are almost similar stay alone, while links found elsewhere bring another round of leaders."""
    compared, verified = [], near_duplicates_module._verified

    def noted(pairs, *others, **settings):
        compared.extend(frozenset(p) for p in pairs.select("a", "b").collect())
        return verified(pairs, *others, **settings)

    monkeypatch.setattr(near_duplicates_module, "_verified", noted)
    texts = []
    for pair in range(10):
        common = " ".join(f"p{pair}w{i}" for i in range(176))
        texts += [common + " " + " ".join(f"p{pair}{own}{i}" for i in range(24)) for own in "xy"]
    copied = " ".join(f"c{i}" for i in range(100))
    texts += [copied, copied + " end"]
    found = near_duplicates(_rows(spark, list(enumerate(texts)))).collect()
    assert sorted(r.component_id for r in found) == [*range(21), 20]
    assert len(compared) == len(set(compared)) > 5
