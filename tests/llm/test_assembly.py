"""Shards, packing, token totals and quotation links, on made-up rows."""

import os
import random
import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.llm.packing import best_fit, pack_documents, vocabulary_path
from landfall.llm.quotations import link_replies
from landfall.llm.shards import assign_shards, cut_points
from landfall.llm.token_rollups import commit_batch, count_tokens, signed_changes, totals
from landfall.llm.tokens import WordTokenizer

TEXTS = [None, "", "A word's first test, 42 times.", "Été naïve ß ÿ", "x <|endoftext|> y", "İI Σίσυφος 漢字", "é é"]


def test_cuts_are_minimax():
    for seed in range(200):
        rng = random.Random(seed)
        sizes, shards = [rng.choice([1, 2, 9, 40]) for _ in range(rng.randrange(9))], rng.randint(1, 4)
        largest = lambda cuts: max(sum(sizes[i:j]) for i, j in zip((0, *cuts), (*cuts, len(sizes))))
        every = combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        assert largest(cut_points(sizes, shards)) == min(map(largest, every))


def test_shards_keep_equal_texts_together(spark):
    rows = [(i, rng) for i, rng in enumerate(["same"] * 50 + [str(i) * (i % 30) for i in range(150)] + [None, ""])]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).toPandas()
    assert len(found) == len(rows) and found.groupby("text_crc32")["shard"].nunique().max() == 1
    assert found.groupby("shard")["slot"].apply(lambda s: sorted(s) == list(range(len(s)))).all()
    assert found["size"].sum() == sum(len(t or "") + 1 for _, t in rows)
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(1).integers(1, 101, 600)
    sequence, offset = best_fit(lengths, 100, 5, 4000.0, rule=rule)
    for s in np.unique(sequence):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == [0, *accumulate(lengths[own][:-1].tolist())]
        assert lengths[own].sum() <= 100 and len(own) <= 5 and ((lengths[own] ** 2).sum() <= 4000 or len(own) == 1)


def test_packed_pieces_are_the_tokenizers(spark):
    texts = list(enumerate([*TEXTS, "many words here " * 900]))
    reference = Tokenizer.from_file(vocabulary_path())
    found = pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), vocabulary_path(), max_tokens=64)
    pieces = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found.collect()}
    expected = {}
    for i, text in texts:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[at:at + 64], "<u4")
            expected[i, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    assert pieces == expected


@pytest.mark.parametrize("remembered", [3, 100_000])
def test_remembered_words_encode_alike(remembered):
    reference, own, rng = Tokenizer.from_file(vocabulary_path()), WordTokenizer(vocabulary_path(), remembered), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("abXYZ éÉß'’sštdmrevl .,!-\n\t 012²½µΣσİı漢́\x00\x85÷×_") for _ in range(rng.randint(0, 14)))
        assert own.encode(text) == np.array(reference.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_totals_follow_changes_once(spark, scratch):
    documents = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    count = lambda rows: count_tokens(documents(rows), vocabulary_path(), "v1")
    before = count([(1, "one two", "s", "en"), (2, "three", "s", "en"), (3, None, None, None)])
    store = os.path.join(scratch, "totals")
    assert commit_batch(signed_changes(before.limit(0), before), store, "first")
    assert not commit_batch(signed_changes(before.limit(0), before), store, "first")
    after = count([(1, "one two and more", "s", "fr")])  # 1 is revised, 2 deleted
    assert commit_batch(signed_changes(before.where("doc_id < 3"), after), store, "second")
    assert {tuple(r) for r in totals(spark, store).collect()} == {("s", "fr", "v1", 1, 4), (None, None, "v1", 1, 0)}


def test_replies_are_linked_by_their_quotes(spark):
    # Made-up mail between two people.
    messages = [
        (1, 0, "ann", "Shall we meet?\nMonday?"), (1, 1, "bob", "> Shall  we meet?\n> monday?\nYes."),
        (1, 2, "ann", ">> Shall we meet?\n>> Monday?\n> Yes.\nFine."), (1, 3, "bob", "> never sent\n> > Yes.\nHello?"),
        (1, 4, "ann", "> Later text\nNo."), (1, 5, "bob", "Later text"), (1, 6, None, None), (2, 0, "ann", "> Yes."),
        (1, 6, None, None), (None, 1, "x", "y"),
    ]
    found = link_replies(spark.createDataFrame(messages, "thread long, place long, role string, text string")).collect()
    assert len(found) == len(messages)
    assert {(r.thread, r.place): (r.parent, r.root, r.depth, r.text) for r in found} == {
        (1, 0): (None, 0, 0, "Shall we meet?\nMonday?"), (1, 1): (0, 0, 1, "Yes."), (1, 2): (1, 0, 2, "Fine."),
        (1, 3): (1, 0, 2, "Hello?"), (1, 4): (None, 4, 0, "No."), (1, 5): (None, 5, 0, "Later text"),
        (1, 6): (None, 6, 0, ""), (2, 0): (None, 0, 0, ""), (None, 1): (None, 1, 0, "y")}


def test_messages_that_share_a_place_or_have_none_all_stay(spark):
    # Made-up mail; two people write at the same place, and some rows have lost their thread or place.
    messages = [
        (1, 0, "ann", "Tea?"), (1, 0, "bob", "Coffee?"), (1, 1, "cat", "> Tea?\nYes."), (1, 1, "dan", "> Coffee?\nNo."),
        (1, 1, "dan", "> Coffee?\nNo."), (1, 2, "ann", "> Yes.\nGood."), (1, None, "eve", "> Tea?\nLate."),
        (1, None, "eve", "Tea?"), (None, 3, "eve", "> Tea?\nLost."), (None, 3, "eve", "> Tea?\nLost."),
    ]
    found = link_replies(spark.createDataFrame(messages, "thread long, place long, role string, text string")).collect()
    placed = [r for r in found if r.thread is not None and r.place is not None]
    assert sorted((r.place, r.number, r.text, r.parent, r.parent_number, r.root, r.root_number, r.depth) for r in placed
                  if r.place) == [
        (1, 0, "No.", 0, 0, 0, 0, 1), (1, 1, "No.", 0, 0, 0, 0, 1), (1, 2, "Yes.", 0, 1, 0, 1, 1), (2, 0, "Good.", 1, 2, 0, 1, 2)]
    assert sorted((r.number, r.text, r.parent, r.root_number) for r in placed if not r.place) == [
        (0, "Coffee?", None, 0), (1, "Tea?", None, 1)]
    alone = [r for r in found if r not in placed]
    assert sorted(r.text for r in alone) == ["Late.", "Lost.", "Lost.", "Tea?"]
    assert all((r.parent, r.root, r.root_number, r.depth) == (None, r.place, r.number, 0) for r in alone)
    assert len({r.number for r in alone}) == 4
