"""Benchmark windows, URL rules, quality and language, on made-up rows."""

import random
import re

import numpy as np
import pytest

from landfall.llm import decontamination, quality
from landfall.llm.decontamination import contamination
from landfall.llm.language import CompressionClassifier, dictionaries, from_all_over
from landfall.llm.quality import chunks, train, train_on
from landfall.llm.url_rules import CRAWL_RULES, judge_urls, rule_table


def _hits(text, items):
    cut = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for name, item in items:
        own = cut(item)
        for i in range(max(1, len(own) - 9) if own else 0):
            window = own[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(name))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("block", [1 << 24, 200])
def test_contamination_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["the", "of", "ab", "É1", "x9", "c-d"]) + rng.choice(["", "", "s", "."]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 9, 10, 14, 25]))) for i in range(20)] + [(50, None), (51, ""), (52, "...")]
    documents = [(i, text(rng.choice([0, 3, 40, 200]))) for i in range(60)] + [(90, None)]
    documents += [(100 + i, text(5) + "! " + (t or "").upper() + "\n" + text(5)) for i, t in items]
    found = contamination(spark.createDataFrame(documents, "doc_id long, text string"),
                          spark.createDataFrame(items + items[:3], "item_id long, text string")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: _hits(t, items) for i, t in documents}


@pytest.mark.parametrize("block", [1 << 24, 4])
def test_contamination_has_a_row_for_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    documents = [(1, "red x"), (1, "y blue"), (1, "y blue"), (None, "red z"), (None, "z z")]
    found = contamination(spark.createDataFrame(documents, "doc_id long, text string"),
                          spark.createDataFrame([(1, "red"), (2, "blue")], "item_id long, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (1, 2, [0], ["1"]), (1, 2, [1], ["2"]), (1, 2, [1], ["2"]), (None, 2, [0], ["1"]), (None, 2, [], [])]))


def test_contamination_without_items(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(documents, empty).collect()] == [(1, 2, [], [])]


def test_url_rules(spark):
    cases = {
        "http://a.COM/x": ("a.com", "/x", "com/", "allow"),
        "https://example.com/en/1?q=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://m.example.com/en/#top": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://www.example.com/en/a/b": ("www.example.com", "/en/a/b", "www.example.com/en/", "allow"),
        "http://notexample.net/fr/1": ("notexample.net", "/fr/1", "net/fr/", "block"),
        "http://x.net/french": ("x.net", "/french", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*cases, "http://a.COM/x"])], "page_id long, url string, host string")
    found = {r[0]: tuple(r)[1:] for r in judge_urls(pages, rule_table(spark, CRAWL_RULES)).collect()}
    assert found == dict(enumerate([*cases.values(), cases["http://a.COM/x"]]))
    half = judge_urls(pages, rule_table(spark, [("block", "x.net", "/fr")])).where("verdict = 'block'").collect()
    assert [r.rule for r in half] == ["x.net/fr"]  # a rule's path need not end in a slash


def test_long_urls_and_empty_tables(spark):
    """Made-up addresses: one has 200,000 slashes, one 20,000 labels."""
    urls = ["http://x.net/fr/" + "/" * 200_000, "http://" + "a." * 20_000 + "net/es/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = rule_table(spark, CRAWL_RULES)
    assert [r.rule for r in judge_urls(pages, rules).orderBy("page_id").collect()] == ["net/fr/", "net/es/"]
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {tuple(r)[3:] for r in judge_urls(pages, rules.limit(0)).collect()} == {(None, "allow")}


def test_quality_network_learns_held_out_texts():
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeiou") for _ in range(rng.randint(2, 7)))
    clean = lambda: " ".join(word() for _ in range(rng.randint(5, 400)))
    junk = lambda: clean() + " " + " ".join(word() + "$$$" for _ in range(60))  # made-up low quality: symbols behind words
    rows = [(clean(), 1) if rng.random() < 0.7 else (junk(), 0) for _ in range(200)]
    network = train(rows, steps=200)
    scores = network.score([t for t in (clean() for _ in range(40))] + [junk() for _ in range(40)])
    assert ((scores >= 0.3) == (np.arange(80) < 40)).mean() > 0.95
    odd = network.score([None, "", "x", "é" * 100_000])
    assert ((odd >= 0) & (odd <= 1)).all() and len(network.score([])) == 0


def test_quality_counts_labels_beyond_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_ROWS", 10)
    texts = spark.range(400).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = texts.selectExpr("doc_id", "int(doc_id % 8 != 0) AS quality")
    ones, zeros = (labels.where(f"crc32(string(doc_id)) % 5 != 0 AND quality = {q}").count() for q in (1, 0))
    sampled = quality.labelled_texts(texts, labels.where("crc32(string(doc_id)) % 5 != 0")
                                     .withColumnRenamed("quality", "label"), "doc_id", 10)
    assert len(sampled) == 20
    correction = train_on(texts, labels).intercept - train(sampled).intercept  # the sample alone has both labels equally
    assert correction == pytest.approx(np.log(ones / zeros), abs=1e-4)


def test_chunks_cover_the_whole_text():
    text = "".join(chr(97 + i * 7 % 26) for i in range(5000))
    cut = chunks(text)
    assert cut[0].tobytes() + b"".join(c[64:].tobytes() for c in cut[1:]).rstrip(b"\0") == text.encode()


def test_language_by_compression():
    rng = random.Random(6)
    words = {"aa": ["tala", "mori", "kena", "sulo"], "bb": ["ghrt", "wexch", "pfung", "zkorr"]}  # made-up languages
    say = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(["", "n"]) for _ in range(n))
    classifier = CompressionClassifier(dictionaries([(say(lang, 80), lang) for lang in words for _ in range(20)]))
    assert all(classifier.classify(say(lang, n).upper())[0] == lang for lang in words for n in (4, 50, 5000))
    assert classifier.classify(None)[0] == classifier.classify("12 !!")[0] == "und"
    assert not classifier.classify("qqqq")[2]


def test_dictionary_parts_come_from_the_whole_text():
    text = bytes(i // 100 % 250 for i in range(20_000))
    part = from_all_over(text, 1024)
    assert len(part) == 1024 and part[0] == text[0] and part[-1] == text[-1] and from_all_over(b"short", 9) == b"short"


def test_documents_may_have_a_label_column(spark):
    """Made-up rows."""
    texts = spark.createDataFrame([(i, f"text {i}", "own") for i in range(40)], "doc_id long, text string, label string")
    network = train_on(texts, texts.selectExpr("doc_id", "int(doc_id % 2) AS quality"))
    assert 0 <= network.score(["x"])[0] <= 1
