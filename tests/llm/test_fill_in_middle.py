"""Texts with the middle last, against a plain version.  All texts are made up."""

import hashlib
import random
import re

from landfall.llm.fill_in_middle import fill_in_middle, restored
from pyspark.sql import functions as F


def _plain_version(doc_id, text, seed=7, percent=100, percent_spm=50):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", text, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < percent_spm:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def _texts():
    rng = random.Random(3)
    piece = lambda: rng.choice(["a", "\n", "\n\n", "\r\n", "é", "漢字", "🜁", "$1", "\\", "<", ">", "P>", " ", " ", "\x85", "\0"])
    texts = ["".join(piece() for _ in range(rng.randrange(30))) for _ in range(300)]
    return texts + [None, "", "\n", "one line", "has <P> in it", "<S>", "x" * 300_000, "line\n" * 60_000, "\n" * 50_000]


def test_equals_the_plain_version(spark):
    rows = [*enumerate(_texts()), (None, "a\nb\nc"), (5, "a\nb\nc"), (5, "a\nb\nc")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, n string, form int")
    for settings in ({}, {"seed": 1, "percent": 60, "percent_spm": 20}):
        made = fill_in_middle(table, **settings).withColumn("back", restored(F.col("form"), F.col("output")))
        found = sorted((tuple(r) for r in made.collect()), key=repr)
        expected = sorted(((i, *_plain_version(i, t, **settings), t or "") for i, t in rows), key=repr)
        assert found == expected
    assert {f[2] for f in found} == {"plain", "spm", "psm"}


def test_other_units_and_no_rows(spark):
    table = spark.createDataFrame([(i, "one two  three four") for i in range(40)], "doc_id long, text string")
    words = fill_in_middle(table, unit=r"\S*+\s++|\S++").withColumn("back", restored(F.col("form"), F.col("output")))
    assert {(r.n, r.back) for r in words.collect()} == {(4, "one two  three four")}
    assert fill_in_middle(table.limit(0)).count() == 0
