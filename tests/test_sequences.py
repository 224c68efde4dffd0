"""Previous row and position within a key, checked against a sort in Python."""

import random

from landfall.operators.sequences import ordered_sequence


def test_hot_key_spanning_partitions(spark):
    rng = random.Random(5)
    # Key 1 holds most rows, so range partitioning splits it over several tasks.
    rows = [(1 if rng.random() < 0.7 else rng.randrange(2, 9), rng.randrange(1000), i, f"v{rng.randrange(5)}")
            for i in range(600)]
    df = spark.createDataFrame(rows, "k int, t int, seq int, v string")
    got = {r.seq: (r.previous, r.position)
           for r in ordered_sequence(df, "k", ["t", "seq"], "v", partitions=7).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(mine, start=1):
            expected[r[2]] = (mine[pos - 2][3] if pos > 1 else None, pos)
    assert got == expected


def test_more_partitions_than_rows(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k int, t int, v string")
    got = sorted((r.k, r.t, r.previous, r.position)
                 for r in ordered_sequence(df, "k", ["t"], "v", partitions=16).collect())
    assert got == [(1, 1, None, 1), (1, 2, "a", 2), (2, 1, None, 1)]
