"""Connected components against a brute-force union-find."""

import random

from landfall.operators.components import connected_components


def _union_find(nodes, memberships):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for node, group in memberships:
        by_group.setdefault(group, []).append(node)
    for members in by_group.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_matches_union_find(spark):
    rng = random.Random(3)
    nodes = list(range(1, 60))
    memberships = [(rng.choice(nodes), f"k{rng.randrange(40)}") for _ in range(70)]
    # A long chain, so labels need several rounds to settle.
    memberships += [(n, f"chain{n}") for n in range(100, 120)] + [(n + 1, f"chain{n}") for n in range(100, 120)]
    nodes += list(range(100, 121))
    n_df = spark.createDataFrame([(n,) for n in nodes], "id long")
    m_df = spark.createDataFrame(memberships, "id long, key string")
    expected = _union_find(nodes, memberships)
    got = {r.id: r.component for r in connected_components(n_df, m_df, "id", "key").collect()}
    assert got == expected


def test_long_chain_becomes_one_component(spark, monkeypatch):
    import landfall.operators.components as components

    written = []
    monkeypatch.setattr(components, "materialize", lambda df, own=components.materialize: written.append(1) or own(df))
    links = spark.range(1100).selectExpr("id", "explode(array(id, id + 1)) AS key")
    got = connected_components(spark.range(1100), links, "id", "key")
    assert got.where("component != 0").count() == 0 and got.count() == 1100
    assert len(written) < 25  # one per round: far fewer than the chain has links
