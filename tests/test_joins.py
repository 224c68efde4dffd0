"""The salted join returns exactly what the plain join returns."""

from collections import Counter

import pytest

from landfall.operators.joins import skew_safe_join, without_match


# Made-up facts and customers: key 7 is hot, some keys are NULL or unknown.
def _fact(spark):
    rows = [(i, 7 if i % 3 else (i % 5 if i % 2 else None), float(i)) for i in range(300)]
    return spark.createDataFrame(rows, "order_id int, id int, amount double")


def _dim(spark):
    return spark.createDataFrame([(7, "walk-in"), (7, "walk-in v2"), (1, "b"), (3, "c"), (3, "c2"), (None, "n")],
                                 "id int, name string")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_equals_plain(spark, how):
    fact, dim = _fact(spark), _dim(spark)
    plain = Counter(map(tuple, fact.join(dim, "id", how).select("order_id", "id", "amount", "name").collect()))
    salted = skew_safe_join(fact, dim, "id", how, rows_per_task=10, fraction=1.0)
    assert salted.columns == ["order_id", "id", "amount", "name"]
    assert Counter(map(tuple, salted.collect())) == plain


def test_sampled_hot_keys_stay_exact(spark):
    fact, dim = _fact(spark), _dim(spark)
    plain = Counter(map(tuple, fact.join(dim, "id", "inner").select("order_id", "id", "amount", "name").collect()))
    salted = skew_safe_join(fact, dim, "id", "inner", rows_per_task=5, fraction=0.3)
    assert Counter(map(tuple, salted.collect())) == plain


def test_without_match(spark):
    fact, dim = _fact(spark), _dim(spark)
    got = {r.order_id for r in without_match(fact, dim.filter("id is not null"), "id", rows_per_task=10).collect()}
    known = {7, 1, 3}
    expected = {r.order_id for r in fact.collect() if r.id is None or r.id not in known}
    assert got == expected
