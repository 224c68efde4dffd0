"""Whole-row identity: dedup, audits and new-row detection on small hand-made rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landfall.operators.audit import duplicate_audit
from landfall.operators.newrows import rows_not_in
from landfall.operators.rows import cast_like, copies, digest, distinct_rows, union_by_name
from landfall.plans.staging import stage_sales

SCHEMA = "order_id bigint, id bigint, shop string, createtime string, amount double"
# Made-up sales rows for the test, one case per row: a stored order, a copy, an unpadded
# date, two raw codes recoding alike, a NULL shop with an impossible date, an unknown
# customer and a NULL id.
BATCH = [
    (1, 1, "AAA", "19/08/2024", 10.0),
    (2, 1, "BBB", "19/08/2024", 20.0),
    (2, 1, "BBB", "19/08/2024", 20.0),
    (3, 2, "CCC", "1/8/2024", 30.0),
    (4, 2, "DDD", "19/08/2024", 40.0),
    (4, 2, "aaa", "19/08/2024", 40.0),
    (5, 3, None, "31/02/2024", 50.0),
    (6, 9, "AAA", "20/08/2024", 60.0),
    (7, None, "Shop1", "20/08/2024", 70.0),
]
HIST = [
    (1, 1, dt.date(2024, 8, 19), 10.0, "Shop1"),
    (5, 3, None, 50.0, "Old"),
]
HIST_SCHEMA = "order_id bigint, id bigint, createtime date, amount double, shop string"


def staged(spark):
    raw = spark.createDataFrame(BATCH, SCHEMA)
    full = raw.selectExpr("order_id", "id", "shop", "createtime", "cast(null as string) product",
                          "cast(null as int) quantity", "cast(null as double) unit_price", "amount",
                          "cast(null as string) payment", "cast(null as string) note")
    return stage_sales(full).select("order_id", "id", "createtime", "amount", "shop")


def test_dedup_folds_copies_and_equal_recodes(spark):
    rows = distinct_rows(staged(spark)).collect()
    assert len(rows) == 7
    assert sum(1 for r in rows if r.order_id == 4) == 1


def test_new_rows_null_safe_and_plain(spark):
    batch = staged(spark)
    hist = spark.createDataFrame(HIST, HIST_SCHEMA)
    for small in (True, False):
        safe = {r.order_id for r in rows_not_in(batch, hist, small_batch=small).collect()}
        plain = {r.order_id for r in rows_not_in(batch, hist, null_safe=False, small_batch=small).collect()}
        assert safe == {2, 3, 4, 6, 7}
        assert plain == {2, 3, 4, 5, 6, 7}


def test_audit_counts(spark):
    audit = duplicate_audit(staged(spark)).first()
    assert (audit.total_rows, audit.distinct_rows, audit.duplicate_rows, audit.has_duplicates) == (9, 7, 2, True)
    empty = duplicate_audit(staged(spark).limit(0)).first()
    assert (empty.total_rows, empty.distinct_rows, empty.has_duplicates) == (0, 0, False)


def test_copies_law(spark):
    df = staged(spark)
    rep = copies(df).collect()
    assert sum(r.copies - 1 for r in rep) == df.count() - distinct_rows(df).count()


def test_union_and_cast_guard(spark):
    hist = spark.createDataFrame(HIST, HIST_SCHEMA)
    other = spark.createDataFrame([("1", 1, dt.date(2024, 1, 1), 1.0, "Old")],
                                  "order_id string, id bigint, createtime date, amount double, shop string")
    assert union_by_name(hist, other).count() == 3
    bad = spark.createDataFrame([("x1", 1, dt.date(2024, 1, 1), 1.0, "Old")],
                                "order_id string, id bigint, createtime date, amount double, shop string")
    try:
        cast_like(bad, hist).collect()
    except Exception as err:
        assert "changes when cast" in str(err) or "CAST" in str(err).upper()
    else:
        raise AssertionError("a value-changing cast must fail")
    missing = hist.drop("shop")
    try:
        cast_like(missing, hist)
    except ValueError as err:
        assert "missing" in str(err)
    else:
        raise AssertionError("a missing column must fail")


values = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
row = st.tuples(values, st.one_of(st.none(), st.sampled_from(["a", "A", " a", ""])))
batches = st.lists(row, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=batches, hist=batches)
def test_properties(spark, batch, hist):
    schema = "k int, s string"
    b = spark.createDataFrame(batch, schema)
    h = spark.createDataFrame(hist, schema)
    once = distinct_rows(b)
    assert sorted(map(tuple, distinct_rows(once).collect()), key=repr) == sorted(map(tuple, once.collect()),
                                                                              key=repr)
    audit = duplicate_audit(b).first()
    assert audit.has_duplicates == (once.count() < len(batch))
    new = rows_not_in(b, h)
    expected = set(batch) - set(hist)
    assert set(map(tuple, new.collect())) == expected and new.count() == len(expected)
    stored = h.unionByName(new)
    assert rows_not_in(b, stored).count() == 0


def test_floating_values_compare_as_spark_groups_them(spark):
    nan = float("nan")
    batch = spark.createDataFrame([(1, -0.0), (1, 0.0), (2, nan), (2, nan), (3, 1e-300), (4, 1.5e300)],
                                  "k int, x double")
    hist = spark.createDataFrame([(1, 0.0), (2, nan)], "k int, x double")
    got = sorted((r.k, r.x) for r in distinct_rows(batch).collect())
    assert len(got) == 4 and got[2] == (3, 1e-300) and got[3] == (4, 1.5e300)
    assert sorted(r.k for r in rows_not_in(batch, hist).collect()) == [3, 4]
    assert distinct_rows(batch).schema == batch.schema


def test_digests_tell_the_same_rows_apart_as_whole_rows(spark):
    values = [None, "", "a", "ab", "b"]
    rows = [(x, y, n, f) for x in values for y in values for n in (None, 0, 1) for f in (None, 0.0, 1.5, float("nan"))]
    df = spark.createDataFrame(rows + [(x, y, n, -0.0) for x, y, n, f in rows if f == 0.0], "x string, y string, n int, f double")
    assert df.select(digest(df).alias("d")).distinct().count() == distinct_rows(df).count() == len(rows)


def test_an_audit_does_not_hand_on_whole_rows(spark):
    df = spark.createDataFrame([(1, "long text" * 100), (1, "long text" * 100), (2, None)], "day int, note string")
    audit = duplicate_audit(df, by=["day"])
    assert sorted(r[:3] for r in audit.collect()) == [(1, 2, 1), (2, 1, 1)]
    assert "xxhash64" in audit._jdf.queryExecution().optimizedPlan().toString()


def test_rows_taken_out_by_date(spark):
    from landfall.operators.newrows import without_rows

    table = spark.createDataFrame([(1, "d1", None), (1, "d1", None), (2, "d1", 0.5), (3, None, 1.0), (3, None, 1.0),
                                   (4, None, None), (5, "d2", None), (1, "d2", None)], "k int, day string, v double")
    gone = table.where("k IN (1, 3) AND (day IS NULL OR day = 'd1')").distinct()
    for threshold in ("10485760", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            left = without_rows(table, gone, "day").collect()
            nothing = without_rows(table, gone.limit(0), "day").count()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert sorted((r.k, r.day or "") for r in left) == [(1, "d2"), (2, "d1"), (4, ""), (5, "d2")]
        assert nothing == table.count()


def test_least_value_of_the_copies_stays(spark):
    """Made-up records: copies on several days, NULLs, a negative zero, and a row that is stored."""
    columns = "id long, amount double, note string"
    records = [(1, 0.0, None, 3), (1, -0.0, None, 2), (None, None, None, 5), (None, None, None, 4), (2, 1.5, "", 1), (2, 1.5, None, 6),
               (3, 2.0, "old", 1), (4, 1.0, "undated", None)]
    batch = spark.createDataFrame(records, f"{columns}, day int")
    history = spark.createDataFrame([(3, 2.0, "old"), (2, 1.5, "other")], columns)
    expected = {(1, 0.0, None, 2), (None, None, None, 4), (2, 1.5, "", 1), (2, 1.5, None, 6), (4, 1.0, "undated", None)}
    for small in (True, False):
        found = list(map(tuple, rows_not_in(batch, history, least="day", small_batch=small).collect()))
        assert len(found) == len(expected) and set(found) == expected
        assert rows_not_in(batch.limit(0), history, least="day", small_batch=small).count() == 0
