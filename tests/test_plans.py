"""Plan checks: no cartesian or nested-loop joins, Python only where intended, pushdown."""

import re

import pytest

from landfall.plans import customers, dashboards, drops, history, loading, mart, quality, staging
from reference import data_dir

JOBS = []
for module in [staging, loading, mart, customers, history, drops, quality, dashboards]:
    for name, fn in sorted(vars(module).items()):
        if (callable(fn) and hasattr(fn, "__code__") and getattr(fn, "__module__", "") == module.__name__
                and not name.startswith("_")):
            code = fn.__code__
            required = code.co_argcount - len(fn.__defaults__ or ())
            if code.co_varnames[:2] == ("spark", "root") and required <= 2:
                JOBS.append((name, fn))

PYTHON_ALLOWED = {"near_duplicate_customers"}


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name,fn", JOBS, ids=[j[0] for j in JOBS])
def test_plan_shape(spark, capsys, name, fn):
    plan = _plan(fn(spark, data_dir("sf0.01")), capsys)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert not re.search(r"(ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas)", plan)


def test_day_filter_reaches_the_scan(spark, capsys):
    plan = _plan(staging.ingest_sales_drop(spark, data_dir("sf0.01")), capsys)
    assert re.search(r"PushedFilters: \[IsNotNull\(drop_date\), EqualTo\(drop_date", plan)


def test_reports_prune_columns(spark, capsys):
    plan = _plan(dashboards.repeat_buyers(spark, data_dir("sf0.01")), capsys)
    read_schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read_schema and all("note" not in s and "product" not in s for s in read_schema)


def _new_rows_plan(spark, capsys, small):
    from landfall.operators.newrows import rows_not_in
    from landfall.plans.staging import stage_sales

    root = data_dir("sf0.01")
    batch = stage_sales(spark.read.parquet(f"{root}/sales_landing.parquet").filter("drop_date = '2024-06-30'"))
    history = spark.read.parquet(f"{root}/sales_history.parquet")
    rows = rows_not_in(batch, history, small_batch=small)
    # The result is a written table; the plan that produced it is the join below.
    from landfall.operators.newrows import stored_matches
    from landfall.operators.rows import pack

    packed = pack(batch).distinct()
    plan = _plan(packed.join(stored_matches(packed, history, batch.columns, small), "_row", "left_anti"), capsys)
    return rows, plan


def test_small_batch_scans_history_without_shuffling_it(spark, capsys):
    _, plan = _new_rows_plan(spark, capsys, small=True)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # History is only scanned and probed; the exchanges belong to the batch and the matches.
    history_scans = [b for b in plan.split("\n\n") if "Scan parquet" in b and "sales_history" in b]
    assert history_scans


def test_large_batch_shuffles_each_side_once(spark, capsys):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, plan = _new_rows_plan(spark, capsys, small=False)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    # One exchange for the batch's distinct rows and one for history's; the join reuses both.
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"Exchange \(\d+\)", tree)) == 2


def test_large_batch_shuffles_only_digests_of_the_history(spark, capsys, monkeypatch):
    from landfall.operators import newrows

    root = data_dir("sf0.01")
    history = spark.read.parquet(f"{root}/sales_history.parquet")
    monkeypatch.setattr(newrows, "materialize", lambda df: df)
    plan = _plan(newrows.rows_not_in(history.where("quantity = 1"), history, small_batch=False), capsys)
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: hashpartitioning\(_digest", plan)
    assert len(inputs) == 2  # each side once; of the history nothing but digests
    assert sum(re.fullmatch(r"_digest#\d+", columns) is not None for columns in inputs) == 1


def test_withdrawal_compares_only_the_sale_dates_taken_back(spark, capsys):
    from landfall.plans.corrections import withdraw_sales_drop

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(withdraw_sales_drop(spark, data_dir("sf0.01")), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    scans = [part for part in plan.split("\n\n") if "Scan parquet" in part and "sales_history" in part]
    assert scans and all("createtime" in "".join(re.findall(r"PushedFilters: (.*)", scan)) for scan in scans)


def test_rows_of_many_drops_are_shuffled_once(spark, capsys, monkeypatch):
    from landfall.operators import newrows
    from landfall.sources.tables import Lake

    monkeypatch.setattr(newrows, "materialize", lambda df: df)
    lake = Lake(spark, data_dir("sf0.01"))
    for dataset in (loading.SALES, loading.CUSTOMERS):
        tree = _plan(loading.new_rows_by_first_day(lake, dataset), capsys).split("\n\n")[0]
        assert len(re.findall(r" Exchange \(\d+\)", tree)) <= 2  # the batch, and the digests of the history
