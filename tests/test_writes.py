"""Loads, replacements and restarts against a writable warehouse built from small tables."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.plans import history, loading, mart
from landfall.plans.staging import CUSTOMER_HISTORY, MART, SALES_COLUMNS, SALES_HISTORY
from landfall.sources.tables import Lake, ReadOnlyWarehouse, refuse_own_input
from reference import data_dir

LANDING = data_dir("sf0.001")


def _seed(spark, folder, tables=(SALES_HISTORY, CUSTOMER_HISTORY)):
    for name in tables:
        spark.read.parquet(f"{LANDING}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_read_only_lake_refuses_writes(spark):
    lake = Lake(spark, LANDING)
    with pytest.raises(ReadOnlyWarehouse):
        lake.append(SALES_HISTORY, lake.table(SALES_HISTORY))


def test_load_appends_once(spark, scratch):
    wh = _seed(spark, scratch)
    before = spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet").count()
    expected = loading.load_sales_increment(spark, LANDING).count()
    appended = loading.load_sales_increment(spark, LANDING, warehouse=wh)
    assert appended.count() == expected > 0
    assert spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet").count() == before + expected
    assert loading.load_sales_increment(spark, LANDING, warehouse=wh).count() == 0
    assert spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet").count() == before + expected


def test_missing_history_counts_as_empty(spark, scratch):
    got = loading.load_customer_increment(spark, LANDING, warehouse=scratch)
    assert got.count() == got.distinct().count() > 0
    assert spark.read.parquet(f"{scratch}/{CUSTOMER_HISTORY}.parquet").count() == got.count()


def test_empty_day_appends_nothing_and_keeps_schema(spark, scratch):
    wh = _seed(spark, scratch)
    schema = spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet").schema
    assert loading.load_sales_increment(spark, LANDING, run_date="2020-01-01", warehouse=wh).count() == 0
    assert spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet").schema == schema


def test_daily_load_rerun_and_restart(spark, scratch):
    expected = _bag(loading.daily_load(spark, LANDING))
    wh = _seed(spark, scratch)
    # Stop after the sales append, then run the whole day again.
    loading.load_sales_increment(spark, LANDING, warehouse=wh)
    sales_after_first = spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet").count()
    first = loading.daily_load(spark, LANDING, warehouse=wh)
    assert _bag(first) == expected
    assert spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet").count() == sales_after_first
    cust = spark.read.parquet(f"{wh}/{CUSTOMER_HISTORY}.parquet").count()
    again = loading.daily_load(spark, LANDING, warehouse=wh)
    assert _bag(again) == expected
    assert spark.read.parquet(f"{wh}/{CUSTOMER_HISTORY}.parquet").count() == cust


def test_backfill_day_by_day_equals_one_pass(spark, scratch):
    wh = _seed(spark, scratch)
    lo, hi = dt.date(2024, 4, 18), dt.date(2024, 4, 24)
    one_pass = _bag(loading.backfill_drops(spark, LANDING, lo, hi))
    day_by_day = _bag(loading.backfill_drops(spark, LANDING, lo, hi, warehouse=wh))
    assert day_by_day == one_pass
    assert spark.read.parquet(f"{wh}/{MART}.parquet").count() > 0
    # Running it twice adds nothing.
    assert _bag(loading.backfill_drops(spark, LANDING, lo, hi, warehouse=wh)) == one_pass


def test_compaction_replaces_whole_and_keeps_previous(spark, scratch):
    wh = _seed(spark, scratch)
    original = spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet")
    n_distinct = original.distinct().count()
    got = history.compact_sales_history(spark, LANDING, warehouse=wh)
    assert got.count() == n_distinct
    assert spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet").count() == n_distinct
    previous = [p for p in __import__("os").listdir(wh) if p.startswith(f"{SALES_HISTORY}.parquet.previous-")]
    assert len(previous) == 1


def test_incremental_mart_equals_rebuild(spark, scratch):
    expected = _bag(loading.daily_load(spark, LANDING))
    wh = _seed(spark, scratch)
    got = mart.publish_mart_incremental(spark, LANDING, warehouse=wh)
    assert _bag(got) == expected
    rebuilt = mart.publish_mart(spark, wh)
    assert _bag(rebuilt) == expected


def test_validation_quarantine(spark, scratch):
    from landfall.plans import quality

    failures = quality.validate_sales_drop(spark, LANDING, warehouse=scratch)
    stored = spark.read.parquet(f"{scratch}/sales_quarantine.parquet")
    assert _bag(stored) == _bag(failures)
    records = spark.read.parquet(f"{LANDING}/sales_landing.parquet").filter(
        F.col("drop_date") == F.lit(dt.date(2024, 6, 30)))
    clean = quality.passing(records, quality.sales_checks())
    assert _bag(spark.read.parquet(f"{scratch}/sales_accepted.parquet")) == _bag(clean)
    bad = {(r.file_path, r.record_no) for r in failures.collect()}
    assert all((r.file_path, r.record_no) not in bad for r in clean.collect())
    assert clean.count() + len(bad) == records.count()


def test_versions_job_merges_days(spark, scratch):
    from landfall.plans import customers

    days = [r[0] for r in spark.read.parquet(f"{LANDING}/customer_landing.parquet")
            .select("drop_date").distinct().orderBy("drop_date").limit(3).collect()]
    for day in days:
        customers.customer_versions_timeline(spark, LANDING, warehouse=scratch, run_date=day)
    got = customers.customer_versions_timeline(spark, LANDING, warehouse=scratch, run_date=days[-1])
    records = spark.read.parquet(f"{LANDING}/customer_landing.parquet").filter(F.col("drop_date") <= days[-1])
    assert _bag(got) == _bag(customers.version_timeline(records))


def test_backfill_equals_daily_loads_in_any_order(spark, scratch):
    lo, hi = dt.date(2024, 4, 18), dt.date(2024, 4, 23)
    days = loading.drop_dates(Lake(spark, LANDING), loading.SALES, lo, hi)
    results = []
    for name, order in (("forward", days), ("reverse", list(reversed(days)))):
        wh = _seed(spark, f"{scratch}/{name}", tables=(SALES_HISTORY,))
        for day in order:
            loading.load_sales_increment(spark, LANDING, day, warehouse=wh)
        results.append(_bag(spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet")))
    wh = _seed(spark, f"{scratch}/range", tables=(SALES_HISTORY,))
    appended_days = loading.load_days(Lake(spark, LANDING, wh), loading.SALES, lo, hi)
    assert set(appended_days) <= set(days)
    results.append(_bag(spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet")))
    assert results[0] == results[1] == results[2]


def test_history_partitioned_by_sale_date(spark, scratch, capsys):
    expected = _bag(loading.load_sales_increment(spark, LANDING))
    wh = f"{scratch}/wh"
    spark.read.parquet(f"{LANDING}/{SALES_HISTORY}.parquet").write.partitionBy("createtime") \
        .parquet(f"{wh}/{SALES_HISTORY}.parquet")
    before = spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet").count()
    got = loading.load_sales_increment(spark, LANDING, warehouse=wh)
    assert got.columns == SALES_COLUMNS and _bag(got) == expected
    after = spark.read.parquet(f"{wh}/{SALES_HISTORY}.parquet")
    assert after.count() == before + len(list(expected.elements()))
    assert loading.load_sales_increment(spark, LANDING, warehouse=wh).count() == 0
    # The day's dates reach the history scan as partition filters.
    from landfall.operators.newrows import prune_to_batch
    from landfall.operators.rows import pack

    batch = loading.SALES.day(Lake(spark, LANDING), dt.date(2024, 6, 30))
    pruned = prune_to_batch(after, pack(batch).distinct(), "createtime")
    pruned.explain(mode="formatted")
    import re

    assert re.search(r"PartitionFilters: \[[^\]]*createtime", capsys.readouterr().out)


def test_stopped_replacement_is_finished(spark, scratch):
    rows = lambda *v: spark.createDataFrame([(x,) for x in v], "id long")
    lake = Lake(spark, scratch, scratch)
    lake.replace("t", rows(1, 2))
    rows(1, 2, 3).write.parquet(f"{scratch}/t.parquet.new-x")
    assert lake.table("t").count() == 2  # stopped before the first rename
    os.rename(f"{scratch}/t.parquet", f"{scratch}/t.parquet.previous-x")
    lake.append("t", rows(4))  # stopped between the renames
    assert sorted(r.id for r in lake.table("t").collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("spelling", ["{0}/t.parquet", "file:{0}/t.parquet", "file://{0}/a/../t.parquet/"])
def test_own_input_is_refused_in_any_spelling(spark, scratch, spelling):
    spark.range(3).write.parquet(f"{scratch}/t.parquet")
    with pytest.raises(ValueError):
        refuse_own_input(spark.read.parquet(f"{scratch}/t.parquet"), spelling.format(scratch))


def test_incremental_mart_repairs_a_stopped_run(spark, scratch):
    from landfall.plans import loading, mart

    for name in (SALES_HISTORY, CUSTOMER_HISTORY):
        spark.read.parquet(f"{LANDING}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    loading.load_sales_increment(spark, LANDING, warehouse=scratch)  # loaded, but not in the mart
    for _ in range(2):
        found = mart.publish_mart_incremental(spark, LANDING, warehouse=scratch)
        whole = mart.join_mart(Lake(spark, scratch).table(SALES_HISTORY), Lake(spark, scratch).table(CUSTOMER_HISTORY))
        assert found.count() == whole.count() and found.exceptAll(whole).isEmpty()
