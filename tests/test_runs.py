"""The version merge and the load log against tables that are written."""

import os

from landfall.plans.customers import VERSION_COLUMNS, VERSIONS, customer_versions_merge, customer_versions_timeline
from landfall.plans.runs import RUNS, load_and_log
from landfall.plans.staging import CUSTOMER_LANDING
from reference import data_dir

LANDING = data_dir("sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_days_merge_in_any_order(spark, scratch):
    """Made-up records of three days."""
    records = [("f/1", 1, "2024-05-01", 1, "Ann", 30), ("f/2", 1, "2024-05-02", 1, "Ann", 31), ("f/2", 2, "2024-05-02", 2, "Bo", 40),
               ("f/3", 1, "2024-05-03", 1, "Ann", 31), ("f/3", 2, "2024-05-03", None, "x", 1)]
    table = spark.createDataFrame(records, "file_path string, record_no int, drop_date string, id long, customername string, age int")
    table.selectExpr("file_path", "record_no", "date(drop_date) AS drop_date", "id", "customername", "'F' AS gender", "age",
                     "string(NULL) AS email", "string(NULL) AS phone", "'Rika' AS city").write.parquet(f"{scratch}/{CUSTOMER_LANDING}.parquet")
    expected = _rows(customer_versions_timeline(spark, scratch))
    assert len(expected) == 3
    for name, days in (("up", (1, 2, 3)), ("down", (3, 2, 1, 2))):
        changed = [customer_versions_merge(spark, scratch, f"2024-05-0{day}", f"{scratch}/{name}").count() for day in days]
        assert changed == ([1, 3, 0] if name == "up" else [1, 2, 2, 0])
        assert _rows(spark.read.parquet(f"{scratch}/{name}/{VERSIONS}.parquet").select(*VERSION_COLUMNS)) == expected
    assert not os.path.exists(f"{scratch}/{VERSIONS}.parquet")


def test_logged_appends_are_the_growth_of_the_histories(spark, scratch):
    load_and_log(spark, LANDING, scratch, to_date="2024-03-01")
    load_and_log(spark, LANDING, scratch)
    log = spark.read.parquet(f"{scratch}/{RUNS}.parquet")
    for dataset, table in (("sales", "sales_history"), ("customers", "customer_history")):
        appended = log.where(log.dataset == dataset).agg({"rows_appended": "sum"}).first()[0]
        assert appended == spark.read.parquet(f"{scratch}/{table}.parquet").count() > 0
    again = log.where("attempt = 2").selectExpr("max(run_date) <= '2024-03-01'", "sum(rows_appended)", "count(*) > 100").first()
    assert tuple(again) == (True, 0, True)


def test_a_logged_day_is_searched_for_once(spark, scratch, monkeypatch):
    """Made-up customers: copies in one day, a record without an id, and one that an earlier day brought."""
    from landfall.sources.tables import Lake

    records = [("2024-05-01", 1, "Ann"), ("2024-05-02", 1, "Ann"), ("2024-05-02", None, None), ("2024-05-02", None, None),
               ("2024-05-02", 2, ""), ("2024-05-02", 2, None), ("2024-05-03", 3, "Cy")]
    table = spark.createDataFrame(records, "drop_date string, id long, customername string")
    table.selectExpr("'f/1' AS file_path", "1 AS record_no", "date(drop_date) AS drop_date", "id", "customername", "'F' AS gender", "30 AS age",
                     "string(NULL) AS email", "string(NULL) AS phone", "'Rika' AS city").write.parquet(f"{scratch}/{CUSTOMER_LANDING}.parquet")
    spark.read.parquet(f"{LANDING}/sales_landing.parquet").limit(0).write.parquet(f"{scratch}/sales_landing.parquet")
    searched, landing = [], Lake.landing
    monkeypatch.setattr(Lake, "landing", lambda lake, name: searched.append(name) or landing(lake, name))
    for day, counts in (("2024-05-01", (1, 1, 1)), ("2024-05-02", (5, 4, 3)), ("2024-05-02", (5, 4, 0))):
        entries = load_and_log(spark, scratch, f"{scratch}/warehouse", from_date=day, to_date=day).collect()
        assert {e.dataset: (e.rows_staged, e.rows_distinct, e.rows_appended) for e in entries} == {"sales": (0, 0, 0), "customers": counts}
    assert sorted(searched) == ["customer_landing"] * 3 + ["sales_landing"] * 3
