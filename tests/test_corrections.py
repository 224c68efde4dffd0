"""Corrected orders, withdrawn deliveries, the star schema and SQL over named tables, on made-up sales."""

import datetime as dt
import os

import pytest

from landfall.operators.views import run_sql
from landfall.plans.corrections import apply_sales_corrections, withdraw_sales_drop
from landfall.plans.loading import load_sales_increment
from landfall.plans.reports import sql_over_named_tables
from landfall.plans.staging import CUSTOMER_HISTORY, CUSTOMER_LANDING, MART, SALES_HISTORY, SALES_LANDING
from landfall.plans.star import DIMENSION, publish_star_schema
from landfall.sources.tables import Lake, Source

RECORD = "file_path string, record_no int, drop_date date, "
SALES = "order_id long, id long, shop string, createtime string, product string, quantity int, unit_price double, amount double, payment string, note string"
STORED = "order_id long, id long, createtime date, product string, quantity int, unit_price double, amount double, payment string, note string, shop string"
CUSTOMER = "id long, customername string, gender string, age int, email string, phone string, city string"
D = dt.date


def _delivered(day, number, order, amount, date="01/05/2024", id=7):
    return (f"f/{day}", number, D(2024, 5, day), order, id, "AAA", date, "tea", 1, 2.0, amount, "cash", None)


def _stored(order, amount, date=D(2024, 5, 1), id=7):
    return (order, id, date, "tea", 1, 2.0, amount, "cash", None, "Shop1")


@pytest.fixture()
def tables(spark, scratch):
    landed = [_delivered(1, 1, 10, 1.0), _delivered(1, 2, 11, 5.0), _delivered(1, 3, None, 9.0), _delivered(1, 4, 13, 3.0),
              _delivered(2, 1, 10, 2.0, "02/05/2024"), _delivered(2, 2, 13, 3.0),  # order 10 is corrected, 13 sent again
              _delivered(3, 1, 10, 1.0)]  # the old row again
    stored = [_stored(10, 1.0)] * 2 + [_stored(11, 5.0), _stored(13, 3.0), _stored(None, 9.0), _stored(None, 9.0),
                                       _stored(1, 7.0, D(2023, 1, 1)), _stored(1, 7.0, D(2023, 1, 1))]
    customers = [("c/1", 1, D(2024, 5, 1), 7, "Ann", "F", 30, None, None, "Rika"), ("c/4", 1, D(2024, 5, 4), 7, "Ann", "F", 31, None, None, "Rika")]
    spark.createDataFrame(landed, RECORD + SALES).write.parquet(f"{scratch}/{SALES_LANDING}.parquet")
    spark.createDataFrame(customers, RECORD + CUSTOMER).write.parquet(f"{scratch}/{CUSTOMER_LANDING}.parquet")
    spark.createDataFrame([(7, "Ann", "F", 30, None, None, "Rika"), (8, "Bo", "M", 40, None, None, None)], CUSTOMER) \
        .write.parquet(f"{scratch}/{CUSTOMER_HISTORY}.parquet")
    Lake(spark, scratch, scratch, partitioning={SALES_HISTORY: ["createtime"]}).append(SALES_HISTORY, spark.createDataFrame(stored, STORED))
    return scratch


def _orders(df):
    return sorted(((r.order_id, r.amount, str(r.createtime)) for r in df.collect()), key=repr)


def _files(root):
    return {os.path.join(folder, f) for folder, _, names in os.walk(f"{root}/{SALES_HISTORY}.parquet") for f in names if f.endswith(".parquet")}


def test_the_latest_correction_stays(spark, tables):
    before = _files(tables)
    expected = sorted([(10, 2.0, "2024-05-02"), (11, 5.0, "2024-05-01"), (13, 3.0, "2024-05-01"), (None, 9.0, "2024-05-01"), (1, 7.0, "2023-01-01")], key=repr)
    assert _orders(apply_sales_corrections(spark, tables)) == expected and _files(tables) == before
    assert _orders(apply_sales_corrections(spark, tables, warehouse=tables)) == expected
    after = _files(tables)
    assert _orders(apply_sales_corrections(spark, tables, warehouse=tables)) == expected
    assert _files(tables) == after  # nothing changed, so nothing is written


def test_only_changed_partitions_are_written(spark, tables):
    lake, before = Lake(spark, tables, tables), _files(tables)
    lake.update(SALES_HISTORY, lake.table(SALES_HISTORY).where("order_id IS NULL OR order_id != 11"))
    assert {f for f in before if "2023-01-01" in f} == {f for f in _files(tables) if "2023-01-01" in f}
    assert lake.table(SALES_HISTORY).count() == 7
    lake.update(SALES_HISTORY, lake.table(SALES_HISTORY).where("createtime > '2024-01-01'"))
    assert lake.table(SALES_HISTORY).count() == 5 and not [f for f in _files(tables) if "2023-01-01" in f]


def test_a_stopped_update_is_finished_by_the_next_read(spark, tables, monkeypatch):
    lake = Lake(spark, tables, tables)
    changed = lake.table(SALES_HISTORY).selectExpr("*").replace("tea", "cup")
    monkeypatch.setattr(Lake, "_move_partitions", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        lake.update(SALES_HISTORY, changed)
    monkeypatch.undo()
    assert {r.product for r in lake.table(SALES_HISTORY).collect()} == {"cup"} and lake.table(SALES_HISTORY).count() == 8


def test_a_withdrawn_day_can_be_loaded_again(spark, tables):
    kept = sorted([(10, 1.0, "2024-05-01")] * 2 + [(13, 3.0, "2024-05-01")] + [(1, 7.0, "2023-01-01")] * 2, key=repr)
    assert _orders(withdraw_sales_drop(spark, tables)) == kept  # orders 10 and 13 came on other days too
    assert _orders(withdraw_sales_drop(spark, tables, warehouse=tables)) == kept
    assert _orders(withdraw_sales_drop(spark, tables, warehouse=tables)) == kept
    assert _orders(spark.read.parquet(f"{tables}/{MART}.parquet")) == kept
    assert _orders(withdraw_sales_drop(spark, tables, run_date="2020-01-01")) == kept
    load_sales_increment(spark, tables, "2024-05-01", warehouse=tables)
    assert _orders(spark.read.parquet(f"{tables}/{SALES_HISTORY}.parquet")) == sorted([*kept, (11, 5.0, "2024-05-01"), (None, 9.0, "2024-05-01")], key=repr)


def test_sales_point_to_the_version_of_their_day(spark, tables):
    days = [(1, D(2023, 1, 1), 7), (2, D(2024, 5, 3), 7), (3, D(2024, 5, 4), 7), (4, None, 7), (5, D(2024, 5, 4), 8), (6, None, 8),
            (7, D(2024, 5, 4), None), (8, D(2024, 5, 4), 99), (2, D(2024, 5, 3), 7)]
    sales = spark.createDataFrame([_stored(order, 1.0, day, id) for order, day, id in days], STORED)
    Lake(spark, tables, tables).replace(SALES_HISTORY, sales)
    fact = publish_star_schema(spark, tables, warehouse=tables)
    assert sorted((r.order_id, r.version_no) for r in fact.collect()) == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 0), (6, 0), (7, None), (8, None)]
    dimension = spark.read.parquet(f"{tables}/{DIMENSION}.parquet").collect()
    assert sorted((r.id, r.version_no, r.age) for r in dimension) == [(7, 1, 30), (7, 2, 31), (8, 0, 40)]


def test_any_text_runs_over_named_tables(spark, tables):
    spark.createDataFrame([(1,)], "mine int").createOrReplaceTempView("sales")
    path = f"{tables}/people"
    spark.createDataFrame([(7, "Ann;")], "id long, name string").write.option("header", True).option("sep", "|").csv(path)
    people = Source("csv", {"header": "true", "sep": "|", "inferSchema": "true"}, path)
    text = "WITH s AS (SELECT DISTINCT id FROM sales)\nSELECT name, count(*) AS n FROM s JOIN `the people` p ON p.id = s.id GROUP BY name ORDER BY 1; "
    found = sql_over_named_tables(spark, tables, text, {"sales": SALES_HISTORY, "the people": people})
    assert [tuple(r) for r in found.collect()] == [("Ann;", 1)]
    assert spark.table("sales").columns == ["mine"]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("query_")]
    assert run_sql(spark, "SELECT 1 AS one -- no table", {}).first().one == 1
    assert sql_over_named_tables(spark, tables, "SELECT mine FROM own", {"own": "sales"}).first().mine == 1
    spark.catalog.dropTempView("sales")
