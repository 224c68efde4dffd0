"""Customer versions from made-up records: reverts, new ids and re-applied batches."""

import datetime as dt

from landfall.plans import customers

D = dt.date
SCHEMA = ("file_path string, record_no int, drop_date date, id bigint, customername string, gender string, "
          "age int, email string, phone string, city string")
# Made-up customer records for the test; customer 1 moves away and back, customer 2 arrives late.
FIRST = [
    ("f/2024-01-01/c_1.csv", 1, D(2024, 1, 1), 1, "Ann", "F", 30, None, None, "Rika"),
    ("f/2024-01-01/c_1.csv", 2, D(2024, 1, 1), 1, "Ann", "F", 30, None, None, "Rika"),
    ("f/2024-01-02/c_2.csv", 1, D(2024, 1, 2), 1, "Ann", "F", 30, None, None, "Elka"),
]
SECOND = [
    ("f/2024-01-03/c_3.csv", 1, D(2024, 1, 3), 1, "Ann", "F", 30, None, None, "Rika"),
    ("f/2024-01-03/c_3.csv", 2, D(2024, 1, 3), 2, "Bo", None, None, None, None, "Elka"),
    ("f/2024-01-03/c_3.csv", 3, D(2024, 1, 3), None, "No id", None, None, None, None, "Elka"),
]
EXPECTED = {
    (1, "Rika", D(2024, 1, 1), D(2024, 1, 2), 1),
    (1, "Elka", D(2024, 1, 2), D(2024, 1, 3), 2),
    (1, "Rika", D(2024, 1, 3), None, 3),
    (2, "Elka", D(2024, 1, 3), None, 1),
}


def _summary(df):
    return {(r.id, r.city, r.valid_from, r.valid_to, r.version_no) for r in df.collect()}


def test_full_build_starts_a_version_on_every_change(spark):
    records = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    assert _summary(customers.version_timeline(records)) == EXPECTED


def test_merge_rebuilds_ids_with_new_records(spark):
    first, second = spark.createDataFrame(FIRST, SCHEMA), spark.createDataFrame(SECOND, SCHEMA)
    merged = customers.merge_versions(customers.version_timeline(first), second, first.union(second))
    assert _summary(merged) == EXPECTED
    assert _summary(customers.merge_versions(merged, second, first.union(second))) == EXPECTED


def test_days_loaded_in_any_order_give_the_whole_timeline(spark, scratch):
    landing, warehouse = f"{scratch}/landing", f"{scratch}/warehouse"
    spark.createDataFrame(FIRST + SECOND, SCHEMA).write.parquet(f"{landing}/customer_landing.parquet")
    for day in (D(2024, 1, 1), D(2024, 1, 3), D(2024, 1, 2), D(2024, 1, 2)):
        found = customers.customer_versions_timeline(spark, landing, warehouse, run_date=day)
    assert _summary(found) == EXPECTED
