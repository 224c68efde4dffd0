import datetime as dt

import pytest

from landfall.functions import city_key, email_key, name_key, phone_key, recode
from landfall.functions.dates import lenient_day_first_date, strict_day_first_timestamp

D = dt.date
DATES = [
    ("19/08/2024", D(2024, 8, 19), D(2024, 8, 19)),
    ("1/8/2024", D(2024, 8, 1), D(2024, 8, 1)),
    (" 19/08/2024", D(2024, 8, 19), None),
    ("19/08/2024 10:30", D(2024, 8, 19), None),
    ("19/08/24", None, None),
    ("31/02/2024", None, None),
    ("08/19/2024", None, None),
    ("2024-08-19", None, None),
    ("junk", None, None),
    ("", None, None),
    ("19/08/2024\n", D(2024, 8, 19), None),
    ("\t01/08/2024x", D(2024, 8, 1), None),
    ("29/02/2024", D(2024, 2, 29), D(2024, 2, 29)),
    ("123/08/2024", None, None),
    ("19/08/20245", None, None),
    (None, None, None),
]


def test_day_first_readings(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATES], "createtime string")
    got = df.select("createtime", lenient_day_first_date("createtime").alias("lenient"),
                    strict_day_first_timestamp("createtime").alias("strict")).collect()
    for row, (text, lenient, strict) in zip(got, DATES):
        assert row["createtime"] == text
        assert row["lenient"] == lenient, text
        expected_ts = None if strict is None else dt.datetime(strict.year, strict.month, strict.day)
        assert row["strict"] == expected_ts, text


def test_recode_is_exact_and_defaults(spark):
    mapping = {"AAA": "Shop1", "BBB": "Shop2", "CCC": "Shop3"}
    values = ["AAA", "BBB", "CCC", "aaa", " BBB", "DDD", "Shop1", None]
    df = spark.createDataFrame([(v,) for v in values], "shop string")
    got = [r[0] for r in df.select(recode("shop", mapping, "Old")).collect()]
    assert got == ["Shop1", "Shop2", "Shop3", "Old", "Old", "Old", "Old", "Old"]


@pytest.mark.parametrize("raw,key", [
    ("  Zoë  Ñúñez ", "zoe nunez"),
    ("ANNA\tMARIA", "anna maria"),
    ("José", "jose"),
    (None, None),
])
def test_name_key(spark, raw, key):
    df = spark.createDataFrame([(raw,)], "n string")
    assert df.select(name_key("n")).first()[0] == key


def test_contact_keys(spark):
    # Made-up contact details for the test.
    rows = [(" Ann@Example.COM ", "+1 (555) 010-2030"), ("ann at example.com", "555-0102"), (None, None)]
    df = spark.createDataFrame(rows, "email string, phone string")
    got = df.select(email_key("email"), phone_key("phone"), city_key("email")).collect()
    assert got[0][0] == "ann@example.com" and got[0][1] == "5550102030"
    assert got[1][0] is None and got[1][1] is None
    assert got[2][0] is None and got[2][1] is None


def test_near_duplicate_customers_ignore_accents_and_spacing_of_cities(spark, scratch):
    """Made-up customers."""
    from landfall.plans.customers import near_duplicate_customers

    rows = [(1, "Ana  Reis", "São  Paulo"), (2, " ana reis", "sao paulo "), (3, "Ana Reis", "Porto"), (4, None, "Porto")]
    for name in ("customer_history", "customer_landing"):
        spark.createDataFrame(rows, "id long, customername string, city string").write.parquet(f"{scratch}/{name}.parquet")
    assert [tuple(r) for r in near_duplicate_customers(spark, scratch).collect()] == [(1, 2, "ana reis", "sao paulo")]
