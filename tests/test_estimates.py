"""Estimating reports checked against exact answers computed in DuckDB."""

import math

import duckdb
import pytest

from landfall.plans import dashboards
from reference import data_dir


def _distinct_sales(root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sales_history AS SELECT * FROM read_parquet('{root}/sales_history.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, scale):
    root = data_dir(scale)
    got = {(r.createtime, r.shop): r.buyers_est
           for r in dashboards.approx_distinct_buyers_by_shop_day(spark, root).collect()}
    exact = _distinct_sales(root).sql(
        "SELECT createtime, shop, count(DISTINCT id) FROM sales_history GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for day, shop, n in exact:
        est = got[(day, shop)]
        assert (est == 0) == (n == 0)
        assert abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    got = {r.shop: r for r in dashboards.approx_amount_quantiles_by_shop(spark, root).collect()}
    con = _distinct_sales(root)
    rows = con.sql("SELECT shop, list(amount ORDER BY amount) FROM (SELECT DISTINCT * FROM sales_history) "
                   "WHERE amount IS NOT NULL GROUP BY shop").fetchall()
    assert set(got) == {shop for shop, _ in rows}
    for shop, values in rows:
        n = len(values)
        row = got[shop]
        assert row.n_amounts == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
