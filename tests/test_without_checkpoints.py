"""Jobs stay correct in a session without a checkpoint folder (its warehouse folder holds intermediate results)."""

import pytest

from landfall.plans import customers, loading
from reference import compare, data_dir, duckdb_rows

JOBS = [
    ("daily_load", loading.daily_load, loading.DAILY_LOAD_SQL),
    ("new_sales_rows_equality", loading.new_sales_rows_equality, loading.NEW_SALES_ROWS_EQUALITY_SQL),
    ("backfill_drops", loading.backfill_drops, loading.BACKFILL_DROPS_SQL),
    ("customer_versions_timeline", customers.customer_versions_timeline, customers.CUSTOMER_VERSIONS_TIMELINE_SQL),
    ("customer_identity_clusters", customers.customer_identity_clusters,
     customers.CUSTOMER_IDENTITY_CLUSTERS_SQL),
]


@pytest.fixture()
def no_checkpoints(monkeypatch):
    import landfall.sources.scratch as scratch

    monkeypatch.setattr(scratch, "checkpoint_dir", lambda spark: None)


@pytest.mark.parametrize("name,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_without_checkpoint_folder(spark, no_checkpoints, name, fn, sql):
    root = data_dir("sf0.01")
    df = fn(spark, root)
    cols, ref = duckdb_rows(sql, root)
    assert df.columns == list(cols)
    diff = compare([tuple(r) for r in df.collect()], ref)
    assert diff is None, diff
