"""Every job against its reference SQL in DuckDB, on the regular and the odd tables."""

import pytest

from landfall.plans import analyses, corrections, customers, dashboards, drops, history, loading, mart, quality, reports, staging, star
from reference import compare, data_dir, duckdb_rows

MODULES = [staging, loading, mart, customers, history, drops, quality, dashboards, corrections, reports, star, analyses]


def _cases():
    cases = []
    for module in MODULES:
        for name in sorted(vars(module)):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = name[:-4].lower()
            if callable(getattr(module, job, None)):
                cases.append((job, getattr(module, job), getattr(module, name)))
    cases.append(("publish_mart_incremental", mart.publish_mart_incremental, loading.DAILY_LOAD_SQL))
    return cases


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, scale, job, fn, sql):
    root = data_dir(scale)
    df = fn(spark, root)
    cols, ref = duckdb_rows(sql, root)
    assert df.columns == list(cols)
    diff = compare([tuple(r) for r in df.collect()], ref)
    assert diff is None, diff


def test_every_job_has_a_case():
    assert len(CASES) >= 50
