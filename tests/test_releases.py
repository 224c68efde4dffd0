"""Loads that readers see as a whole or not at all."""

import pytest

from landfall.plans.releasing import load_and_release, load_steps
from landfall.plans.staging import CUSTOMER_HISTORY, MART, SALES_HISTORY
from landfall.sources.releases import ReleaseConflict, ReleasedLake
from reference import data_dir

TABLES = (SALES_HISTORY, CUSTOMER_HISTORY, MART)


def _seen(lake):
    return tuple(lake.table(name).count() if lake.holds(name) else None for name in TABLES)


def test_a_stopped_load_shows_nothing_and_a_rerun_all(spark, scratch):
    root = data_dir("sf0.001")
    first = ReleasedLake(spark, root, scratch)
    for name in (SALES_HISTORY, CUSTOMER_HISTORY):
        first.append(name, spark.read.parquet(f"{root}/{name}.parquet"))
    first.release()
    given = _seen(first)
    for step in load_steps(ReleasedLake(spark, root, scratch)):
        if step == "mart":  # stopped before the release
            break
    assert _seen(ReleasedLake(spark, root, scratch)) == given
    load_and_release(spark, root, scratch)
    after = ReleasedLake(spark, root, scratch)
    sales, customers, mart = _seen(after)
    assert after.number == 2 and sales > given[0] and customers >= given[1]
    assert mart == after.table(SALES_HISTORY).join(after.table(CUSTOMER_HISTORY), "id").count() > 0
    load_and_release(spark, root, scratch)  # the same day again
    assert _seen(ReleasedLake(spark, root, scratch)) == (sales, customers, mart)


def test_a_reader_keeps_its_release(spark, scratch):
    writer = ReleasedLake(spark, scratch, scratch)
    writer.append("t", spark.range(3))
    writer.release()
    reader, late = (ReleasedLake(spark, scratch, scratch) for _ in range(2))
    begun = reader.table("t")
    writer.overwrite("t", writer.table("t").unionAll(spark.range(4)))
    writer.append("other", spark.range(1))
    writer.release()
    assert begun.count() == reader.table("t").count() == 3 and not reader.holds("other")
    assert ReleasedLake(spark, scratch, scratch).table("t").count() == 7
    late.append("t", spark.range(1))
    with pytest.raises(ReleaseConflict):
        late.release()
    assert ReleasedLake(spark, scratch, scratch).table("t").count() == 7
