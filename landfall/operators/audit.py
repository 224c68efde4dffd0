"""Duplicate verdicts: total rows against distinct rows, per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.rows import ROW, digest

AUDIT_COLUMNS = ["total_rows", "distinct_rows", "duplicate_rows", "has_duplicates"]


def duplicate_audit(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group: total_rows, distinct_rows, duplicate_rows, has_duplicates.

    Rows are compared on every column not in ``by``, NULL equal to NULL.  Two
    aggregations with partial aggregation; copies of a row fold map-side, where a
    task keeps their digests only.
    """
    by = list(by)
    columns = [c for c in df.columns if c not in set(by)]
    per_row = df.select(digest(df, columns).alias(ROW), *by).groupBy(*by, ROW).agg(F.count(F.lit(1)).alias("n"))
    grouped = per_row.groupBy(*by) if by else per_row.groupBy()
    out = grouped.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )
    return finish_audit(out)


def finish_audit(df: DataFrame) -> DataFrame:
    """Add duplicate_rows and has_duplicates to total_rows and distinct_rows."""
    dup = (F.col("total_rows") - F.col("distinct_rows")).cast("long")
    return df.withColumn("duplicate_rows", dup).withColumn("has_duplicates", dup > 0)
