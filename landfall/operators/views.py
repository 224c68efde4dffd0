"""SQL over named DataFrames, and a bounded preview."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The result of a query that uses each of ``tables`` under its name.

    The names are known to this query only: views of the same names in the session
    stay as they are, and nothing is left behind.  The query may have ``WITH``
    clauses of its own.
    """
    views = {name: f"query_{uuid.uuid4().hex}" for name in tables}
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        named = ", ".join(f"`{name.replace('`', '``')}` AS (SELECT * FROM {view})" for name, view in views.items())
        query = text.strip().rstrip(";")
        return spark.sql(f"WITH {named} (\n{query}\n)" if named else query)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 1 as ``pos``.

    Without an order the rows are any ``n`` rows, as ``show()`` gives.  With
    one, Spark takes the top ``n`` of each partition and merges them, so only
    ``n`` rows per partition move.
    """
    if not order_by:
        top = df.limit(n)
        return top.select(F.row_number().over(Window.orderBy(F.monotonically_increasing_id()))
                          .cast("int").alias("pos"), *df.columns)
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    top = df.orderBy(*order).limit(n)
    # The numbering window runs over the n rows already taken.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *df.columns)
