"""Rows of a batch that a history table does not hold yet.

Two equalities are offered.  NULL-safe equality (the default) recognises a
stored row that holds a NULL.  Plain equality reproduces a SQL ``=`` anti
join on all columns: a row holding any NULL never matches and is always
reported new.

Plan: the batch and history are both reduced to distinct rows, so the join sees
unique keys on both sides and no hot key.  When the batch, measured at run time,
fits the session's broadcast limit, the history is semi-joined against the
broadcast batch (a scan of history with no shuffle) and only the few matching
rows take part in the final anti join.  Otherwise both sides are anti-joined on
128-bit digests of their rows: the batch is shuffled once, and of the history
only the digests, so its width does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.rows import ROW, digest, holds_null, pack, row_struct, unpack
from landfall.operators.sizing import broadcast_limit
from landfall.sources.scratch import materialize, materialize_measured

_DIGEST = "_digest"
# Most distinct values of the pruning column listed into the history filter.
MAX_PRUNE_VALUES = 10_000


def shares_value(rows: DataFrame, column: str) -> Column:
    """Whether a table's ``column`` holds a value that occurs in the packed ``rows``; never NULL.

    The distinct values (NULL included) become a literal condition, which Spark
    turns into partition pruning on a table partitioned by ``column`` and into
    row-group skipping otherwise.  More than ``MAX_PRUNE_VALUES`` distinct
    values become the range that they span.
    """
    values = rows.select(F.col(f"{ROW}.`{column}`").alias("v")).distinct()
    # One job lists the values; reading one past the bound tells whether there are too many.
    listed = [r["v"] for r in values.limit(MAX_PRUNE_VALUES + 1).collect()]
    own = F.col(f"`{column}`")
    if len(listed) > MAX_PRUNE_VALUES:
        low, high = values.agg(F.min("v"), F.max("v")).first()
        return own.isNull() | own.between(low, high)
    present = [v for v in listed if v is not None]
    cond = own.isNotNull() & own.isin(present) if present else F.lit(False)
    return cond | own.isNull() if len(present) < len(listed) else cond


def prune_to_batch(history: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """History rows whose ``column`` value occurs in the packed batch ``rows``.

    Equal rows have equal values in every column, so dropping history rows
    with other values cannot change which batch rows are new.
    """
    return history.filter(shares_value(rows, column))


def stored_matches(batch_rows: DataFrame, history: DataFrame, columns: Sequence[str],
                   batch_is_small: bool) -> DataFrame:
    """Distinct packed history rows equal to some packed batch row."""
    hist = pack(history, columns)
    if batch_is_small:
        return hist.join(F.broadcast(batch_rows.select(ROW)), ROW, "left_semi").distinct()
    return hist.distinct()


def rows_not_in(batch: DataFrame, history: DataFrame, *, null_safe: bool = True,
                keep: Sequence[str] = (), least: str | None = None, small_batch: bool | None = None,
                prune_on: str | None = None) -> DataFrame:
    """Distinct rows of ``batch`` (ignoring ``keep`` columns) that equal no ``history`` row.

    ``keep`` columns (for example a drop date) travel with each row and are
    part of its distinctness, not of the comparison.  ``least`` names a column that
    is part of neither: each distinct row comes with the least value among its copies.
    ``small_batch`` skips the run-time size check when the caller already knows the answer.
    ``prune_on`` names a column (a sale date) by which history is first cut
    down to the batch's values, see :func:`prune_to_batch`.

    A batch of unknown size is written as it is before it is measured, and the
    result is written too, so neither the batch nor the history is computed twice
    by the steps that use the new rows.
    """
    extra = [*keep, least] if least else list(keep)
    columns = [c for c in batch.columns if c not in extra]
    leasts = [F.min(least).alias(least)] if least else []
    if small_batch is None:
        batch, size = materialize_measured(batch)
        limit = broadcast_limit(batch.sparkSession)
        small_batch = limit is not None and size <= limit
    history = history.select(*columns)
    if not null_safe:
        history = history.filter(~holds_null(columns))  # a row holding a NULL equals no other
    if prune_on is not None:
        history = prune_to_batch(history, pack(batch, [prune_on]), prune_on)
    if small_batch:
        rows = pack(batch, columns, keep=extra)
        rows = rows.groupBy(ROW, *keep).agg(*leasts) if least else rows.distinct()
        new = rows.join(stored_matches(rows, history, columns, True), ROW, "left_anti")
    else:
        rows = batch.select(digest(batch, columns).alias(_DIGEST), row_struct(columns, batch.schema).alias(ROW), *extra)
        rows = rows.groupBy(_DIGEST, *keep).agg(F.first(ROW).alias(ROW), *leasts)
        stored = history.select(digest(history, columns).alias(_DIGEST)).distinct()
        new = rows.join(stored, _DIGEST, "left_anti")
    return materialize(unpack(new, batch.schema, *extra))


def without_rows(table: DataFrame, gone: DataFrame, prune_on: str) -> DataFrame:
    """``table`` without any copy of the rows that ``gone`` holds, NULL equal to NULL.

    Only rows whose ``prune_on`` value (a sale date) occurs in ``gone`` are compared;
    the others pass with no shuffle.
    """
    gone, size = materialize_measured(pack(gone, table.columns))
    limit = broadcast_limit(table.sparkSession)
    compared = shares_value(gone, prune_on)
    gone = F.broadcast(gone) if limit is not None and size <= limit else gone
    staying = unpack(pack(table.filter(compared)).join(gone, ROW, "left_anti"), table.schema)
    return table.filter(~compared).unionByName(staying)


def flag_stored(rows: DataFrame, history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Packed ``rows`` (with a ``_row`` column) plus boolean ``stored``.

    ``stored`` is true when some history row equals the row (NULL-safe).  The
    history side is distinct, so the left join never multiplies rows.
    """
    matches = stored_matches(rows, history, columns, False).withColumn("stored", F.lit(True))
    return rows.join(matches, ROW, "left").withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))
