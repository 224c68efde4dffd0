"""Equi-joins on a key that may be heavily skewed.

Some keys carry a large share of the fact rows (a walk-in counter account
holds about a tenth of all sales).  A plain shuffle join sends every row of
such a key to one task.  :func:`skew_safe_join` finds the hot keys with a
cheap partial aggregate, spreads each hot key's fact rows over several salt
buckets and replicates that key's dimension rows once per bucket (an
``explode``, not a cross join).  Cold keys keep bucket 0, so one equi-join on
(key, bucket) covers both.  The hot-key table is broadcast; its size is bounded
by construction: at most ``fact rows / rows_per_task`` keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = "_buckets"
_SALT = "_salt"

DEFAULT_ROWS_PER_TASK = 2_000_000
DEFAULT_SAMPLE = 0.01


def hot_keys(fact: DataFrame, key: str, rows_per_task: int, fraction: float = DEFAULT_SAMPLE,
             seed: int = 29) -> DataFrame:
    """Keys estimated to hold more than ``rows_per_task`` fact rows, with their bucket count."""
    keys = fact.select(key)
    if fraction < 1.0:
        keys = keys.sample(withReplacement=False, fraction=fraction, seed=seed)
    estimate = F.col("_n") / F.lit(fraction)
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(estimate > rows_per_task).select(
        key, F.ceil(estimate / F.lit(rows_per_task)).cast("int").alias(_BUCKETS)
    )


def fixed_hot_keys(fact: DataFrame, key: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                   fraction: float = DEFAULT_SAMPLE) -> DataFrame:
    """:func:`hot_keys` evaluated once, as a small local table.

    Both sides of a salted join must see the same hot keys: a key salted on
    the fact side but not replicated on the dimension side would lose its
    matches.  The list holds at most about ``fact rows / rows_per_task`` keys.
    """
    table = hot_keys(fact, key, rows_per_task, fraction)
    return fact.sparkSession.createDataFrame(table.collect(), table.schema)


def skew_safe_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                   fraction: float = DEFAULT_SAMPLE, hot: DataFrame | None = None) -> DataFrame:
    """``fact`` joined to ``dim`` on ``key`` (``inner`` or ``left``), hot keys salted.

    The result has ``fact``'s columns, then ``dim``'s other columns.  Row
    multiplicity is that of the plain join: each fact row meets every dim
    row of its key exactly once, whatever bucket it lands in.  The bucket
    comes from the row's contents, so a task that is run again, with its input
    in another order, deals its rows out as before.  ``hot`` may
    pass a table from :func:`hot_keys` computed once for repeated joins of
    the same fact rows.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    if hot is None:
        hot = fixed_hot_keys(fact, key, rows_per_task, fraction)
    hot = F.broadcast(hot)
    salted_fact = (
        fact.join(hot, key, "left")
        .withColumn(_SALT, F.when(F.col(_BUCKETS).isNull(), F.lit(0))
                    .otherwise(F.pmod(F.xxhash64(*fact.columns), F.col(_BUCKETS)).cast("int")))
        .drop(_BUCKETS)
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_BUCKETS), F.lit(1)) - 1)))
        .drop(_BUCKETS)
    )
    dim_cols = [c for c in dim.columns if c != key]
    if how == "inner":
        return salted_fact.join(salted_dim, [key, _SALT], "inner").select(*fact.columns, *dim_cols)
    # A NULL key matches nothing: those rows skip the shuffle instead of piling
    # into the one partition that NULL hashes to.
    keyed = salted_fact.filter(F.col(key).isNotNull())
    joined = keyed.join(salted_dim, [key, _SALT], "left").select(*fact.columns, *dim_cols)
    unkeyed = fact.filter(F.col(key).isNull()).select(
        *fact.columns, *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in dim_cols]
    )
    return joined.unionByName(unkeyed)


def enrich(fact: DataFrame, dim: DataFrame, key: str, attributes: Sequence[str], how: str = "inner",
           rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Every ``fact`` column followed by ``attributes`` of the matching ``dim`` rows."""
    return skew_safe_join(fact, dim.select(key, *attributes), key, how, rows_per_task)


def without_match(fact: DataFrame, keys: DataFrame, key: str,
                  rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """``fact`` rows whose ``key`` is NULL or absent from ``keys`` (skew-safe anti join)."""
    flags = keys.select(key).distinct().withColumn("_known", F.lit(True))
    joined = skew_safe_join(fact, flags, key, "left", rows_per_task)
    return joined.filter(F.col("_known").isNull()).drop("_known")
