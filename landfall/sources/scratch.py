"""Shared scratch space and lineage cuts.

Intermediate results that several steps read, or that must not change while
a job writes its outputs, are written once as Parquet tables into the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared storage on a
cluster, so a lost executor does not lose the data.  A session without one uses
its warehouse folder.  Nothing here changes session settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when it has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or None


def scratch_root(spark: SparkSession) -> str:
    """A new name in shared storage for files that a job writes for itself."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/landfall-scratch/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once and cut its lineage.

    The rows are written as a Parquet table and read back: one pass over the
    plan (an eager ``checkpoint()`` of an unpersisted DataFrame computes it
    twice), storage that survives executor loss, and file statistics the
    planner can size joins with.
    """
    path = scratch_root(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measured(df: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` that also returns the rows' estimated in-memory bytes.

    The size is observed while the rows are written, so measuring costs no
    extra pass.
    """
    from landfall.operators.sizing import row_bytes

    observation = Observation(f"size-{uuid.uuid4().hex[:8]}")
    written = materialize(df.observe(observation, F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("bytes")))
    return written, int(observation.get["bytes"])


def materialize_by(df: DataFrame, column: str) -> DataFrame:
    """:func:`materialize`, laid out in folders by ``column`` so filters on it prune.

    Rows of one value are gathered before they are written, and a value with
    very many rows is split over several tasks.
    """
    path = scratch_root(df.sparkSession)
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
