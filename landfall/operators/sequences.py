"""Previous row and position within a key, in a total order, without hot tasks.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one
task; a key holding a third of all rows would stall the job.  Here rows are
range-partitioned on (key, order) instead, so a large key is split across
several tasks by Spark's sampled range bounds.  Each task computes the
previous row and the position locally; the two facts that cross a partition
boundary are then patched in:

* the previous row of a partition's first row of a key is the last row of the
  nearest earlier non-empty partition when it has the same key (a table of
  one row per partition, broadcast);
* a key's position adds the number of its rows in earlier partitions (a table
  of one row per partition and key, so a key has at most one row per
  partition there).

``order`` must make the order total within a key.

The partition each row landed in is stored with the row (written once to shared
scratch space) before the patches are computed: three branches read it, and a
range exchange executed again could place rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.sources.scratch import materialize

_PID = "_pid"


def ordered_sequence(df: DataFrame, key: str, order: Sequence[str], value: str,
                     previous: str = "previous", position: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` plus ``previous`` (``value`` of the key's previous row) and ``position`` (from 1)."""
    order = list(order)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, key, *order).withColumn(_PID, F.spark_partition_id())
    local = Window.partitionBy(_PID, key).orderBy(*order)
    ranged = materialize(ranged.withColumn("_local_prev", F.lag(value).over(local))
                         .withColumn("_local_pos", F.row_number().over(local)))

    # Last row of every partition, and for each partition the last row of the
    # nearest earlier non-empty one: as many rows as partitions.
    last_row = F.struct(F.col(key).alias("k"), *[F.col(o).alias(f"o{i}") for i, o in enumerate(order)],
                        F.col(value).alias("v"))
    lasts = ranged.groupBy(_PID).agg(F.max(last_row).alias("_last"))
    before = lasts.select(_PID, F.lag("_last").over(Window.orderBy(_PID)).alias("_before"))

    # Rows of a key in earlier partitions: one row per (partition, key).
    counts = ranged.groupBy(_PID, key).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))

    joined = ranged.join(F.broadcast(before), _PID, "left").join(offsets, [_PID, key], "left")
    continues = (F.col("_local_pos") == 1) & F.col("_before.k").eqNullSafe(F.col(key))
    prev = F.when(continues, F.col("_before.v")).otherwise(F.col("_local_prev"))
    return joined.select(*df.columns, prev.alias(previous),
                         (F.col("_local_pos") + F.col("_offset")).cast("long").alias(position))
