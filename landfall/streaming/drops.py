"""Continuous loading of landed drop files.

The source is a folder of landing-record files (the landing tables' layout);
each new file is picked up once and progress is kept in the checkpoint
folder, so a restart after a stop neither repeats nor loses a file.

History loads use ``foreachBatch``: each micro-batch is staged, reduced to
distinct rows, compared with the history as stored at that moment and only
rows it lacks are appended.  Because the append is decided by content, a
micro-batch replayed after a failure, a record repeated in a later file and a
re-delivered file all add nothing.

Shop totals use Spark's own streaming state: a deduplication over the whole
staged row, then an aggregation per sale date and shop with no watermark, so
late sales update their own (earlier) day and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.newrows import rows_not_in
from landfall.operators.rows import cast_like
from landfall.plans.loading import CUSTOMERS, SALES, Dataset
from landfall.plans.staging import stage_sales
from landfall.sources.csvfiles import CUSTOMER_FILE_SCHEMA, SALES_FILE_SCHEMA
from landfall.sources.tables import Lake

_BOOKKEEPING = [
    T.StructField("file_path", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("drop_date", T.DateType()),
]
SALES_LANDING_SCHEMA = T.StructType(_BOOKKEEPING + list(SALES_FILE_SCHEMA.fields))
CUSTOMER_LANDING_SCHEMA = T.StructType(_BOOKKEEPING + list(CUSTOMER_FILE_SCHEMA.fields))

TOTALS = "shop_daily_totals"


def landing_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 1,
                   fmt: str = "parquet") -> DataFrame:
    """New files of a landing folder as a stream, oldest first, ``files_per_batch`` at a time."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False)
            .option("maxFileAge", "36500d")
            .load(source))


def _start(stream: DataFrame, checkpoint: str, handler, available_now: bool, mode: str = "append"):
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_batch_into_history(lake: Lake, dataset: Dataset, records: DataFrame) -> int:
    """Append the batch's distinct staged rows the history lacks; returns how many."""
    staged = dataset.stage(records)
    history = lake.table(dataset.history, like=staged)
    new = rows_not_in(cast_like(staged, history), history, prune_on=dataset.date_column).select(*staged.columns)
    n = new.count()
    if n:
        lake.append(dataset.history, new)
    return n


def stream_into_history(spark: SparkSession, dataset: Dataset, source: str, warehouse: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start loading ``dataset`` files landing in ``source`` into ``warehouse``'s history."""
    schema = SALES_LANDING_SCHEMA if dataset.name == "sales" else CUSTOMER_LANDING_SCHEMA
    lake = Lake(spark, warehouse, warehouse)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_batch_into_history(lake, dataset, batch)

    return _start(landing_stream(spark, source, schema, files_per_batch), checkpoint, handle, available_now)


def stream_sales_drops_to_history(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                                  files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Load sales files continuously into sales_history, each new staged row exactly once."""
    return stream_into_history(spark, SALES, source, warehouse, checkpoint, files_per_batch, available_now)


def stream_customer_drops_to_history(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Load customer files continuously into customer_history, each new record exactly once."""
    return stream_into_history(spark, CUSTOMERS, source, warehouse, checkpoint, files_per_batch, available_now)


def shop_daily_totals(staged: DataFrame) -> DataFrame:
    """Per sale date and shop: distinct staged rows and the exact sum of their amounts."""
    return staged.dropDuplicates().groupBy("createtime", "shop").agg(
        F.count(F.lit(1)).cast("long").alias("n_sales"),
        F.sum(F.col("amount").cast("decimal(38,10)")).cast("double").alias("total_amount"))


def stream_shop_daily_totals(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                             files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep ``shop_daily_totals`` in ``warehouse`` up to date as sales files land.

    Each distinct staged row counts once over the whole stream (the dedup
    state is kept in the checkpoint), late rows update their own day, and a
    restart resumes from the checkpoint without counting anything twice.
    After every micro-batch the table is rewritten from the full state.
    """
    lake = Lake(spark, warehouse, warehouse)
    staged = stage_sales(landing_stream(spark, source, SALES_LANDING_SCHEMA, files_per_batch))

    def handle(totals: DataFrame, batch_id: int) -> None:
        totals.write.mode("overwrite").format(lake.fmt).save(lake.table_path(TOTALS))

    return _start(shop_daily_totals(staged), checkpoint, handle, available_now, mode="complete")
