"""CSV files whose headers differ: each file's own first line says what its values are.

All files of a dataset are read in one go, with every value as text in the place
where it stands.  A file's header then decides whether the file is taken, and which
column each value belongs to.  No list of files passes through Spark's driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sources.csvfiles import positional_reader, relative_path
from landfall.sources.tables import is_missing_path

_BYTE_ORDER_MARK = "\ufeff"
_BROKEN = "_broken"


def _dated(files: DataFrame, from_date: dt.date | None, to_date: dt.date | None) -> DataFrame:
    """Only files from the dated folders of a range of days; Spark then lists but does not open the others."""
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1)
    if from_date is not None:
        files = files.where(day >= F.lit(from_date.isoformat()))
    if to_date is not None:
        files = files.where(day <= F.lit(to_date.isoformat()))
    return files


def _load(spark: SparkSession, read, root: str, stem: str, empty: str) -> DataFrame:
    """Every feed's and day's files of a dataset; no such file gives an empty table."""
    try:
        return read(f"{root.rstrip('/')}/*/*/{stem}_*.csv")
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], f"{empty}, _metadata struct<file_path: string>")


def delivered_headers(spark: SparkSession, root: str, stem: str, from_date: dt.date | None = None,
                      to_date: dt.date | None = None) -> DataFrame:
    """``file_path, header``: each file's first line as it is, a byte-order mark included.

    Spark does not open files without any byte, so these have no row.
    """
    read = lambda path: spark.read.format("binaryFile").load(path)
    files = _dated(_load(spark, read, root, stem, "content binary"), from_date, to_date)
    line = F.regexp_replace(F.substring_index(F.col("content").cast("string"), "\n", 1), r"\r\z", "")
    return files.select(relative_path(root).alias("file_path"), line.alias("header"))


def header_names(header: Column) -> Column:
    """The column names of a header line, without case and byte-order mark."""
    return F.split(F.lower(F.ltrim(header, F.lit(_BYTE_ORDER_MARK))), ",")


def _places(headers: DataFrame, schema: T.StructType) -> DataFrame:
    """Where each file has each of ``schema``'s columns: worked out once for a file, not for every record."""
    names = header_names(F.col("header"))
    return headers.select("file_path", *[F.array_position(names, f.name.lower()).cast("int").alias(f"_place_{f.name}") for f in schema])


def read_by_header(spark: SparkSession, root: str, stem: str, headers: DataFrame, schema: T.StructType,
                   from_date: dt.date | None = None, to_date: dt.date | None = None) -> DataFrame:
    """Records of the files in ``headers`` with ``schema``'s columns, each value under the name its file gives it.

    ``headers`` has ``file_path`` and ``header``; the names in each header must be
    ``schema``'s, in any order and case.  A record with too few or too many
    values, or one that is not of its column's type, fails the read: it would
    otherwise be lost or altered.  Files that are not in ``headers`` may hold anything.
    """
    text = [T.StructField(f"_c{i}", T.StringType()) for i in range(len(schema))]
    read = positional_reader(spark, T.StructType([*text, T.StructField(_BROKEN, T.StringType())]), _BROKEN).csv
    places = ", ".join(f"{f.name} string" for f in text)
    files = _dated(_load(spark, read, root, stem, f"{places}, {_BROKEN} string"), from_date, to_date)
    values = F.array(*[f.name for f in text])
    whole = F.when(F.col(_BROKEN).isNull(), values).otherwise(
        F.raise_error(F.concat(F.lit("not a record of "), "file_path", F.lit(": "), _BROKEN)))
    records = files.select(relative_path(root).alias("file_path"), *[f.name for f in text], _BROKEN)
    placed = records.join(_places(headers, schema), "file_path").withColumn("_values", whole)
    return placed.select("file_path", *[
        F.element_at("_values", F.col(f"_place_{f.name}")).cast(f.dataType).alias(f.name) for f in schema])


def is_expected(header: Column, schema: T.StructType) -> Column:
    """Whether a header is ``schema``'s names in order, byte for byte; false for NULL."""
    return F.coalesce(header == F.lit(",".join(schema.fieldNames())), F.lit(False))


def has_same_names(header: Column, schema: T.StructType) -> Column:
    """Whether a header has exactly ``schema``'s names, whatever their order and case."""
    expected = sorted(n.lower() for n in schema.fieldNames())
    return F.coalesce(F.array_sort(header_names(header)) == F.array(*map(F.lit, expected)), F.lit(False))
