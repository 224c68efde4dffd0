"""Size checks that guard every explicit broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def parse_bytes(text: str) -> int:
    value = text.strip().lower()
    for unit in sorted(_UNITS, key=len, reverse=True):
        if value.endswith(unit) and value[: -len(unit)].strip().lstrip("-").isdigit():
            return int(value[: -len(unit)]) * _UNITS[unit]
    return int(value)


def broadcast_limit(spark: SparkSession) -> int | None:
    """The session's broadcast threshold in bytes; None when broadcasting is off."""
    limit = parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760"))
    return None if limit < 0 else limit


def _fixed_width(data_type: T.DataType) -> int:
    if isinstance(data_type, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(data_type, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(data_type, (T.ShortType, T.ByteType, T.BooleanType)):
        return 2
    if isinstance(data_type, T.DecimalType):
        return 16
    return 0


def row_bytes(df: DataFrame):
    """Column with the estimated in-memory bytes of each row of ``df``.

    Text and binary columns count their actual bytes; other columns their
    fixed width; each row adds a 16-byte header.
    """
    widths = 16
    variable = []
    for field in df.schema.fields:
        fixed = _fixed_width(field.dataType)
        if fixed:
            widths += fixed
        elif isinstance(field.dataType, (T.StringType, T.BinaryType)):
            variable.append(F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0)))
        else:
            variable.append(F.coalesce(F.octet_length(F.to_json(F.struct(F.col(f"`{field.name}`")))), F.lit(0)))
    size = F.lit(widths)
    for v in variable:
        size = size + v
    return size.cast("long")


def estimated_bytes(df: DataFrame) -> int:
    """In-memory size of ``df``'s rows: one aggregation over the rows themselves."""
    total = df.agg(F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("b")).first()
    return int(total["b"])


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """True when ``df`` measured at run time is within the broadcast limit."""
    if limit is None:
        limit = broadcast_limit(df.sparkSession)
    if limit is None:
        return False
    return estimated_bytes(df) <= limit
