"""Whole-row identity: copies, distinct rows and rows missing from another table.

A row's identity is the value of all its columns; NULL equals NULL and text is
compared exactly.  The rows are packed into one struct column: Spark compares
structs field by field with NULL fields equal, so grouping and joining on that
single key gives NULL-safe whole-row equality as a plain equi-join.  The
aggregate that removes copies hash-partitions on the same key, so the join
that follows reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW = "_row"


_FLOATING = (T.DoubleType, T.FloatType)


def _key_field(name: str, data_type: T.DataType) -> Column:
    column = F.col(f"`{name}`")
    if isinstance(data_type, _FLOATING):
        # Floating values enter the key as their exact text, with -0.0 folded into
        # 0.0 and every NaN alike, as Spark groups them.  A key holding no floating
        # type needs no normalisation in joins, so a join keeps the partitioning of
        # the aggregate before it instead of shuffling the same rows again.
        folded = F.when(column == F.lit(0.0), F.lit(0.0).cast(data_type)).otherwise(column)
        return folded.cast("string").alias(name)
    return column.alias(name)


def row_struct(columns: Sequence[str], schema: T.StructType) -> Column:
    """All given columns as one struct, the NULL-safe row identity.

    Every field is nullable, so rows packed from different sources (a
    computed column that is never NULL, a stored one that may be) have one
    type and join without a cast in the key.
    """
    struct = F.struct(*[_key_field(c, schema[c].dataType) for c in columns])
    fields = []
    for c in columns:
        data_type = schema[c].dataType
        fields.append(T.StructField(c, T.StringType() if isinstance(data_type, _FLOATING) else data_type, True))
    return struct.cast(T.StructType(fields))


def pack(df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``df`` as one identity column ``_row`` plus the ``keep`` columns."""
    cols = list(columns) if columns is not None else list(df.columns)
    return df.select(row_struct(cols, df.schema).alias(ROW), *keep)


def digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """128 bits that stand for the values of a row, as :func:`row_struct` compares them.

    For steps that count or match rows without handing them on: a task then holds and
    sends 16 bytes of a row, however wide it is.
    """
    values = []
    for name in columns if columns is not None else df.columns:
        value = _key_field(name, df.schema[name].dataType)
        values += [value, value.isNull()]  # a hash passes over NULLs, which would let values change columns
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def row_fields(like: T.StructType, columns: Sequence[str] | None = None) -> list[Column]:
    """The packed row's fields as columns with their original types (``like``'s)."""
    names = list(columns) if columns is not None else like.fieldNames()
    out = []
    for name in names:
        field = F.col(f"{ROW}.`{name}`")
        data_type = like[name].dataType
        out.append((field.cast(data_type) if isinstance(data_type, _FLOATING) else field).alias(name))
    return out


def unpack(df: DataFrame, like: T.StructType, *extra: str) -> DataFrame:
    """Inverse of :func:`pack`: the row's columns with ``like``'s types, then ``extra``."""
    names = [f.name for f in df.schema[ROW].dataType.fields]
    return df.select(*row_fields(like, names), *extra)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULL equal to NULL).

    Partial aggregation folds copies before the shuffle, so a row repeated
    millions of times costs one entry per map task, not one hot reducer.
    """
    return unpack(pack(df).distinct(), df.schema)


def union_by_name(top: DataFrame, bottom: DataFrame) -> DataFrame:
    """Stack two tables with the same column names, keeping repeats.

    Columns are aligned by name and ``bottom`` is cast to ``top``'s types;
    missing or extra columns are an error.
    """
    check_same_columns(top, bottom)
    return top.unionByName(cast_like(bottom, top))


def check_same_columns(expected: DataFrame, actual: DataFrame) -> None:
    want = [c.lower() for c in expected.columns]
    got = [c.lower() for c in actual.columns]
    missing = [c for c in want if c not in got]
    extra = [c for c in got if c not in want]
    if missing or extra:
        raise ValueError(f"column mismatch: missing {missing}, extra {extra}")


def cast_like(df: DataFrame, like: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``like``'s column order and types; ``keep`` columns pass through first.

    A cast that changes a non-NULL value (a text that is not a number, a
    fraction cast to an integer) raises instead of silently altering data.
    """
    keep = list(keep)
    check_same_columns(like, df.drop(*keep))
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for field in like.schema.fields:
        src = F.col(f"`{by_lower[field.name.lower()]}`")
        source_type = df.schema[by_lower[field.name.lower()]].dataType
        if source_type == field.dataType:
            out.append(src.alias(field.name))
            continue
        cast = src.cast(field.dataType)
        lossy = src.isNotNull() & (cast.isNull() | (cast.cast(source_type) != src))
        out.append(
            F.when(lossy, F.raise_error(F.concat(F.lit(f"value of {field.name} changes when cast to "
                                                         f"{field.dataType.simpleString()}: "),
                                                   src.cast("string"))))
            .otherwise(cast)
            .alias(field.name)
        )
    return df.select(*keep, *out)


def holds_null(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is NULL."""
    return reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in columns])


def copies(df: DataFrame) -> DataFrame:
    """Each distinct row with its number of occurrences as ``copies``."""
    return unpack(pack(df).groupBy(ROW).agg(F.count(F.lit(1)).alias("copies")), df.schema, "copies")
