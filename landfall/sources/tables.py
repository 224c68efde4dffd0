"""Where tables live and how they are read, appended and replaced.

A :class:`Lake` has a landing root, holding the delivered records
(``sales_landing``, ``customer_landing``, ``drop_files``, ``shop_codes``), and
a warehouse root holding the history and reporting tables.  Each table is
``<root>/<name>.parquet`` (a Parquet file or a folder of Parquet parts) unless
another format is given.  When no warehouse root is given the landing root is
read as the warehouse too, read-only: jobs then compute their results without
publishing them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.scratch import materialize


class ReadOnlyWarehouse(RuntimeError):
    """A job tried to write while its lake has no writable warehouse."""


@dataclass(frozen=True)
class Source:
    """A table by format and reader options, wherever they say it is."""

    fmt: str
    options: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.fmt).options(**self.options).load(self.path)


class Lake:
    def __init__(self, spark: SparkSession, landing: str, warehouse: str | None = None,
                 fmt: str = "parquet", suffix: str = ".parquet",
                 partitioning: dict[str, list[str]] | None = None) -> None:
        self.spark = spark
        # Columns each written table is partitioned by, e.g. {"sales_history": ["createtime"]};
        # loads then prune a history partitioned by sale date to the batch's dates.
        self.partitioning = dict(partitioning or {})
        self.landing_root = landing.rstrip("/")
        self.warehouse_root = (warehouse or landing).rstrip("/")
        self.writable = warehouse is not None
        self.fmt = fmt
        self.suffix = suffix

    # locations -------------------------------------------------------------
    def landing_path(self, name: str) -> str:
        return f"{self.landing_root}/{name}{self.suffix}"

    def table_path(self, name: str) -> str:
        return f"{self.warehouse_root}/{name}{self.suffix}"

    # reads -----------------------------------------------------------------
    def landing(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.landing_path(name))

    def table(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """A warehouse table; a missing one is empty with ``like``'s schema.

        Any read error other than a missing path is raised.  A replacement that
        was stopped between its two renames is finished first.
        """
        self._finish_replacement(name)
        try:
            return self.spark.read.format(self.fmt).load(self.table_path(name))
        except AnalysisException as err:
            if like is None or not is_missing_path(err):
                raise
            return self.spark.createDataFrame([], like.schema)

    def find(self, table: str | Source) -> DataFrame:
        """A table by warehouse name, by name in the session's catalog, or by format and options.

        The warehouse's own tables come first; other names, with or without catalog
        and schema, are the catalog's.
        """
        if isinstance(table, Source):
            return table.read(self.spark)
        own = table.replace("_", "").isalnum() and self.holds(table)
        return self.table(table) if own else self.spark.table(table)

    def holds(self, name: str) -> bool:
        """Whether the warehouse has the table, with or without rows."""
        self._finish_replacement(name)
        return HadoopFiles(self.spark).exists(self.table_path(name))

    # writes ----------------------------------------------------------------
    def _require_writable(self) -> None:
        if not self.writable:
            raise ReadOnlyWarehouse("this lake has no writable warehouse root")

    def _finish_replacement(self, name: str) -> None:
        """Put the new contents in place where a stopped :meth:`replace` had moved the old ones away."""
        target, files = self.table_path(name), HadoopFiles(self.spark)
        if not self.writable:
            return
        for ready in files.siblings(target, ".ready-"):
            self._move_partitions(ready, target)
        if files.exists(target):
            return
        for moved in files.siblings(target, ".previous-"):
            staged = moved.replace(".previous-", ".new-")
            if files.exists(staged):
                files.rename(staged, target)
                return

    def _writer(self, name: str, df: DataFrame):
        """A writer keeping the table's layout: configured partitioning, else the one on disk."""
        writer = df.write.format(self.fmt)
        columns = self.partitioning.get(name)
        if columns is None:
            columns = HadoopFiles(self.spark).partition_columns(self.table_path(name))
        return writer.partitionBy(*columns) if columns else writer

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a warehouse table, creating it when missing."""
        self._require_writable()
        self._finish_replacement(name)
        self._writer(name, df).mode("append").save(self.table_path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table derived from other tables (a mart, a staged batch).

        Spark's overwrite mode; refused when ``df`` reads the table itself, as
        such a table must go through :meth:`replace`.  A failed overwrite of a
        derived table is repaired by running its job again.
        """
        self._require_writable()
        refuse_own_input(df, self.table_path(name))
        self._writer(name, df).mode("overwrite").save(self.table_path(name))

    def replace(self, name: str, df: DataFrame) -> str | None:
        """Replace a table's contents without ever exposing a partial table.

        For tables rebuilt from themselves (a compacted history, a merged
        version table).  The new contents are written to a fresh folder first.  Only when that
        write has succeeded is the table path switched to it by two renames;
        the previous contents are kept beside it and their location returned
        (None for a new table).  A failure at any point leaves either the old or
        the new table whole; stopped between the renames, the next read or write
        of the table finishes the switch.
        """
        self._require_writable()
        self._finish_replacement(name)
        target = self.table_path(name)
        token = uuid.uuid4().hex[:12]
        staging = f"{target}.new-{token}"
        self._writer(name, df).mode("errorifexists").save(staging)
        fs = HadoopFiles(self.spark)
        previous = None
        if fs.exists(target):
            previous = f"{target}.previous-{token}"
            fs.rename(target, previous)
        try:
            fs.rename(staging, target)
        except Exception:
            if previous is not None:
                fs.rename(previous, target)
            raise
        return previous


    def update(self, name: str, df: DataFrame) -> None:
        """:meth:`replace` that leaves the partitions alone whose rows stay the same.

        For tables partitioned by one column; others are replaced whole.  The new
        contents of all partitions that change are written first, then each changes
        places with the old one.  Stopped in between, the next read or write of the
        table moves the rest, so a partition is always whole.  The old ones are kept
        beside the table.
        """
        self._require_writable()
        self._finish_replacement(name)
        target, files = self.table_path(name), HadoopFiles(self.spark)
        columns = files.partition_columns(target)
        if len(columns) != 1 or self.partitioning.get(name, columns) != columns:
            self.replace(name, df)
            return
        df, column = materialize(df), columns[0]
        before, after = _contents(self.table(name).select(*df.columns), column), _contents(df, column)
        changed = materialize(before.join(after, before[column].eqNullSafe(after[column]), "full").where(
            ~before["contents"].eqNullSafe(after["contents"])).select(
            F.coalesce(before[column], after[column]).alias(column), after["contents"].isNull().alias("empty")))
        if changed.isEmpty():
            return
        staging = f"{target}.new-{uuid.uuid4().hex[:12]}"
        rows = df.join(F.broadcast(changed), df[column].eqNullSafe(changed[column]), "left_semi")
        rows.write.format(self.fmt).partitionBy(column).save(staging)
        for value, in changed.where("empty").select(F.col(column).cast("string")).collect():
            files.make_folder(f"{staging}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}")
        files.rename(staging, staging.replace(".new-", ".ready-"))
        self._finish_replacement(name)

    def _move_partitions(self, ready: str, target: str) -> None:
        """Put finished partitions in place of the table's own, which move beside it."""
        files, previous = HadoopFiles(self.spark), ready.replace(".ready-", ".previous-")
        files.make_folder(previous)
        for name in files.folders(ready):
            if files.exists(f"{target}/{name}"):
                files.rename(f"{target}/{name}", f"{previous}/{name}")
            files.rename(f"{ready}/{name}", f"{target}/{name}")
        files.rename(ready, ready.replace(".ready-", ".moved-"))


def _contents(df: DataFrame, column: str) -> DataFrame:
    """Number and digest of the rows in each partition of ``column``."""
    row = F.xxhash64(*[c for c in df.columns if c != column])
    digest = F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.sum(F.xxhash64(row).cast("decimal(38,0)")))
    return df.groupBy(column).agg(digest.alias("contents"))


def is_missing_path(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = condition() if callable(condition) else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def refuse_own_input(df: DataFrame, target: str) -> None:
    """Refuse to overwrite or append into a folder ``df`` itself reads."""
    files = HadoopFiles(df.sparkSession)
    own = files.qualified(target)
    for path in map(files.qualified, df.inputFiles()):
        if path == own or path.startswith(own + "/"):
            raise ValueError(f"refusing to write to {target}: it is one of the job's own inputs")


class HadoopFiles:
    """File operations through the session's Hadoop file system (any scheme)."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """The one full name of a path: with scheme, without ``..`` or a trailing slash."""
        p, fs = self._fs(path)
        full = fs.makeQualified(p).toUri()
        return self._jvm.org.apache.hadoop.fs.Path(full.normalize()).toString()

    def siblings(self, path: str, suffix: str) -> list[str]:
        """Names beside ``path`` that continue it with ``suffix``."""
        p, fs = self._fs(path)
        if not fs.exists(p.getParent()):
            return []
        return sorted(s.getPath().toString() for s in fs.listStatus(p.getParent())
                      if s.getPath().getName().startswith(p.getName() + suffix))

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def partition_columns(self, path: str) -> list[str]:
        """Partition columns of a folder laid out as ``col=value/`` directories (none if flat)."""
        columns: list[str] = []
        p, fs = self._fs(path)
        if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
            return columns
        current = p
        while True:
            children = [c for c in fs.listStatus(current) if c.isDirectory()
                        and "=" in c.getPath().getName() and not c.getPath().getName().startswith(("_", "."))]
            if not children:
                return columns
            columns.append(children[0].getPath().getName().split("=", 1)[0])
            current = children[0].getPath()

    def folders(self, path: str) -> list[str]:
        """Names of the partition folders in a folder."""
        p, fs = self._fs(path)
        return sorted(c.getPath().getName() for c in fs.listStatus(p) if c.isDirectory() and "=" in c.getPath().getName())

    def make_folder(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)

    def write_new(self, path: str, text: str) -> None:
        """A file that is there with all its text or not at all; an existing one stays and is an error."""
        ready = f"{path}.{uuid.uuid4().hex}"
        p, fs = self._fs(ready)
        out = fs.create(p, False)
        out.write(bytearray(text.encode()))
        out.close()
        if self.exists(path):
            raise FileExistsError(path)
        self.rename(ready, path)

    def rename(self, src: str, dst: str) -> None:
        s, fs = self._fs(src)
        d, _ = self._fs(dst)
        if not fs.rename(s, d):
            raise OSError(f"could not rename {src} to {dst}")
