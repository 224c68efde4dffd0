"""A warehouse whose tables change together.

Rows are written into new folders that no reader knows yet.  A release is one small
file that names the folders of every table; it appears at once, and the newest one
says what the warehouse holds.  So readers see all changes of a load or none,
wherever the load stops, and a reader keeps the release it began with.

    <warehouse>/releases/release-0000000007.json  the folders of each table
    <warehouse>/sales_history.parquet/<id>        rows that one load added

Folders are never changed.  What a stopped load wrote is named by no release and
takes space only.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.tables import HadoopFiles, Lake


class ReleaseConflict(RuntimeError):
    """Another load released its changes since this one began."""


class ReleasedLake(Lake):
    """A :class:`Lake` that reads one release and writes the next.

    Its own writes are visible to itself; others see them after :meth:`release`.
    All jobs that take a lake can so run as one change.
    """

    def __init__(self, spark: SparkSession, landing: str, warehouse: str) -> None:
        super().__init__(spark, landing, warehouse)
        self._files = HadoopFiles(spark)
        self.number, self._folders = self._newest()

    def _record(self, number: int) -> str:
        return f"{self.warehouse_root}/releases/release-{number:010d}.json"

    def _newest_number(self) -> int:
        names = [path.rsplit("/", 1)[1] for path in self._files.siblings(f"{self.warehouse_root}/releases/release", "-")]
        return max((int(name[8:-5]) for name in names if name.endswith(".json")), default=0)

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        number, folders = self._newest_number(), {}
        if number:
            for name, folder in self.spark.read.schema("name string, folder string").json(self._record(number)).collect():
                folders.setdefault(name, []).append(folder)
        return number, folders

    def holds(self, name: str) -> bool:
        return name in self._folders

    def table(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """The table in this release, with this lake's own changes; a missing one is empty with ``like``'s schema."""
        if name in self._folders:
            return self.spark.read.format(self.fmt).load([f"{self.table_path(name)}/{f}" for f in self._folders[name]])
        if like is None:
            raise LookupError(f"release {self.number} has no table {name}")
        return self.spark.createDataFrame([], like.schema)

    def _store(self, name: str, df: DataFrame) -> str:
        folder = uuid.uuid4().hex
        df.write.format(self.fmt).save(f"{self.table_path(name)}/{folder}")
        return folder

    def append(self, name: str, df: DataFrame) -> None:
        self._folders[name] = [*self._folders.get(name, []), self._store(name, df)]

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the table; ``df`` may read it, since older folders stay."""
        self._folders[name] = [self._store(name, df)]

    def replace(self, name: str, df: DataFrame) -> None:
        self.overwrite(name, df)

    def update(self, name: str, df: DataFrame) -> None:
        self.overwrite(name, df)

    def release(self) -> int:
        """Show all changes of this lake to readers, as one; returns the release's number."""
        lines = [json.dumps({"name": name, "folder": f}) for name, folders in self._folders.items() for f in folders]
        if self._newest_number() != self.number:
            raise ReleaseConflict(f"release {self.number} is no longer the newest; run the load again")
        try:
            self._files.write_new(self._record(self.number + 1), "\n".join(lines) + "\n")
        except FileExistsError as err:
            raise ReleaseConflict(str(err)) from err
        self.number += 1
        return self.number
