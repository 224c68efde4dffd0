"""Memory that rows take on their way to Python workers and in them."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

#: Rows in a batch of texts.  Spark's own 10,000 can be tens of megabytes, which executors keep outside the heap.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

Batch = TypeVar("Batch")
Kept = TypeVar("Kept")

_kept: dict[Hashable, object] = {}

#: Gives what the C library keeps of freed memory back to the system; only some libraries have it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: None)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that are planned and run inside send Python workers at most ``BATCH_ROWS`` rows at once.

    The session's own setting holds again afterwards; a smaller one is kept.
    """
    before = spark.conf.get(_BATCH_SETTING, None)
    given = int(before or 0)
    spark.conf.set(_BATCH_SETTING, str(min(given, BATCH_ROWS) if given > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, before)


def give_back() -> None:
    """Give memory that Arrow and the C library keep for reuse back to the system."""
    pa.default_memory_pool().release_unused()
    _trim(0)


def keep(name: Hashable, make: Callable[[], Kept]) -> Kept:
    """What ``make`` returns, kept by the worker for further tasks of steps that use it."""
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def batch_by_batch(batches: Iterable[Batch], rows: int | None = None, uses_kept: bool = False) -> Iterator[Batch]:
    """The batches as they come, giving the memory of each back to the system before the next.

    Workers stay alive between tasks; what Arrow and the C library keep for reuse
    would count against the executor all that time.  With ``rows``, record batches
    are handed on in parts of at most so many rows.

    A step that does not use what :func:`keep` holds has it dropped before its first
    batch, together with what the task before left.
    """
    if not uses_kept:
        _kept.clear()
    give_back()
    for batch in batches:
        for start in range(0, len(batch), rows) if rows and len(batch) > rows else [None]:
            yield batch if start is None else batch.slice(start, rows)
            give_back()
        del batch
        give_back()
