"""Day-first date parsing for the raw ``createtime`` text of sales files.

Two readings are offered:

* the lenient one used by the loads: optional leading white space, then
  ``d/M/yyyy`` (one or two digit day and month, four digit year), then a
  non-digit or the end of the text.  A trailing time is ignored.
* the strict one: the whole text must be ``d/M/yyyy`` and nothing else; the
  result is a midnight timestamp without time zone.

Both give NULL for impossible dates (``31/02/2024``), for any other shape and
for NULL.  Both are plain JVM expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading white space, then day/month/four-digit year, then a non-digit or the end.
LENIENT_PATTERN = r"^\s*(\d{1,2}/\d{1,2}/\d{4})(\D|$)"
# The whole text is day/month/four-digit year; \z also refuses a trailing newline.
STRICT_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"
DAY_FIRST_FORMAT = "d/M/yyyy"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_day_first_date(c: Column | str) -> Column:
    """DATE read day first from the start of the text, or NULL."""
    text = _as_column(c)
    head = F.regexp_extract(text, LENIENT_PATTERN, 1)
    return F.when(head != "", F.try_to_date(head, DAY_FIRST_FORMAT))


def strict_day_first_date(c: Column | str) -> Column:
    """DATE when the whole text is a day-first date, else NULL."""
    text = _as_column(c)
    return F.when(text.rlike(STRICT_PATTERN), F.try_to_date(text, DAY_FIRST_FORMAT))


def strict_day_first_timestamp(c: Column | str) -> Column:
    """Midnight TIMESTAMP_NTZ when the whole text is a day-first date, else NULL."""
    return strict_day_first_date(c).cast("timestamp_ntz")
