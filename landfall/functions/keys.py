"""Normalised matching keys for customer records.

The name key removes accents, which needs Unicode canonical decomposition;
Spark has no built-in for it, so that one step is a vectorised pandas UDF.
Everything else is built-in string functions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _accent_stripper():
    # Built in a closure so the function ships to executors by value and needs
    # nothing but the standard library there.
    def strip(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text):
            if text is None:
                return None
            return "".join(ch for ch in ud.normalize("NFD", text) if not ud.combining(ch))

        return texts.map(one)

    return pandas_udf(strip, T.StringType())


strip_accents = _accent_stripper()
strip_accents.__doc__ = "Canonical decomposition with combining marks dropped; NULL stays NULL."


def _fold(c: Column) -> Column:
    """Case-folded: through upper case, so that a sharp s and a double s are equal."""
    return F.lower(F.upper(c))


def name_key(c: Column | str) -> Column:
    """Accents removed, case-folded, trimmed, inner white-space runs made one space."""
    column = F.col(c) if isinstance(c, str) else c
    folded = _fold(strip_accents(column))
    return F.trim(F.regexp_replace(folded, r"\s+", " "))


def city_key(c: Column | str) -> Column:
    """Trimmed and case-folded."""
    column = F.col(c) if isinstance(c, str) else c
    return _fold(F.trim(column))


def email_key(c: Column | str) -> Column:
    """Trimmed, lower-cased address; NULL unless it contains '@'."""
    column = F.col(c) if isinstance(c, str) else c
    key = F.lower(F.trim(column))
    return F.when(key.contains("@"), key)


def phone_key(c: Column | str, digits: int = 10) -> Column:
    """Last ``digits`` digits of the number; NULL when it has fewer digits."""
    column = F.col(c) if isinstance(c, str) else c
    only_digits = F.regexp_replace(column, r"[^0-9]", "")
    return F.when(F.length(only_digits) >= digits, F.substring(only_digits, -digits, digits))
