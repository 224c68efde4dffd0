"""Value recoding with a fixed mapping and a default label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shop code -> shop label used when staging sales; any other code, NULL included, is "Old".
SHOP_LABELS = {"AAA": "Shop1", "BBB": "Shop2", "CCC": "Shop3"}
SHOP_DEFAULT = "Old"


def recode(c: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """CASE expression mapping exact values (case and spaces matter) to labels.

    Values missing from ``mapping`` and NULL get ``default``.
    """
    column = F.col(c) if isinstance(c, str) else c
    if not mapping:
        return F.lit(default)
    expr = None
    for code, label in mapping.items():
        cond = column == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
