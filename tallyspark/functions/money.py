"""Exact money arithmetic.

Amounts arrive as doubles holding two decimals. They are cast to a wide decimal
before summing, so totals are exact and independent of summation order, and
rounded half up at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Working precision for sums of money.
WIDE = "decimal(28,6)"
#: Reporting precision of bridges.
MONEY2 = "decimal(18,2)"


def money(col) -> Column:
    """A money column in the wide working decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(WIDE)


def money2(col) -> Column:
    """Round half up to cents, as ``decimal(18,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast(WIDE), 2).cast(MONEY2)


def eq_null_safe(left: str, right: str, a, b) -> Column:
    return F.col(f"{a}.{left}").eqNullSafe(F.col(f"{b}.{right}"))
