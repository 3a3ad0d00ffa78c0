"""Column helpers for the warehouse dialect.

All helpers return Spark ``Column`` expressions built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation.
They encode the dialect rules the warehouse relies on:

* blank-padded ``CHAR`` flags compare equal after trailing blanks are removed;
* a NULL condition is false;
* ``ROUND`` rounds half away from zero (Spark ``round`` does the same).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of a blank-padded enabled flag that mean "yes", compared after
# trimming and upper-casing.
ENABLED_VALUES = ("Y", "YES", "1", "TRUE")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_true(cond: Column) -> Column:
    """Three-valued condition collapsed to two: NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def enabled_flag(c: str | Column, values: Iterable[str] = ENABLED_VALUES) -> Column:
    """True when the trimmed, upper-cased flag is one of ``values``; NULL is false."""
    return is_true(F.upper(F.trim(col(c))).isin(list(values)))


def empty_to_null(c: str | Column) -> Column:
    """Empty strings become NULL, as the source dialect stores them."""
    cc = col(c)
    return F.when(cc == F.lit(""), F.lit(None).cast("string")).otherwise(cc)


def year_fraction(start: str | Column, end: str | Column, basis: str | Column) -> Column:
    """Residual years between two dates under a day-count basis.

    ``ACT/360``: days / 360; ``30/360``: (360 dy + 30 dm + dd) / 360 with day 31
    read as 30; anything else, including NULL, ``ACT/365``.
    """
    s, e, b = col(start), col(end), col(basis)
    days = F.datediff(e, s).cast("double")
    d1 = F.least(F.dayofmonth(s), F.lit(30))
    d2 = F.least(F.dayofmonth(e), F.lit(30))
    thirty = (
        F.lit(360) * (F.year(e) - F.year(s))
        + F.lit(30) * (F.month(e) - F.month(s))
        + (d2 - d1)
    ).cast("double") / F.lit(360.0)
    return (
        F.when(b == "ACT/360", days / F.lit(360.0))
        .when(b == "30/360", thirty)
        .otherwise(days / F.lit(365.0))
    )


def quarter_end(d: str | Column) -> Column:
    """Last day of the calendar quarter containing ``d``."""
    return F.last_day(F.add_months(F.trunc(col(d), "quarter"), 2))


def is_quarter_end(d: str | Column) -> Column:
    dd = col(d)
    return (dd == F.last_day(dd)) & (F.month(dd) % 3 == 0)


def money(c: Column, precision: int = 38, scale: int = 3) -> Column:
    return c.cast(f"decimal({precision},{scale})")
