"""Period arithmetic: period p is month (p mod 12) + 1 of year origin + floor(p / 12)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast import defaults as D


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_date(c, fmt: str = D.DATE_FORMAT) -> Column:
    """Strict ``dd.MM.yyyy`` parse; anything else, including impossible days, is null."""
    c = _col(c)
    shaped = c.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$")
    return F.when(shaped, F.try_to_date(c, fmt))


def period_of(date_col, origin_year: int = D.ORIGIN_YEAR) -> Column:
    """Months since January of ``origin_year``."""
    d = _col(date_col)
    return ((F.year(d) - F.lit(origin_year)) * 12 + F.month(d) - 1).cast("int")


def period_year(period, origin_year: int = D.ORIGIN_YEAR) -> Column:
    return (F.floor(_col(period) / 12) + F.lit(origin_year)).cast("int")


def period_month(period) -> Column:
    return (F.pmod(_col(period), F.lit(12)) + 1).cast("int")


def month_start(period, origin_year: int = D.ORIGIN_YEAR) -> Column:
    return F.make_date(period_year(period, origin_year), period_month(period), F.lit(1))


def month_end(period, origin_year: int = D.ORIGIN_YEAR) -> Column:
    return F.last_day(month_start(period, origin_year))


def season_index(period) -> Column:
    """12 for January down to 1 for December."""
    return (F.lit(12) - F.pmod(_col(period), F.lit(12))).cast("int")
