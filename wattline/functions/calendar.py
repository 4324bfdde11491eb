"""Local calendar parts and the French national holiday calendar, as Column expressions.

Local time is Europe/Paris. Parts are computed per row with built-in functions, so they
stay inside whole-stage code generation; holidays need no lookup table at all, since the
movable feasts follow from the year by the Gregorian Easter rule.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import col_or

LOCAL_TZ = "Europe/Paris"

# Fixed-date French national holidays as (month, day): New Year, Labour Day, Victory in
# Europe Day, Bastille Day, Assumption, All Saints, Armistice Day, Christmas.
FIXED_HOLIDAYS = ((1, 1), (5, 1), (5, 8), (7, 14), (8, 15), (11, 1), (11, 11), (12, 25))
# Movable holidays as days after Easter Sunday: Easter Monday, Ascension, Whit Monday.
EASTER_OFFSETS = (1, 39, 50)


def local_time(ts: str | Column = "ts", tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant (read its parts in a UTC session)."""
    return F.from_utc_timestamp(col_or(ts), tz)


def local_date(ts: str | Column = "ts", tz: str = LOCAL_TZ) -> Column:
    return F.to_date(local_time(ts, tz))


def calendar_parts(ts: str | Column = "ts", tz: str = LOCAL_TZ, local: Column | None = None) -> dict[str, Column]:
    """Local hour, weekday (Monday 0), month, day of year and weekend flag.

    ``local`` may carry an already converted wall-clock time, to convert only once.
    """
    lt = local_time(ts, tz) if local is None else local
    dow = F.weekday(lt)
    return {
        "hour": F.hour(lt).cast("int"),
        "dow": dow.cast("int"),
        "month": F.month(lt).cast("int"),
        "day_of_year": F.dayofyear(lt).cast("int"),
        "is_weekend": dow.isin(5, 6).cast("int"),
    }


def cyclic(part: Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi x / period``."""
    angle = F.lit(2.0 * math.pi) * part / F.lit(period)
    return F.sin(angle), F.cos(angle)


def easter_sunday(year: str | Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian algorithm, integer arithmetic)."""
    y = col_or(year).cast("int")

    def div(a, b):
        return F.floor(a / F.lit(b)).cast("int")

    a = F.pmod(y, F.lit(19))
    b = div(y, 100)
    c = F.pmod(y, F.lit(100))
    d = div(b, 4)
    e = F.pmod(b, F.lit(4))
    f = div(b + 8, 25)
    g = div(b - f + 1, 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = div(c, 4)
    k = F.pmod(c, F.lit(4))
    ell = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = div(a + 11 * h + 22 * ell, 451)
    month = div(h + ell - 7 * m + 114, 31)
    day = F.pmod(h + ell - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y, month, day)


def holiday_dates(year: str | Column) -> Column:
    """Array of the holiday dates of ``year``, coinciding dates once."""
    y = col_or(year).cast("int")
    easter = easter_sunday(y)
    fixed = [F.make_date(y, F.lit(m), F.lit(d)) for m, d in FIXED_HOLIDAYS]
    movable = [F.date_add(easter, n) for n in EASTER_OFFSETS]
    return F.array_distinct(F.array(*fixed, *movable))


def is_holiday(date: str | Column) -> Column:
    """1 when ``date`` is a French national holiday, else 0, with no join."""
    dt = col_or(date)
    y = F.year(dt)
    easter = easter_sunday(y)
    fixed = F.lit(False)
    for m, d in FIXED_HOLIDAYS:
        fixed = fixed | ((F.month(dt) == m) & (F.dayofmonth(dt) == d))
    movable = F.datediff(dt, easter).isin(*EASTER_OFFSETS)
    return (fixed | movable).cast("int")


def holiday_calendar_for_years(years: DataFrame, year_col: str = "year") -> DataFrame:
    """One row per holiday date of each year in ``years``."""
    return (
        years.select(F.col(year_col).cast("int").alias("year"))
        .distinct()
        .select(F.explode(holiday_dates("year")).alias("date"), "year")
    )
