"""Date and time expressions, all independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, when

from kerbline.functions.categories import first_match, nth_name
from kerbline.settings import FIRST_DATE, LAST_COMPLETE_YEAR

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = tuple(
    "January February March April May June July August September October November December".split()
)
# Southern-hemisphere seasons, three months each, starting in December.
SEASONS = ("Summer", "Autumn", "Winter", "Spring")
# Time bands in display order, mapped to their last hour (inclusive).
TIME_BANDS = {
    "Night (00-05)": 5,
    "Morning peak (06-09)": 9,
    "Daytime (10-14)": 14,
    "Afternoon peak (15-18)": 18,
    "Evening (19-23)": 23,
}


def in_years(year_range: tuple[int, int]) -> Column:
    """Return whether ``year``, the fact tables' partition column, is in the inclusive range."""
    return expr(f"year BETWEEN {year_range[0]:d} AND {year_range[1]:d}")


def is_complete_year(year: str = "year") -> Column:
    """Return whether all of the year's crashes have been reported."""
    return expr(f"{year} <= {LAST_COMPLETE_YEAR}")


def last_complete_year() -> Column:
    """Aggregate to the maximum ``year``, capped at ``LAST_COMPLETE_YEAR``; null for empty input."""
    return F.max(expr(f"IF(year > {LAST_COMPLETE_YEAR}, {LAST_COMPLETE_YEAR}, year)"))


def calendar_days(last_year: str) -> Column:
    """Return an array of all dates from ``FIRST_DATE`` to the end of ``last_year``."""
    return expr(f"sequence(DATE'{FIRST_DATE}', make_date({last_year}, 12, 31))")


def count_weekdays(dates: str, weekday: str) -> Column:
    """Count the ``dates`` that fall on the given weekday number."""
    return size(F.filter(dates, lambda date: F.weekday(date) + 1 == col(weekday)))


def date_key(date: str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return expr(f"year({date}) * 10000 + month({date}) * 100 + day({date})")


def year_month(date: str) -> Column:
    """Format the date as ``yyyy-MM``."""
    return expr(f"left(CAST({date} AS STRING), 7)")


def weekday_number(date: str) -> Column:
    """Return the ISO weekday number (Monday is 1, Sunday is 7)."""
    return expr(f"weekday({date}) + 1")


def day_name(weekday: str) -> Column:
    return nth_name(weekday, DAY_NAMES)


def is_weekend(weekday: str) -> Column:
    return expr(f"{weekday} >= 6")


def day_type(weekday: str) -> Column:
    return when(is_weekend(weekday), "Weekend").otherwise("Weekday")


def month_name(month: str) -> Column:
    return nth_name(month, MONTH_NAMES)


def season(month: str) -> Column:
    return nth_name(f"int({month} % 12 DIV 3) + 1", SEASONS)


def clock_text(clock_number: str) -> Column:
    """Format an HHmmss integer as ``HH:mm:ss``."""
    parts = (
        f"lpad({clock_number} DIV {divisor} % 100, 2, '0')"
        for divisor in (10000, 100, 1)
    )
    return expr(f"concat_ws(':', {', '.join(parts)})")


def hour_label(hour: str) -> Column:
    """Format the hour as a range such as ``08:00-08:59``."""
    return expr(f"concat(lpad({hour}, 2, '0'), ':00-', lpad({hour}, 2, '0'), ':59')")


def time_band(hour: str) -> Column:
    return first_match(
        (f"{hour} <= {last_hour}", band) for band, last_hour in TIME_BANDS.items()
    )


def time_band_sort(hour: str) -> Column:
    """Return the 1-based sort key of an hour's time band."""
    bands = enumerate(TIME_BANDS.values(), start=1)
    return first_match(
        (f"{hour} <= {last_hour}", position) for position, last_hour in bands
    )
