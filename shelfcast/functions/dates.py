"""Date arithmetic. Timestamps are time zone naive and independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.columns import ColumnOrName, as_column, first_match

SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}


def timestamp(moment: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def month_index(date_col: ColumnOrName) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_code(date_col: ColumnOrName) -> Column:
    """Return the zero-padded month ('01' to '12'), matching the climate table's format."""
    return F.lpad(F.month(date_col).cast("string"), 2, "0")


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(as_column(moment).cast("date"), "month")


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    midnight = as_column(moment).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(moment))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18, 6)")
    return seconds.cast("double") / 3600


def season(date_col: ColumnOrName) -> Column:
    """Return the name of the meteorological season."""
    return first_match(
        {name: F.month(date_col).isin(*months) for name, months in SEASONS.items()}
    )
