"""Window expressions over monthly series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.domain import SERIES_KEY
from shelfcast.functions.columns import ColumnOrName, as_column
from shelfcast.functions.dates import month_index


@dataclass(frozen=True)
class MonthlySeries:
    """Window helpers for a table whose rows are uniquely identified by ``keys`` and the month.

    A series has at most one row per month, so window partitions don't grow with the table. All
    expressions from one ``MonthlySeries`` share a single shuffle. Row-based methods skip missing
    months; month-based methods use calendar offsets.
    """

    keys: Sequence[str]
    month: str = "month"

    def whole(self, *extra_keys: ColumnOrName) -> WindowSpec:
        """Return an unordered window partitioned by the series keys and any ``extra_keys``."""
        return Window.partitionBy(*self.keys, *extra_keys)

    def in_order(self, *extra_keys: ColumnOrName) -> WindowSpec:
        """Return the ``whole`` window ordered by month, ending at the current row."""
        return self.whole(*extra_keys).orderBy(self.month)

    def earlier(self, *extra_keys: ColumnOrName) -> WindowSpec:
        """Return a window over all rows of ``whole`` that precede the current row."""
        return self.in_order(*extra_keys).rowsBetween(Window.unboundedPreceding, -1)

    def months_between(self, start: int, end: int) -> WindowSpec:
        """Return a range window from ``start`` to ``end`` calendar months after the current row."""
        return self.whole().orderBy(month_index(self.month)).rangeBetween(start, end)

    def previous(self, column: ColumnOrName, rows: int = 1) -> Column:
        """Return the value lagged by ``rows`` rows."""
        return F.lag(column, rows).over(self.in_order())

    def following(self, column: ColumnOrName) -> Column:
        """Return the value from the next row."""
        return F.lead(column).over(self.in_order())

    def year_earlier(self, column: ColumnOrName) -> Column:
        """Return the value exactly 12 calendar months earlier, or null if that month is missing."""
        return F.first(column).over(self.months_between(-12, -12))

    def moving_mean(self, column: ColumnOrName, rows: int) -> Column:
        """Return the mean of up to ``rows`` rows, ending with the current row."""
        return F.avg(column).over(self.in_order().rowsBetween(1 - rows, 0))

    def trailing_mean(self, column: ColumnOrName, rows: int) -> Column:
        """Return the mean of up to ``rows`` preceding rows, excluding the current row."""
        return F.avg(column).over(self.in_order().rowsBetween(-rows, -1))

    def filled_once(self, column: ColumnOrName) -> Column:
        """Forward-fill nulls from the previous row only; filled values don't propagate."""
        return F.coalesce(column, self.previous(column))

    def zscore(self, column: ColumnOrName) -> Column:
        """Return the z-score using the sample standard deviation, or null for a constant series."""
        window = self.whole()
        deviation = as_column(column) - F.avg(column).over(window)
        return F.try_divide(deviation, F.stddev_samp(column).over(window))

    def run_of_rows(self, *label_cols: str) -> Column:
        """Return a gaps-and-islands ID for consecutive rows with equal ``label_cols``.

        The ID identifies a run only in combination with the label values.
        """
        return F.row_number().over(self.in_order()) - F.row_number().over(
            self.in_order(*label_cols)
        )

    def run_of_months(self, *label_cols: str) -> Column:
        """Return a run ID like ``run_of_rows``, except that a missing month ends the run."""
        return month_index(self.month) - F.row_number().over(self.in_order(*label_cols))


SALES_SERIES = MonthlySeries(SERIES_KEY)
CATEGORY_SERIES = MonthlySeries((*SERIES_KEY, "category"))
REPORT_SERIES = MonthlySeries((*SERIES_KEY, "category_code"))

# Economic data is a single series of twelve rows a year, so its windows need no partitioning.
ECONOMY_SERIES = MonthlySeries(keys=())
