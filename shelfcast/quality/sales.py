"""Row validation and outlier detection for sales data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import SALES_TEMPLATE, SALES_KEY
from shelfcast.functions.arithmetic import positive
from shelfcast.functions.categories import per_category
from shelfcast.functions.columns import any_of
from shelfcast.models.staging import has_negative_sales, has_share_above_one
from shelfcast.operators.reshape import unpivot_categories
from shelfcast.operators.series import SALES_SERIES

QUARANTINE_FLAGS = ("negative_sales", "share_above_one", "bad_state")
_STATE_CODE_PATTERN = r"\A[A-Z]{2}\z"

# Scale factor and conventional threshold for the modified z-score (Iglewicz and Hoaglin).
MODIFIED_Z_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5
MIN_OUTLIER_POINTS = 12


def split_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales into unchanged valid rows and invalid rows with a flag column per check."""
    checks = (
        has_negative_sales(),
        has_share_above_one(),
        ~F.col("state").rlike(_STATE_CODE_PATTERN),
    )
    is_invalid = any_of(checks)
    flags = dict(zip(QUARANTINE_FLAGS, checks, strict=True))
    return sales.where(~is_invalid), sales.where(is_invalid).withColumns(flags)


def sales_outliers(sales: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Find outliers, such as unit errors, among the positive sales of each series.

    The modified z-score measures the distance of log sales from the series median in median
    absolute deviations (MAD), so it is scale-invariant and robust to the outliers themselves.
    Short and mostly constant series are skipped.
    """
    window = SALES_SERIES.whole()
    stats_df = (
        sales.withColumns(
            per_category("log_{}", lambda value: F.log(positive(value)), SALES_TEMPLATE)
        )
        .withColumns(
            per_category("points_{}", lambda log: F.count(log).over(window), "log_{}")
            | per_category(
                "median_{}", lambda log: F.median(log).over(window), "log_{}"
            )
        )
        .withColumns(
            per_category("offset_{}", lambda log, med: log - med, "log_{}", "median_{}")
        )
        .withColumns(
            per_category(
                "spread_{}", lambda dev: F.median(F.abs(dev)).over(window), "offset_{}"
            )
        )
    )
    stat_templates = {
        name: f"{name}_{{}}" for name in ("points", "median", "offset", "spread")
    }
    z_score = F.try_divide(MODIFIED_Z_SCALE * F.col("offset"), "spread")
    return (
        unpivot_categories(stats_df, SALES_KEY, sales=SALES_TEMPLATE, **stat_templates)
        .where((F.col("points") >= MIN_OUTLIER_POINTS) & (F.abs(z_score) > threshold))
        .withColumns({"typical_sales": F.exp("median"), "score": z_score})
        .select(*SALES_KEY, "category", "sales", "typical_sales", "score")
    )
