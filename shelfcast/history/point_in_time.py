"""Point-in-time lookups that prevent later revisions from leaking into backtests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.asof import join_max_as_of
from shelfcast.operators.lookups import join_monthly


def get_confidence_as_of_issue(
    forecast_log_df: DataFrame, macro_records_df: DataFrame, macro_df: DataFrame
) -> DataFrame:
    """Return the latest consumer confidence fetched before each forecast was issued.

    Uses the latest revision of the latest month available at the time. ``table_confidence`` is
    the indicator table's current value for the same month.
    """
    forecasts_df = forecast_log_df.select("forecast_id", "issued_at").distinct()
    published_df = macro_records_df.where(F.isnotnull("consumer_confidence"))
    revision = F.struct("month", "fetched_at", "payload_id", "consumer_confidence")
    joined_df = join_max_as_of(
        forecasts_df, "issued_at", published_df, "fetched_at", revision, "known"
    )
    as_of_df = joined_df.select(
        "forecast_id",
        "issued_at",
        "known.month",
        F.col("known.consumer_confidence").alias("known_confidence"),
    )
    return join_monthly(as_of_df, macro_df, ["consumer_confidence"]).withColumnsRenamed(
        {"month": "known_month", "consumer_confidence": "table_confidence"}
    )
