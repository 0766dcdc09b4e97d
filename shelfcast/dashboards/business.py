"""Business performance datasets: cost, stockout and labor KPIs and their annual targets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import fraction_where, positive, ratio_of_sums
from shelfcast.functions.columns import explode_structs, is_true, record
from shelfcast.functions.dates import hours_between
from shelfcast.models.staging import get_latest_reports
from shelfcast.operators.series import REPORT_SERIES

# Maps each rate to its (numerator, denominator) report columns.
RATES = {
    "carrying_cost_rate": ("total_carrying_cost", "inventory_value"),
    "lost_sales_rate": ("lost_sales_value", "total_demand"),
    "labor_efficiency": ("labor_hours_planned", "labor_hours_actual"),
}
_DECISION_TIME_COLUMNS = ("decision_request_time", "decision_made_time")


@dataclass(frozen=True)
class ReductionTarget:
    """Year-over-year reduction target for a report column, with ``reduction`` as a fraction."""

    measure: str
    column: str
    reduction: float


REDUCTION_TARGETS = (
    ReductionTarget("carrying_cost", "total_carrying_cost", 0.2),
    ReductionTarget("stockouts", "stockout_events", 0.5),
    ReductionTarget("labor", "labor_hours_actual", 0.15),
)


def compute_business_kpis(reports: DataFrame) -> DataFrame:
    """Compute cost, stockout, labor and decision time KPIs per retailer, month and category.

    Each KPI uses the latest reports, skipping those where its inputs are null. Decisions
    timestamped before their request are excluded from the decision time.
    """
    measures = [
        "stockout_events",
        *_DECISION_TIME_COLUMNS,
        *(c for pair in RATES.values() for c in pair),
    ]
    decision_hours = hours_between(*_DECISION_TIME_COLUMNS)
    return (
        get_latest_reports(reports, measures)
        .groupBy("retailer_id", "month", "category_code")
        .agg(
            F.count("*").alias("reports"),
            F.sum("total_carrying_cost").alias("carrying_cost"),
            fraction_where(F.col("stockout_events") > 0).alias("stockout_rate"),
            *(ratio_of_sums(*columns).alias(name) for name, columns in RATES.items()),
            F.avg(F.when(decision_hours >= 0, decision_hours)).alias("decision_hours"),
        )
    )


def evaluate_business_targets(
    reports: DataFrame, targets: Sequence[ReductionTarget] = REDUCTION_TARGETS
) -> DataFrame:
    """Compute each retailer's year-over-year reduction per measure and check it against the target.

    Only reports with a match exactly one year earlier are included, so series that start or end
    are not mistaken for savings.
    """
    yoy_reports = get_latest_reports(
        reports, [target.column for target in targets]
    ).withColumns(
        {
            f"prior_{target.column}": REPORT_SERIES.year_earlier(target.column)
            for target in targets
        }
    )
    comparisons = (
        record(
            measure=F.lit(target.measure),
            target=F.lit(target.reduction),
            earlier=F.col(f"prior_{target.column}").cast("double"),
            later=F.col(target.column).cast("double"),
        )
        for target in targets
    )
    reduction = (F.col("prior_total") - F.col("current_total")) / positive(
        "prior_total"
    )
    return (
        yoy_reports.select(
            "retailer_id", F.year("month").alias("year"), explode_structs(comparisons)
        )
        .dropna(subset=["earlier", "later"])
        .groupBy("retailer_id", "year", "measure", "target")
        .agg(
            F.count("*").alias("pairs"),
            F.sum("earlier").alias("prior_total"),
            F.sum("later").alias("current_total"),
        )
        .withColumn("reduction", reduction)
        .withColumn("meets_target", is_true(reduction >= F.col("target")))
        .drop("target")
    )
