"""Consistency rules for the retailers' business reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import CATEGORIES
from shelfcast.functions.columns import any_of, explode_structs, record

# The sum of the carrying cost components may differ from the total by up to one cent.
COST_TOLERANCE = 0.01


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. Null operands violate only ``bad_key``."""
    cost_sum = (
        F.col("storage_cost") + F.col("insurance_cost") + F.col("obsolescence_cost")
    )
    lost_sales = F.col("lost_sales_value")
    has_null_key = any_of(
        F.isnull(name) for name in ("month", "state", "category_code")
    )
    return {
        "cost_sum": F.abs(F.col("total_carrying_cost") - cost_sum) > COST_TOLERANCE,
        "negative_inventory": F.col("inventory_value") < 0,
        "loss_above_demand": lost_sales > F.col("total_demand"),
        "loss_without_stockout": (lost_sales > 0) & (F.col("stockout_events") == 0),
        "decision_order": F.col("decision_made_time") < F.col("decision_request_time"),
        "bad_key": has_null_key | ~F.col("category_code").isin(*CATEGORIES),
    }


def find_rule_violations(reports: DataFrame) -> DataFrame:
    """Return one row per report and violated rule, including restated reports."""
    rules = F.array(
        *(F.when(cond, name) for name, cond in _violation_conditions().items())
    )
    violations = reports.select(
        "report_id", F.explode(rules).alias("rule"), "retailer_id"
    )
    return violations.where(F.isnotnull("rule")).distinct()


def count_rule_violations(reports: DataFrame) -> DataFrame:
    """Count the violating ``reports`` per ``rule``, including rules with no violations."""
    counts = (
        record(rule=F.lit(name), reports=F.count_if(F.col("rule") == name))
        for name in _violation_conditions()
    )
    return find_rule_violations(reports).select(explode_structs(counts))
