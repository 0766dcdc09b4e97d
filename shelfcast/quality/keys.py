"""Key uniqueness and referential integrity checks."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import SALES_KEY
from shelfcast.functions.arithmetic import sum_or_zero
from shelfcast.functions.columns import all_of
from shelfcast.functions.dates import month_code
from shelfcast.models.catalog import Catalog
from shelfcast.operators.reshape import union_all
from shelfcast.quality.rules import pass_if_zero
from shelfcast.sources import schemas
from shelfcast.sources.schemas import TableSpec

KEYED_SOURCES = (
    schemas.RETAIL_SALES,
    schemas.MACRO_INDICATORS,
    schemas.WEATHER_STATS,
    schemas.BUSINESS_PERFORMANCE,
    schemas.FORECAST_LOG,
    schemas.WEATHER_READINGS,
)


@dataclass(frozen=True)
class Relationship:
    """A foreign key constraint: every child row must match a parent row on ``columns``.

    With ``by_month_of_year``, the child's month is compared as '01' to '12'.
    """

    child: str
    parent: str
    columns: tuple[str, ...]
    by_month_of_year: bool = False


RELATIONSHIPS = (
    Relationship("retail_sales", "macro_indicators", ("month",)),
    Relationship(
        "retail_sales", "weather_stats", ("state", "month"), by_month_of_year=True
    ),
    Relationship("business_performance", "retail_sales", SALES_KEY),
    Relationship("forecast_log", "retail_sales", SALES_KEY),
)


def check_unique_keys(
    tables: Catalog, specs: Iterable[TableSpec] = KEYED_SOURCES
) -> DataFrame:
    """Count each table's duplicate business keys, and how many of them have conflicting rows."""
    counts = union_all(_count_keys(tables[spec.name], spec) for spec in specs)
    return counts.withColumn("status", pass_if_zero("repeated_keys"))


def _count_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    # A row ID, if present, separates exact duplicates from conflicts without reading other columns.
    row_identity = spec.row_id or F.struct(
        *(name for name in rows.columns if name not in spec.key)
    )
    key_counts = rows.groupBy(*spec.key).agg(
        F.count("*").alias("rows"),
        (F.min(row_identity) != F.max(row_identity)).alias("conflicting"),
    )
    return key_counts.agg(
        F.lit(spec.name).alias("table_name"),
        sum_or_zero("rows").alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.count_if("conflicting").alias("conflicting_keys"),
    )


def check_relationships(
    tables: Catalog, relationships: Iterable[Relationship] = RELATIONSHIPS
) -> DataFrame:
    """Count the orphaned child rows per relationship. Rows with a null key aren't checked."""
    counts = union_all(
        _count_orphans(tables, relationship) for relationship in relationships
    )
    return counts.withColumn("status", pass_if_zero("orphan_rows"))


def _count_orphans(tables: Catalog, relationship: Relationship) -> DataFrame:
    """Count orphaned rows and keys, pre-aggregating both sides by join key to avoid skew."""
    join_keys = list(relationship.columns)
    child = tables[relationship.child]
    if relationship.by_month_of_year:
        child = child.withColumn("month", month_code("month"))
    parents = (
        tables[relationship.parent]
        .groupBy(*join_keys)
        .agg(F.lit(True).alias("has_parent"))
    )
    key_counts = child.groupBy(*join_keys).count().join(parents, join_keys, "left")

    has_key = all_of(F.isnotnull(name) for name in join_keys)
    is_orphan = has_key & F.isnull("has_parent")
    return key_counts.agg(
        F.lit(relationship.child).alias("child"),
        F.lit(relationship.parent).alias("parent"),
        sum_or_zero(F.when(~has_key, F.col("count"))).alias("null_key_rows"),
        sum_or_zero(F.when(has_key, F.col("count"))).alias("checked_rows"),
        sum_or_zero(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
