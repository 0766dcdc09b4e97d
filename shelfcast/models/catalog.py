"""Catalog of named sources and models. Each model is built after its declared dependencies."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import economy, features, marts, metrics, staging
from shelfcast.sources.files import CommitLog
from shelfcast.sources.readers import has_source, read_source
from shelfcast.sources.schemas import SOURCES
from shelfcast.sources.stored import StoredTable

# Temp views are session-scoped, so a catalog must not replace them while another resolves a query.
_VIEWS_LOCK = RLock()


@dataclass(frozen=True)
class ModelDefinition:
    """A model's builder and dependencies. Runs materialize marts and expose the rest as views."""

    build: Callable[..., DataFrame]
    reads: tuple[str, ...]
    is_mart: bool = False


MODELS = {
    "staged_sales": ModelDefinition(staging.staged_sales, ("retail_sales",)),
    "staged_macro": ModelDefinition(staging.staged_macro, ("macro_indicators",)),
    "staged_weather": ModelDefinition(staging.staged_weather, ("weather_stats",)),
    "retail_metrics": ModelDefinition(metrics.retail_metrics, ("staged_sales",)),
    "inventory_metrics": ModelDefinition(metrics.inventory_metrics, ("staged_sales",)),
    "macro_trends": ModelDefinition(economy.macro_trends, ("staged_macro",)),
    "retail_mart": ModelDefinition(
        marts.retail_mart,
        ("retail_metrics", "staged_macro", "staged_weather"),
        is_mart=True,
    ),
    "inventory_mart": ModelDefinition(
        marts.inventory_mart,
        ("inventory_metrics", "macro_trends", "staged_weather"),
        is_mart=True,
    ),
    "forecast_features": ModelDefinition(
        features.forecast_features, ("staged_sales", "staged_macro", "staged_weather")
    ),
}
MARTS = tuple(name for name, model in MODELS.items() if model.is_mart)
# Maps each model that can be read from a materialized mart to that mart and the columns to select.
_STORAGE_LOCATIONS = {
    **{mart: (mart, ["*"]) for mart in MARTS},
    "inventory_metrics": ("inventory_mart", metrics.INVENTORY_METRICS),
}


def lineage(name: str) -> set[str]:
    """Return the names of the table and all its upstream dependencies, including sources."""
    dependencies = MODELS[name].reads if name in MODELS else ()
    return {name}.union(*map(lineage, dependencies))


def mark_marts_current(spark: SparkSession, data_dir: str) -> None:
    """Record that the marts in ``data_dir`` were built from the current stored source versions."""
    build_log = _get_mart_build_log(spark, data_dir)
    build_log.add(build_log.last_number() + 1, _get_stored_versions(spark, data_dir))


def marts_are_current(spark: SparkSession, data_dir: str) -> bool:
    """Return whether a build was recorded and the marts and their sources are unchanged since."""
    build_log = _get_mart_build_log(spark, data_dir)
    last_build = build_log.last_number()
    return last_build > 0 and build_log.read(last_build) == _get_stored_versions(
        spark, data_dir
    )


def _get_mart_build_log(spark: SparkSession, data_dir: str) -> CommitLog:
    return CommitLog(spark, f"{data_dir}/_runs/mart-builds")


def _get_stored_versions(spark: SparkSession, data_dir: str) -> dict[str, int]:
    sources = set().union(*map(lineage, MARTS)).intersection(SOURCES)
    return {
        name: StoredTable(spark, f"{data_dir}/{name}").version()
        for name in (*sources, *MARTS)
    }


class Catalog:
    """The sources in ``data_dir`` and the models built from them, as lazy DataFrames.

    A model and its dependencies form one query plan, so Spark can prune unused columns.
    Marts materialized in ``data_dir`` by a refresh are reused as long as they are up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._given = dict(overrides or {})
        self._tables = dict(self._given)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        """Return whether the table was supplied as an override or all its required sources exist."""
        if name in self._tables:
            return True
        if name in SOURCES:
            return has_source(self.spark, self.data_dir, SOURCES[name])
        return name in MODELS and all(table in self for table in MODELS[name].reads)

    def replacing(self, overrides: Mapping[str, DataFrame]) -> "Catalog":
        """Return a new catalog in which ``overrides`` replace sources or models of the same name."""
        catalog = Catalog(self.spark, self.data_dir, {**self._given, **overrides})
        for name, df in self._tables.copy().items():
            if lineage(name).isdisjoint(overrides):
                catalog._tables[name] = df
        return catalog

    def create_views(self, names: Iterable[str]) -> None:
        """Register the named sources and models as Spark SQL temporary views."""
        tables = {name: self[name] for name in names}
        with _VIEWS_LOCK:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement that can reference any available catalog table by name."""
        names = [name for name in {*SOURCES, *MODELS, *self._given} if name in self]
        with _VIEWS_LOCK:
            self.create_views(names)
            return self.spark.sql(statement)

    def _build(self, name: str) -> DataFrame:
        if name in SOURCES:
            return read_source(self.spark, self.data_dir, SOURCES[name])
        can_use_mart = name in _STORAGE_LOCATIONS and lineage(name).isdisjoint(
            self._given
        )
        if can_use_mart and marts_are_current(self.spark, self.data_dir):
            mart, columns = _STORAGE_LOCATIONS[name]
            return (
                StoredTable(self.spark, f"{self.data_dir}/{mart}")
                .read_years()
                .select(*columns)
            )
        model = MODELS[name]
        return model.build(*(self[table] for table in model.reads))
