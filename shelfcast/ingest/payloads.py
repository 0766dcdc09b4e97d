"""Shared feed ingestion logic: strict JSON parsing, per-payload validation and flattening."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import first_match
from shelfcast.operators.merge import get_latest_records, compact_changes, upsert
from shelfcast.sources.schemas import TableSpec
from shelfcast.sources.scratch import materialize

# Records are applied in this order; ``position`` is a record's index within its payload.
APPLY_ORDER = ("fetched_at", "payload_id", "position")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}(-01)?\z"
MAX_STATE_LENGTH = 2


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse yyyy-MM or yyyy-MM-01 as the first day of the month, returning null otherwise."""
    return F.when(text.rlike(_MONTH_PATTERN), text.try_cast("date"))


@dataclass(frozen=True)
class Feed:
    """Defines how a payload type is parsed, validated and loaded into its target table.

    ``document`` is the payload body schema. ``records`` converts a parsed body to an array of flat
    records. ``faults`` maps each rejection reason to a condition on the body and the records.
    ``stamped`` columns are set to the fetch time; ``insert_only`` columns are set only on insert.
    """

    name: str
    payloads: TableSpec
    target: TableSpec
    document: str
    records: Callable[[Column], Column]
    faults: Callable[[Column, Column], dict[str, Column]]
    stamped: tuple[str, ...] = ("loaded_at",)
    insert_only: tuple[str, ...] = ()
    partitioned_by_year: bool = False

    def partitioning(self) -> Column | None:
        """Return the partition expression, or None if the feed's tables are too small to need one."""
        return F.year("month") if self.partitioned_by_year else None

    def inspect(self, payloads_df: DataFrame) -> DataFrame:
        """Validate payloads, adding ``records`` to accepted ones and ``reason`` to rejected ones.

        Each payload is accepted or rejected as a whole, independently of other rows.
        """
        envelope = F.col("envelope")
        records = F.col("records")
        document = F.get(envelope["documents"], 0)
        rejection_rules = {
            "the body is missing or blank": F.isnull("body") | (F.trim("body") == ""),
            "the body isn't valid JSON or has a value of the wrong type": ~_is_well_formed(
                envelope
            ),
            **self.faults(document, records),
            "the body has no records": F.coalesce(F.array_size(records), F.lit(0)) == 0,
        }
        return (
            _repartition_for_parsing(payloads_df)
            .withColumn("envelope", _parse_in_envelope(F.col("body"), self.document))
            .withColumn("records", self.records(document))
            .withColumn("reason", first_match(rejection_rules))
            .withColumn("records", F.when(F.isnull("reason"), records))
            .drop("envelope")
        )

    def flatten(self, validated_df: DataFrame) -> DataFrame:
        """Explode accepted payloads into records with the target and ``APPLY_ORDER`` columns."""
        # Exploding the column directly would let the optimizer infer a filter on it, and pushing
        # that filter down would parse every body several times.
        accepted_records = F.when(F.isnull("reason"), F.col("records"))
        metadata_cols = [name for name in self.payloads.schema.names if name != "body"]
        return (
            validated_df.select(
                *metadata_cols,
                F.posexplode(accepted_records).alias("position", "record"),
            )
            .select(*metadata_cols, "position", "record.*")
            .withColumns({name: F.col("fetched_at") for name in self.stamped})
            .select(*self.target.schema.names, *APPLY_ORDER)
        )

    def accepted_records(self, payloads_df: DataFrame) -> DataFrame:
        """Return the flattened records of the raw payloads that pass validation."""
        return self.flatten(self.inspect(payloads_df))

    def statements(self, payloads_df: DataFrame) -> DataFrame:
        """Return the target rows in each accepted payload, along with its ``payload_id``.

        Redelivered payloads are deduplicated. If a key repeats within a payload, its last row is kept.
        """
        dedup_key = [*self.target.key, "payload_id"]
        latest_df = get_latest_records(
            self.accepted_records(payloads_df).drop("fetched_at"),
            dedup_key,
            ["position"],
        )
        return latest_df.select(*self.target.schema.names, "payload_id")

    def newest(self, records_df: DataFrame) -> DataFrame:
        """Return the latest record for each target key, according to ``APPLY_ORDER``."""
        return get_latest_records(records_df, self.target.key, APPLY_ORDER).select(
            *records_df.columns
        )

    def changes(self, records_df: DataFrame) -> DataFrame:
        """Compact records to one change per key, materialized so that Spark has size statistics."""
        compacted_df = compact_changes(
            records_df, self.target.key, APPLY_ORDER, self.insert_only
        )
        return materialize(self.target.conform(compacted_df), f"{self.name}-changes")

    def apply(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert ``changes_df`` into ``target_df``, regardless of the target's timestamps."""
        return upsert(target_df, changes_df, self.target.key, self.insert_only)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected raw payloads with their rejection reason."""
    return validated_df.where(F.col("reason").isNotNull()).drop("records")


def _repartition_for_parsing(payloads_df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, since small compressed inputs can hold a lot of JSON."""
    parallelism = payloads_df.sparkSession.sparkContext.defaultParallelism
    return (
        payloads_df.repartition(parallelism)
        if payloads_df.rdd.getNumPartitions() < parallelism
        else payloads_df
    )


def _parse_in_envelope(body: Column, schema: str) -> Column:
    """Parse the body inside a JSON envelope so that trailing content can be detected.

    Spark's parser stops after the first JSON value and ignores the rest. Inside the envelope,
    trailing text causes a syntax error, adds an extra document or leaves ``complete`` null.
    """
    wrapped_json = F.concat(F.lit('{"documents":['), body, F.lit('],"complete":true}'))
    envelope_schema = f"documents array<{schema}>, complete boolean, malformed string"
    return F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_well_formed(envelope: Column) -> Column:
    """Check that the body is exactly one JSON value that matches the schema.

    A body could close the envelope's array and inject its own fields. To catch this, it must also
    parse as an object field value, where an unmatched closing bracket is a syntax error.
    """
    body_as_field = F.concat(F.lit('[{"body":'), "body", F.lit("}]"))
    return (
        envelope["malformed"].isNull()
        & envelope["complete"].isNotNull()
        & (F.array_size(envelope["documents"]) == 1)
        & F.json_array_length(body_as_field).eqNullSafe(1)
    )
