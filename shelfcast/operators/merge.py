"""Deduplicate rows by key and upsert changes into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return each key with ``value_cols`` (default: all) from its latest row by ``order_cols``.

    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    if value_cols is None:
        value_cols = [name for name in rows.columns if name not in key_cols]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return (
        rows.groupBy(*key_cols)
        .agg(latest_record.alias("last"))
        .select(*key_cols, "last.*")
    )


def compact_changes(
    changes_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    insert_only_cols: Sequence[str] = (),
) -> DataFrame:
    """Compact each key's changes, ordered by ``order_cols``, into one equivalent net change.

    ``insert_only_cols`` come from the first change, and all other columns from the last.
    """
    update_cols = [
        name
        for name in changes_df.columns
        if name not in (*key_cols, *order_cols, *insert_only_cols)
    ]
    sort_key = F.struct(*order_cols)
    compacted_df = changes_df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*update_cols), sort_key).alias("last"),
        *(F.min_by(name, sort_key).alias(name) for name in insert_only_cols),
    )
    return compacted_df.select(*key_cols, "last.*", *insert_only_cols)


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    insert_only_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert changes, one per key, into the target. Nulls overwrite existing values.

    ``insert_only_cols`` keep their originally inserted values. The target is only filtered by the
    changed keys, which needs no shuffle if ``changes_df`` is a materialized table below the
    broadcast threshold.
    """
    changed_keys_df = changes_df.select(*key_cols)
    if insert_only_cols:
        existing_df = target_df.select(
            *key_cols, F.struct(*insert_only_cols).alias("old")
        )
        old = F.col("old")
        preserved_exprs = {
            name: F.when(old.isNull(), F.col(name)).otherwise(old[name])
            for name in insert_only_cols
        }
        matched_df = existing_df.join(changed_keys_df, list(key_cols), "left_semi")
        changes_df = changes_df.join(matched_df, list(key_cols), "left").withColumns(
            preserved_exprs
        )
    unchanged_df = target_df.join(changed_keys_df, list(key_cols), "left_anti")
    return unchanged_df.unionByName(changes_df.select(*target_df.columns)).select(
        *target_df.columns
    )
