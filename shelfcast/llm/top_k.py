"""Exact top-k search over integer vectors, pruned by segment statistics (Hwang et al., 2012).

Split two vectors into segments of n components. Their squared distance is at least the sum over the
segments of n * ((difference of means)^2 + (difference of standard deviations)^2). Shorter segments
give a tighter but more expensive bound, so candidates are filtered from coarse to fine, and only
those that remain are scored exactly. Since 2 * <q, x> = |q|^2 + |x|^2 - distance^2, the bound also
applies to inner products.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.arrays import expand_run_lengths
from shelfcast.llm.workers import prepare_workers
from shelfcast.sources.scratch import materialize

Pairs = tuple[np.ndarray, np.ndarray]

# Score coefficients per metric: (inner product weight, weight of each vector's squared norm).
METRICS = {"inner_product": (1, 0), "euclidean": (2, -1)}
_INTEGER_TYPE_LIMITS = {
    "byte": 1 << 7,
    "short": 1 << 15,
    "int": 1 << 31,
    "long": 1 << 63,
}
_MATCH_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
# Bounds are relaxed by this fraction of the squared norms, far more than any rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Approximate cost of computing one pair individually, relative to one pair in a matrix product.
_SINGLE_PAIR_COST = 30
# Above this many block pairs, each task processes several pairs sequentially.
_MAX_TASKS = 50_000
_QUERIES_AT_ONCE = 2048
_CANDIDATES_AT_ONCE = 128
_COMPONENTS_AT_ONCE = 1 << 15


def quantize(vectors: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Non-finite components become null."""
    return F.transform(
        vectors.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    block_components: int = 1 << 23,
) -> DataFrame:
    """Return the top ``k`` candidates for each query.

    The result has the columns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. The
    score is the inner product or the negated squared distance, and must fit in 64 bits. Ties go to
    the smaller id, and a query never matches its own id. Rows with a null id, vector or component
    are dropped. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Shorter vectors are right-padded with zeros.

    Both inputs are hash-partitioned into blocks of about ``block_components`` components. Each
    pair of blocks (a tile) is searched in one task, which returns up to ``k`` rows per query, so
    no vectors are broadcast or collected.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"the metric must be one of {list(METRICS)}, and k at least 1")
    prepare_workers(queries.sparkSession)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    queries, num_query_blocks = _assign_blocks(queries, "query_block", block_components)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_components, parallelism
    )

    def group_by_tile(
        df: DataFrame, other_block_col: str, num_other_blocks: int
    ) -> GroupedData:
        """Replicate each row for every block of the other input and group by tile.

        Tiles are compute-heavy for their size, so the partition count is set explicitly to stop
        Spark from coalescing small partitions.
        """
        tile = F.col("query_block").cast("long") * num_candidate_blocks + F.col(
            "candidate_block"
        )
        df = df.withColumn(other_block_col, _explode_range(num_other_blocks))
        df = df.select(tile.alias("tile"), "vec_id", "vector")
        return df.repartition(
            min(num_query_blocks * num_candidate_blocks, _MAX_TASKS), "tile"
        ).groupBy("tile")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return search_block(query_table, candidate_table, k, metric)

    matches = (
        group_by_tile(queries, "candidate_block", num_candidate_blocks)
        .cogroup(group_by_tile(candidates, "query_block", num_query_blocks))
        .applyInArrow(search_tile, from_arrow_schema(_MATCH_SCHEMA))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class SegmentIndex:
    """A batch of vectors with their segment statistics at each resolution.

    The vector width must be a power of two. A score is ``weight`` times the inner product, plus
    the ``offsets`` of both vectors. ``margins`` are these offsets plus a rounding tolerance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, metric: str) -> None:
        self.ids, self.vectors = ids, vectors
        self.weight, norm_weight = METRICS[metric]
        self.offsets = norm_weight * np.square(vectors).sum(axis=1)
        self.margins = (norm_weight + _ROUNDING_TOLERANCE) * np.square(
            vectors, dtype=float
        ).sum(axis=1)
        lengths = [2**power for power in range(1, vectors.shape[1].bit_length(), 2)]
        self.levels = [self._statistics(length) for length in reversed(lengths)]

    def _statistics(self, length: int) -> np.ndarray:
        """Compute the mean and standard deviation of each segment.

        Values are scaled so that the distance between two rows is a lower bound on the distance
        between their vectors.
        """
        segments = self.vectors.reshape(len(self.vectors), -1, length)
        return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
            length
        )


def survivors(
    queries: SegmentIndex, candidates: SegmentIndex, min_scores: np.ndarray
) -> Pairs:
    """Return the index pairs whose score upper bound meets the query's minimum at every level.

    Pairs with the same id are excluded.
    """
    min_products = (
        (min_scores - queries.margins)[:, None] - candidates.margins
    ) / queries.weight
    mask = queries.ids[:, None] != candidates.ids
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        if np.count_nonzero(mask) * _SINGLE_PAIR_COST > mask.size:
            mask &= query_stats @ candidate_stats.T >= min_products
        else:
            pairs = mask.nonzero()
            mask[pairs] = (
                _compute_inner_products(query_stats, candidate_stats, pairs)
                >= min_products[pairs]
            )
    return mask.nonzero()


def search_block(
    query_table: pa.Table, candidate_table: pa.Table, k: int, metric: str
) -> pa.Table:
    """Return the top ``k`` matches in a candidate block for each query in a query block."""
    if not len(query_table) or not len(candidate_table):
        return _MATCH_SCHEMA.empty_table()
    max_lengths = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (query_table, candidate_table)
    )
    build_indexes = partial(
        _build_segment_indexes,
        width=2 ** math.ceil(math.log2(max(2, *max_lengths))),
        metric=metric,
    )
    candidate_table = candidate_table.sort_by("vec_id")
    return pa.concat_tables(
        _find_top_k(
            queries,
            build_indexes(candidate_table, first=k, most=_CANDIDATES_AT_ONCE),
            k,
        )
        for queries in build_indexes(
            query_table, first=_QUERIES_AT_ONCE, most=_QUERIES_AT_ONCE
        )
    )


def _find_top_k(
    queries: SegmentIndex, candidate_batches: Iterable[SegmentIndex], k: int
) -> pa.Table:
    """Scan the candidate batches, keeping a running top ``k`` for each query.

    Batches must be in ascending id order, so a later candidate loses ties and has to strictly
    exceed the current k-th best score.
    """
    top_matches = np.empty((3, 0), np.int64)
    min_scores = np.full(len(queries.ids), -np.inf)
    for candidates in candidate_batches:
        rows, columns = pairs = survivors(queries, candidates, min_scores)
        scores = queries.weight * _compute_inner_products(
            queries.vectors, candidates.vectors, pairs
        )
        scores += queries.offsets[rows] + candidates.offsets[columns]
        new_matches = np.stack([rows, candidates.ids[columns], scores])[
            :, scores >= min_scores[rows]
        ]

        rows, ids, scores = top_matches = np.hstack([top_matches, new_matches])
        order, (_, ranks) = np.lexsort((ids, -scores, rows)), expand_run_lengths(
            np.bincount(rows)
        )
        kth_indices = order[ranks == k - 1]
        min_scores[rows[kth_indices]] = scores[kth_indices] + 1
        top_matches = top_matches[:, order[ranks < k]]
    rows, ids, scores = top_matches
    return pa.table([queries.ids[rows], ids, scores], _MATCH_SCHEMA)


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, pairs: Pairs
) -> np.ndarray:
    """Compute the inner product of each pair of rows, in batches to keep temporary copies small."""
    (rows, columns), batch_size = pairs, math.ceil(_COMPONENTS_AT_ONCE / left.shape[1])
    products = np.empty(len(rows), left.dtype)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        operands = left.take(rows[batch], axis=0), right.take(columns[batch], axis=0)
        products[batch] = np.einsum("ij,ij->i", *operands)
    return products


def _build_segment_indexes(
    rows: pa.Table, first: int, most: int, width: int, metric: str
) -> Iterator[SegmentIndex]:
    """Yield a segment index for each batch of rows.

    Batch sizes start at ``first`` and double up to ``most``, so pruning thresholds are set early.
    """
    start = 0
    while start < len(rows):
        batch = rows.slice(start, min(max(start, first), most))
        vectors = batch["vector"].combine_chunks()
        matrix = np.zeros((len(batch), width), np.int64)
        matrix[expand_run_lengths(vectors.value_lengths().to_numpy())] = (
            vectors.flatten().to_numpy()
        )
        yield SegmentIndex(batch["vec_id"].to_numpy(), matrix, metric)
        start += len(batch)


def _assign_blocks(
    rows: DataFrame, block_col: str, block_components: int, min_blocks: int = 1
) -> tuple[DataFrame, int]:
    """Drop invalid rows, deduplicate by id and assign each vector to a block by hashing its id.

    Return the vectors, downcast to the narrowest integer type that fits, and the number of blocks.
    """
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = rows.where(F.col("vec_id").isNotNull() & ~F.exists("vector", F.isnull))
    valid_df = materialize(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )
    stats_df = valid_df.selectExpr(
        "count(*) * max(size(vector))",
        "min(array_min(vector))",
        "max(array_max(vector))",
    )
    num_components, min_value, max_value = (value or 0 for value in stats_df.first())
    num_blocks = max(math.ceil(num_components / block_components), min_blocks)
    narrowest_type = next(
        name
        for name, limit in _INTEGER_TYPE_LIMITS.items()
        if -limit <= min_value <= max_value < limit
    )
    columns = {
        "vector": F.col("vector").cast(f"array<{narrowest_type}>"),
        block_col: F.pmod(F.hash("vec_id"), F.lit(num_blocks)),
    }
    return valid_df.withColumns(columns), num_blocks


def _explode_range(stop: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(stop - 1)))
