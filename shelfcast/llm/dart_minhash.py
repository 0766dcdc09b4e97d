"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element's hash seeds a unit-rate Poisson process of points (darts) in the weight-rank plane.
A dart hits a set if its weight coordinate is below that element's weight. Each dart is assigned to
one signature coordinate, which keeps the hit with the lowest rank. Two sets match in a coordinate
with probability equal to their weighted Jaccard similarity.

Only darts below a rank limit are generated, so a signature of k coordinates costs about k log k
darts plus one pass over the elements, instead of k hashes per element.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from shelfcast.llm.arrays import HASH_STEP, mix64, expand_run_lengths
from shelfcast.llm.shingles import Bags

# Lookup table from 16 bits of a cell's hash to its dart count, Poisson distributed with mean 1.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute a signature of length ``num_hashes`` per set, using dart ranks as fingerprints."""
    min_ranks = np.full((bags.size, num_hashes), np.inf)
    total_weights = bags.totals()
    expected_darts = num_hashes * (math.log(num_hashes) + 2)
    bags = bags.where(bags.weights > 0)
    while len(bags.elements):
        for set_ids, coord_bits, ranks in _iter_dart_hits(
            bags, expected_darts / total_weights[bags.owners]
        ):
            np.minimum.at(
                min_ranks.ravel(),
                set_ids * num_hashes + (coord_bits * num_hashes >> 16),
                ranks,
            )
        bags = bags.where(np.isinf(min_ranks).any(axis=1)[bags.owners])
        expected_darts *= 2
    return min_ranks.view(np.uint64)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band to a signed key. Two sets share a key if the entire band matches."""
    salts = np.arange(signatures.shape[1], dtype=np.uint64) * HASH_STEP
    banded = mix64(signatures + salts).reshape(len(signatures), num_bands, -1)
    return banded.sum(axis=2).view(np.int64)


def _iter_dart_hits(
    bags: Bags, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hits in each region that any element overlaps. Regions double in width and height."""
    for column in count():
        in_weight_range = bags.weights > 2**column - 1
        if not in_weight_range.any():
            return
        bags = bags.where(in_weight_range)
        rank_limits = rank_limits[in_weight_range]
        for row in range(math.ceil(math.log2(1 + rank_limits.max()))):
            in_rank_range = rank_limits > 2**row - 1
            yield _throw_darts(
                bags.where(in_rank_range), rank_limits[in_rank_range], column, row
            )


def _throw_darts(
    bags: Bags, rank_limits: np.ndarray, column: int, row: int
) -> tuple[np.ndarray, ...]:
    """Return the set index, 16-bit coordinate selector and rank of each dart hit in a region.

    The region is a grid of unit-area cells. Only cells within the weight and rank limits are hashed.
    """
    min_weight = 2**column - 1
    min_rank = 2**row - 1
    cell_height = 2.0 ** (row - column)
    x_limits = (bags.weights - min_weight) * cell_height
    y_limits = (rank_limits - min_rank) / cell_height
    num_x_cells = np.minimum(np.ceil(x_limits), 2**row).astype(np.int64)
    num_y_cells = np.minimum(np.ceil(y_limits), 2**column).astype(np.int64)

    element_idx, cell_positions = expand_run_lengths(num_x_cells * num_y_cells)
    y, x = np.divmod(cell_positions, num_x_cells[element_idx])
    region_hashes = mix64(bags.elements + np.uint64(column << 8 | row))
    cell_hashes = mix64(
        region_hashes[element_idx] + (y << row | x).view(np.uint64) * HASH_STEP
    )
    cell_idx, dart_idx = expand_run_lengths(
        _POISSON_DART_COUNTS[cell_hashes.astype(np.uint16)]
    )
    dart_hashes = mix64(
        cell_hashes[cell_idx] + (dart_idx + 1).view(np.uint64) * HASH_STEP
    ).view(np.int64)

    element_idx = element_idx[cell_idx]
    dart_x = x[cell_idx] + (dart_hashes >> 32 & 0xFFFF) / 2**16
    dart_y = y[cell_idx] + (dart_hashes & 0xFFFFFFFF) / 2**32
    is_hit = (dart_x < x_limits[element_idx]) & (dart_y < y_limits[element_idx])
    ranks = min_rank + dart_y[is_hit] * cell_height
    return bags.owners[element_idx[is_hit]], dart_hashes[is_hit] >> 48 & 0xFFFF, ranks
