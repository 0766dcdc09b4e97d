"""Build weighted sets of word shingles and compute their exact Jaccard similarity."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    HASH_STEP,
    hash_strings,
    mix64,
    lengths_to_offsets,
    expand_run_lengths,
)
from shelfcast.llm.words import split_on_whitespace

_COLUMN_BATCH_SIZE = 2048


class Bags(NamedTuple):
    """A batch of ``size`` weighted sets (bags), stored as parallel arrays sorted by bag index.

    ``elements``, ``weights`` and ``owners`` hold each element's hash, weight and bag index.
    """

    elements: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    size: int

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.owners, self.weights, self.size)

    def offsets(self) -> np.ndarray:
        """Return the start offset of each bag, followed by the total element count."""
        return np.searchsorted(self.owners, np.arange(self.size + 1))

    def where(self, mask: np.ndarray) -> "Bags":
        """Return the same bags with only the elements selected by ``mask``."""
        return Bags(
            self.elements[mask], self.weights[mask], self.owners[mask], self.size
        )


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Return each text's shingles of ``shingle_words`` words, weighted by occurrence count.

    A shorter text yields a single shingle, and a text with no words yields none.
    """
    words = split_on_whitespace(texts)
    hashes = hash_strings(words.distinct)[words.codes]
    word_counts = np.bincount(words.owners, minlength=len(texts))
    bag_ids, positions = expand_run_lengths(word_counts)
    remaining = word_counts[bag_ids] - positions
    shingles = np.zeros_like(hashes)
    for offset in range(shingle_words):
        shingles = shingles * HASH_STEP + np.roll(hashes, -offset) * (
            remaining > offset
        )
    is_valid = (remaining >= shingle_words) | (positions == 0)
    shingles = mix64(shingles[is_valid])
    bag_ids = bag_ids[is_valid]

    for start, stop in pairwise(lengths_to_offsets(np.bincount(bag_ids))):
        shingles[start:stop].sort()
    is_run_start = np.ones(len(shingles), bool)
    is_run_start[1:] = (shingles[1:] != shingles[:-1]) | (bag_ids[1:] != bag_ids[:-1])
    run_starts = np.flatnonzero(is_run_start)
    return Bags(
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        bag_ids[run_starts],
        len(texts),
    )


def compute_pairwise_jaccard(bags: Bags) -> np.ndarray:
    """Return the weighted Jaccard similarity matrix for a small batch of integer-weighted bags."""
    element_idx, occurrence_idx = expand_run_lengths(bags.weights)
    bag_ids = bags.owners[element_idx]
    # Treating each occurrence as a distinct feature reduces the sum of minimum weights to the size
    # of a set intersection.
    features = bags.elements[element_idx] + occurrence_idx.astype(np.uint64) * HASH_STEP
    features, feature_idx = np.unique(features, return_inverse=True)

    # Features that occur in the same bags share a column, so near duplicates need few columns.
    membership_hashes = np.zeros_like(features)
    np.add.at(
        membership_hashes, feature_idx, mix64(bag_ids.astype(np.uint64) + HASH_STEP)
    )
    _, column_idx, column_weights = np.unique(
        membership_hashes, return_inverse=True, return_counts=True
    )
    column_idx = column_idx[feature_idx]

    intersections = np.zeros((bags.size, bags.size))
    for start in range(0, len(column_weights), _COLUMN_BATCH_SIZE):
        batch_weights = column_weights[start : start + _COLUMN_BATCH_SIZE]
        in_batch = (column_idx >= start) & (column_idx < start + len(batch_weights))
        incidence = np.zeros((bags.size, len(batch_weights)))
        incidence[bag_ids[in_batch], column_idx[in_batch] - start] = 1
        intersections += (incidence * batch_weights) @ incidence.T
    totals = bags.totals()
    return intersections / np.maximum(totals[:, None] + totals - intersections, 1)
