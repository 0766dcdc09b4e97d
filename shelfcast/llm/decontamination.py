"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed is a hash of the words at a mask's 1 positions; words at its 0 positions may differ.
Seeds are generated at every position in the documents and the benchmark, then joined. Each hit is
verified against its surrounding context. All steps use native DataFrame expressions.

Benchmarks repeat stock phrases, such as "which of the following is true". For seeds shared by many
items, the join key also includes an anchor (a rare nearby word), so that a document containing the
phrase doesn't fan out to all of those items.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.intermediates import IntermediateStore
from shelfcast.llm.joins import BloomFilter, skew_join_aggregate
from shelfcast.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Padding values for documents and benchmark items. They differ so that padding never matches.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = 0, 1
# Out-of-range context offset used as a sentinel for an unanchored seed.
_NO_ANCHOR = -1


@dataclass(frozen=True)
class SeedConfig:
    """Seed settings. An overlap is ``window`` aligned words with at most ``tolerance()`` mismatches.

    The tolerance is the most mismatches for which the masks guarantee a hit. By default, an overlap
    needs 13 of 16 words to match. An item shorter than the window must appear in full, with a
    tolerance based on its length. An item shorter than every mask is hashed as a single seed and
    must match exactly.

    Seeds occurring more than ``crowd`` times in the benchmark are anchored. This does not affect
    the results.
    """

    masks: tuple[str, ...] = ("1110111", "111010000011")
    window: int = 16
    crowd: int = 16

    def __post_init__(self) -> None:
        if not max(map(len, self.masks)) <= self.window <= 31:
            raise ValueError("the window must hold every mask, and at most 31 words")

    @property
    def reach(self) -> int:
        """Maximum offset of a seed, in words, from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def tolerance(self, length: int) -> int:
        """Return the most substitutions in ``length`` words that always leave a seed intact, or -1."""
        if 0 < length < min(map(len, self.masks)):
            return 0
        seed_masks = [
            int(m, 2) << shift
            for m in self.masks
            for shift in range(length - len(m) + 1)
        ]
        word_bits = [1 << offset for offset in range(length)]
        for num_mismatches in range(length + 1):
            for mismatch_mask in map(sum, combinations(word_bits, num_mismatches)):
                if all(seed_mask & mismatch_mask for seed_mask in seed_masks):
                    return num_mismatches - 1
        return length


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` pair that overlaps anywhere in their texts.

    ``first_word`` and ``last_word`` are the zero-based bounds of the matching words in the
    document, and ``matches`` is the highest match count in any window. Words are runs of letters
    and digits, so case, whitespace and punctuation are ignored. Null and empty texts never match.
    Rows with the same id, including null, are aggregated together. Other columns are ignored.
    """
    verified = _verify_hits(find_seed_hits(docs, benchmark, config), config)
    start = F.col("position") - config.reach
    match_mask = F.col("matched")
    return verified.groupBy("doc_id", "item_id").agg(
        F.min(start + _highest_bit(match_mask.bitwiseAND(-match_mask))).alias(
            "first_word"
        ),
        F.max(start + _highest_bit(match_mask)).alias("last_word"),
        F.max("matches").alias("matches"),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matched item count (``n_items``)."""
    overlaps = find_benchmark_overlaps(docs, benchmark, config)
    overlap_counts = overlaps.groupBy(F.col("doc_id").alias("leaking")).count()
    joined = docs.select("doc_id").join(
        overlap_counts, F.expr("doc_id <=> leaking"), "left"
    )
    return joined.selectExpr(
        "doc_id", "count IS NOT NULL AS contaminated", "coalesce(count, 0) AS n_items"
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return the rows with no benchmark overlap, unchanged. Null and empty texts are kept.

    Each row is evaluated on its own text, even if its id is null or shared with a contaminated row.
    """
    digest = F.xxhash64(docs["text"])
    texts = docs.select(
        F.struct("doc_id", digest.alias("digest")).alias("doc_id"), "text"
    )
    overlaps = find_benchmark_overlaps(texts, benchmark, config)
    contaminated = materialize(overlaps.select("doc_id.*").distinct(), "leaks")
    condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        digest == contaminated["digest"]
    )
    bloom = BloomFilter(docs, contaminated, "doc_id")
    return bloom.rejected().unionByName(
        bloom.passed().join(contaminated, condition, "left_anti")
    )


def find_seed_hits(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return candidate hits, pairing a document's ``context`` with an item's ``expected`` words."""
    intermediates = IntermediateStore(benchmark)
    item_seeds = _generate_seeds(
        benchmark, "item_id", _OUTSIDE_ITEM, config, config.masks
    )
    contiguous_masks = _build_contiguous_masks(benchmark, config)
    for mask in contiguous_masks:
        exact_seeds = _generate_seeds(
            benchmark, "item_id", _OUTSIDE_ITEM, config, (mask,)
        )
        item_seeds = item_seeds.union(exact_seeds.where(F.col("length") == len(mask)))
    item_seeds = _with_context(item_seeds, config)
    item_seeds = item_seeds.select(
        "item_id", "seed", "context", _min_matching_words(config).alias("required")
    )
    item_seeds = intermediates.store(item_seeds.distinct(), "seeds")
    seed_index = _build_anchored_seeds(item_seeds, config).withColumnRenamed(
        "context", "expected"
    )
    seed_index = intermediates.store(seed_index, "anchors")

    doc_seeds = _generate_seeds(
        docs, "doc_id", _OUTSIDE_DOCUMENT, config, (*config.masks, *contiguous_masks)
    )
    doc_seeds = BloomFilter(doc_seeds, item_seeds, "seed").passed()
    hits = _with_context(doc_seeds, config).select(
        "doc_id", "position", "seed", "context"
    )
    hits = _with_join_keys(
        hits, F.lit([_NO_ANCHOR, *range(config.reach + config.window)])
    )
    return BloomFilter(hits, seed_index, "key").passed().join(seed_index, "key")


def _build_anchored_seeds(item_seeds: DataFrame, config: SeedConfig) -> DataFrame:
    """Assign join keys to the benchmark seeds so that every overlap matches at least one key.

    If a window allows at most n mismatches, at least one of its n + 1 rarest words must match.
    """
    with_counts = skew_join_aggregate(
        item_seeds, item_seeds.groupBy("seed").count(), "seed"
    )
    is_frequent = F.col("count") > config.crowd
    unanchored = _with_join_keys(
        with_counts.where(~is_frequent).drop("count"), F.lit([_NO_ANCHOR])
    )

    def select_rarest_offsets(start: Column) -> Column:
        window_offsets = F.filter(
            "places", lambda offset: offset.between(start, start + config.window - 1)
        )
        return F.slice(window_offsets, 1, config.window - F.col("required") + 1)

    anchors = F.flatten(
        F.transform(F.lit(list(range(config.reach + 1))), select_rarest_offsets)
    )
    anchors = F.filter(
        F.array_distinct(anchors), lambda i: F.get("context", i) != _OUTSIDE_ITEM
    )
    frequent_seeds = _with_positions_by_rarity(
        with_counts.where(is_frequent).drop("count")
    )
    return unanchored.unionByName(
        _with_join_keys(frequent_seeds, anchors).drop("places")
    )


def _with_positions_by_rarity(item_seeds: DataFrame) -> DataFrame:
    """Add ``places``, the context offsets sorted by ascending word frequency.

    Frequency is the number of contexts with the same seed and the same word at that offset.
    Padding offsets sort first because they are guaranteed mismatches.
    """
    words = item_seeds.select("*", F.posexplode("context").alias("place", "word"))
    words = words.withColumn("key", F.xxhash64("seed", "place", "word"))
    frequency = F.when(F.col("word") == _OUTSIDE_ITEM, 0).otherwise(F.col("count"))
    ranked = F.sort_array(F.collect_list(F.struct(frequency, "place")))
    with_counts = skew_join_aggregate(words, words.groupBy("key").count(), "key")
    return with_counts.groupBy(*item_seeds.columns).agg(ranked["place"].alias("places"))


def _with_join_keys(seeds: DataFrame, offsets: Column) -> DataFrame:
    """Replace each seed with one join ``key`` per offset, hashing the seed, offset and word."""
    exploded = seeds.withColumn("place", F.explode(offsets))
    key = F.xxhash64("seed", "place", F.get("context", F.col("place")))
    return exploded.withColumn("key", key).drop("seed", "place")


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _build_contiguous_masks(
    benchmark: DataFrame, config: SeedConfig
) -> tuple[str, ...]:
    """Return an all-ones mask for each distinct item length shorter than every configured mask."""
    lengths = benchmark.select(F.size(_words()).alias("length"))
    short_lengths = lengths.where(
        F.col("length").between(1, min(map(len, config.masks)) - 1)
    )
    return tuple("1" * row.length for row in sorted(short_lengths.distinct().collect()))


def _generate_seeds(
    texts: DataFrame,
    id_col: str,
    pad_value: int,
    config: SeedConfig,
    masks: tuple[str, ...],
) -> DataFrame:
    """Generate one ``seed`` per mask and ``position``, along with the text's padded ``words``.

    Spark's generated code passes the words array by reference, so it isn't copied for each row.
    """
    left_pad, right_pad = (
        F.array_repeat(F.lit(pad_value), n) for n in (config.reach, config.window)
    )
    words = F.concat(
        left_pad, F.transform(_words(), lambda word: F.xxhash64(word)), right_pad
    )
    length = F.size("words") - config.reach - config.window
    starts = F.array_repeat(F.lit(True), length - min(map(len, masks)) + 1)

    def build_seed(mask: str) -> Column:
        offsets = (
            config.reach + offset for offset, bit in enumerate(mask) if bit == "1"
        )
        seed_words = (F.get("words", F.col("position") + offset) for offset in offsets)
        return F.xxhash64(F.lit(int(mask, 2)), *seed_words)

    return (
        texts.select(id_col, words.alias("words"))
        .select(
            "*",
            length.alias("length"),
            F.posexplode(starts).alias("position", "unused"),
        )
        .withColumn("seed", F.explode(F.array(*map(build_seed, masks))))
    )


def _with_context(seeds: DataFrame, config: SeedConfig) -> DataFrame:
    """Add ``context``, the words spanning every window that can contain the seed."""
    context = F.slice("words", F.col("position") + 1, config.reach + config.window)
    return seeds.withColumn("context", context)


def _min_matching_words(config: SeedConfig) -> Column:
    """Return the number of matching words an overlap requires, given the item's ``length``."""
    required_by_length = [
        length - config.tolerance(length) for length in range(config.window + 1)
    ]
    return F.get(F.lit(required_by_length), F.least("length", F.lit(config.window)))


def _verify_hits(hits: DataFrame, config: SeedConfig) -> DataFrame:
    """Keep the hits that lie in an overlap and add ``matched``, a bitmask of its matching words."""
    offsets = range(config.reach + config.window)
    match_mask = F.expr(
        " + ".join(f"IF(context[{i}] = expected[{i}], {1 << i}L, 0L)" for i in offsets)
    )
    windows = [
        F.col("equal").bitwiseAND((2**config.window - 1) << shift)
        for shift in range(config.reach + 1)
    ]
    overlaps = (
        F.when(F.bit_count(w) >= F.col("required"), w).otherwise(0) for w in windows
    )
    # Explode a single-element array to stop Spark from inlining the expression into every window.
    compared = hits.withColumn("equal", F.explode(F.array(match_mask)))
    return compared.withColumns(
        {
            "matched": reduce(lambda a, b: a.bitwiseOR(b), overlaps),
            "matches": F.array_max(F.array(*map(F.bit_count, windows))),
        }
    ).where("matched != 0")


def _highest_bit(bits: Column) -> Column:
    return F.length(F.bin(bits)) - 1
