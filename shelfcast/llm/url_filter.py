"""Classify URLs as allowed or blocked using rules, falling back to boosted trees on lexical features.

Parsing, rule matching, feature extraction, training and scoring are all DataFrame expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import record
from shelfcast.llm.boosting import (
    BoostingParams,
    Tree,
    feature_array,
    fit_trees,
    probability,
)
from shelfcast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and the size-limited table of suffix statistics used to compute features."""

    suffixes: DataFrame
    block_rate: float
    trees: list[Tree]


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``url`` and a boolean ``blocked`` label for each row that matches a rule."""
    verdicts = pages.select("url", *_parts()).withColumn(
        "verdict", _longest_matching_rule(rules)["verdict"]
    )
    return verdicts.select("url", (F.col("verdict") == BLOCK).alias("blocked")).dropna()


def fit_url_model(
    labelled: DataFrame,
    boosting: BoostingParams = BoostingParams(),
    max_suffixes: int = 10_000,
) -> UrlModel:
    """Fit a model on rows with a ``url`` and a boolean ``blocked`` label, ignoring null labels.

    The model stores the frequency and block rate of the ``max_suffixes`` most common host suffixes
    (top-level domains). Any other suffix is treated as unseen and gets the overall block rate.
    """
    urls = labelled.select("url", *_parts(), F.col("blocked").alias("label")).dropna(
        subset="label"
    )
    urls = materialize(urls, "urls")
    suffix_counts = urls.groupBy(_suffix_key()).agg(
        F.count("*").alias("suffix_urls"), F.count_if("label").alias("suffix_blocked")
    )
    top_suffixes = suffix_counts.orderBy(F.desc("suffix_urls"), "suffix").limit(
        max_suffixes
    )
    suffix_stats = materialize(top_suffixes, "suffixes")
    block_rate = urls.agg((F.count_if("label") + 1) / (F.count("*") + 2)).first()[0]
    examples = _with_features(urls, suffix_stats, block_rate)
    return UrlModel(suffix_stats, block_rate, fit_trees(examples, boosting))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    ``rule`` is null and scores above 0.5 are blocked; a model fitted without labels allows the URL.
    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. A URL that is null or has no ``://`` has an empty host and path. Rows are classified
    independently, without a shuffle, so null and duplicate ids are preserved. Only ``url`` affects
    the classification.
    """
    urls = pages.select("page_id", "url", *_parts())
    urls = _with_features(urls, model.suffixes, model.block_rate)
    urls = urls.withColumns(
        {"best": _longest_matching_rule(rules), "block_score": probability(model.trees)}
    )
    model_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("best.verdict", model_verdict).alias("verdict")
    return urls.select("page_id", "host", "path", "best.rule", verdict, "block_score")


def lexical_features() -> dict[str, Column]:
    """Return unscaled feature expressions over ``url``, ``host``, ``path`` and ``query``."""
    url = F.coalesce("url", F.lit(""))
    return {
        "length": F.length(url),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": F.regexp_count("host", F.lit("[^.]+")),
        "path_depth": F.regexp_count("path", F.lit("[^/]+")),
        "host_hyphens": _count_characters(F.col("host"), "-"),
        "parameters": F.regexp_count("query", F.lit("[^&;]+")),
        "suffix_length": F.length(_suffix()),
        "extension_length": F.length(F.regexp_extract("path", r"\.([^./]*+)$", 1)),
        "digit_percent": 100
        * _count_characters(url, digits)
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
    }


def _parts() -> list[Column]:
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    return [host.alias("host"), path.alias("path"), query.alias("query")]


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching rule's name (``rule``) and ``verdict``, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            record(rule=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    """Add the ``features`` column, with entropy in units of 1/16 bit and rates in percent."""
    url_count, blocked_count = (
        F.coalesce(name, F.lit(0)) for name in ("suffix_urls", "suffix_blocked")
    )
    features = lexical_features()
    features["entropy"] *= 16
    features["suffix_block_percent"] = (
        100 * (blocked_count + 10 * block_rate) / (url_count + 10)
    )
    features["suffix_frequency"] = F.log2(url_count + 1)
    joined = urls.withColumn("suffix", _suffix_key()).join(
        F.broadcast(suffix_stats), "suffix", "left"
    )
    return joined.select(*urls.columns, feature_array(list(features.values())))


def _suffix() -> Column:
    return F.substring_index("host", ".", -1)


def _suffix_key() -> Column:
    return F.xxhash64(_suffix()).alias("suffix")


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits, using run lengths of the sorted characters as counts."""
    sorted_chars = F.array_join(
        F.sort_array(F.regexp_extract_all(text, F.lit("(?s)."), 0)), ""
    )
    runs = F.regexp_extract_all(sorted_chars, F.lit(r"(?s)(.)\1*+"), 0)
    n_log_n_sum = F.aggregate(
        runs, F.lit(0.0), lambda acc, run: acc + _n_log_n(F.length(run))
    )
    length = F.greatest(F.length(text), F.lit(1))
    return F.log2(length) - n_log_n_sum / length


def _n_log_n(count: Column) -> Column:
    return count * F.log2(count)
