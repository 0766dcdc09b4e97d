"""Least-squares regression from sums of cross products.

A single pass over the data produces a small Gram matrix per group. The matrices are additive, so
models can be fitted on any union of groups and any subset of features without another pass.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# A feature is considered collinear when the preceding features leave less than this fraction of
# its sum of squares unexplained.
REDUNDANCY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: the intercept, plus each retained feature's coefficient and training mean."""

    intercept: float
    coefficients: dict[str, float]
    means: dict[str, float]

    def fitted(self) -> Column:
        """Return an expression that computes the fitted value from the feature columns."""
        terms = (
            f"{weight!r}D * `{name}`" for name, weight in self.coefficients.items()
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def rounded(self, decimals: int) -> "LinearModel":
        """Return a copy with rounded parameters, whose last digits depend on summation order."""
        weights = {
            name: round(weight, decimals) for name, weight in self.coefficients.items()
        }
        return LinearModel(round(self.intercept, decimals), weights, self.means)

    def fitted_at_means(self) -> float:
        """Return the fitted value with every feature at its training mean."""
        return self.intercept + sum(
            w * self.means[name] for name, w in self.coefficients.items()
        )

    def contribution(self, inputs: Sequence[str]) -> Column:
        """Return the contribution of ``inputs`` to the fitted value, relative to their means."""
        features = (name for name in inputs if name in self.coefficients)
        terms = (
            self.coefficients[name] * (F.col(name) - self.means[name])
            for name in features
        )
        return sum(terms, F.lit(0.0))


@dataclass(frozen=True)
class Moments:
    """The Gram matrix (sums of pairwise products) of the constant 1 and a set of variables."""

    variables: tuple[str, ...]
    products: np.ndarray

    @property
    def row_count(self) -> int:
        """The number of rows aggregated."""
        return int(self.products[0, 0])

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.variables, self.products + other.products)

    def fit(self, target: str, inputs: Sequence[str]) -> LinearModel:
        """Fit an OLS model, dropping features that are constant or collinear with earlier ones."""
        index_by_name = {
            name: index for index, name in enumerate(self.variables, start=1)
        }
        selected_indices = [0]
        for index in (index_by_name[name] for name in inputs):
            sum_squares = self.products[index, index]
            explained = self.products[selected_indices, index] @ self._solve(
                selected_indices, index
            )
            if sum_squares - explained > REDUNDANCY_TOLERANCE * sum_squares:
                selected_indices.append(index)
        intercept, *weights = self._solve(
            selected_indices, index_by_name[target]
        ).tolist()
        names = [self.variables[index - 1] for index in selected_indices[1:]]
        means = (self.products[0, selected_indices[1:]] / self.row_count).tolist()
        return LinearModel(
            intercept,
            dict(zip(names, weights, strict=True)),
            dict(zip(names, means, strict=True)),
        )

    def _solve(self, inputs: list[int], target: int) -> np.ndarray:
        return np.linalg.solve(
            self.products[np.ix_(inputs, inputs)], self.products[inputs, target]
        )


def collect_moments(
    rows: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute the moments of each group and collect them to the driver.

    Variables must be non-null. Intended for low-cardinality keys, such as category and year.
    """
    terms = [F.lit(1.0), *(F.col(name).cast("double") for name in variables)]
    # One matrix row per output row keeps the aggregate narrow enough for code generation.
    matrix_rows_df = (
        rows.select(
            *keys, *variables, F.posexplode(F.array(*terms)).alias("line", "term")
        )
        .groupBy(*keys, "line")
        .agg(F.array(*(F.sum(F.col("term") * term) for term in terms)))
    )
    matrices = defaultdict(lambda: np.zeros((len(terms), len(terms))))
    for *key, row_index, sums in matrix_rows_df.collect():
        matrices[tuple(key)][row_index] = sums
    return {key: Moments(tuple(variables), matrix) for key, matrix in matrices.items()}


def fit_per_group(
    rows: DataFrame, keys: Sequence[str], target: str, inputs: Sequence[str]
) -> DataFrame:
    """Fit a least-squares model per group in Spark, for a few features and any number of groups.

    Returns ``observations``, ``intercept`` and a coefficient column named after each feature. The
    intercept and coefficients are null where the fit has no unique solution.
    """
    variables = [*inputs, target]

    def get_entry(a: str, b: str) -> Column:
        return F.col(f"{a}_by_{b}")

    equations_df = rows.groupBy(*keys).agg(
        F.count("*").alias("observations"),
        *(F.avg(name).alias(f"mean_{name}") for name in variables),
        *(F.avg(F.col(name) * F.col(name)).alias(f"square_{name}") for name in inputs),
        *(
            F.covar_pop(a, b).alias(f"{a}_by_{b}")
            for a, b in combinations_with_replacement(variables, 2)
        ),
    )
    # Run Gaussian elimination on the covariance matrix. A collinear feature gets a null pivot,
    # which makes every coefficient null.
    for step, name in enumerate(inputs):
        pivot_threshold = REDUNDANCY_TOLERANCE * F.col(f"square_{name}")
        pivot = F.when(get_entry(name, name) > pivot_threshold, get_entry(name, name))
        remaining_pairs = combinations_with_replacement(variables[step + 1 :], 2)
        equations_df = equations_df.withColumn(f"{name}_by_{name}", pivot).withColumns(
            {
                f"{a}_by_{b}": get_entry(a, b)
                - get_entry(name, a) * get_entry(name, b) / get_entry(name, name)
                for a, b in remaining_pairs
            }
        )
    for step, name in reversed(list(enumerate(inputs))):
        solved_sum = sum(
            (get_entry(name, solved) * F.col(solved) for solved in inputs[step + 1 :]),
            F.lit(0.0),
        )
        equations_df = equations_df.withColumn(
            name, (get_entry(name, target) - solved_sum) / get_entry(name, name)
        )
    mean_contribution = sum(F.col(name) * F.col(f"mean_{name}") for name in inputs)
    intercept = (F.col(f"mean_{target}") - mean_contribution).alias(INTERCEPT)
    return equations_df.select(*keys, "observations", intercept, *inputs)
