"""Test model fits that have a unique solution against brute-force NumPy implementations."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.domain import HEADLINE_INDICATORS
from shelfcast.forecasting import queries
from tests.compare import assert_same_rows, run_sql, to_pandas
from tests.tables import month

SERIES_KEY = ["retailer_id", "state", "category"]
LAG_FEATURES = ["prev_month", "prev_2month", "prev_year", "moving_avg_3m"]
CONTEXT_FEATURES = [
    *("month_sin", "month_cos", "is_holiday_season", "is_winter"),
    *("normalized_confidence", "normalized_unemployment"),
    *("is_hot", "is_freezing"),
]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_log_sales(data_dir: str) -> pd.DataFrame:
    rows = to_pandas(run_sql("category_sales", data_dir)).query("sales > 0")
    return rows.assign(
        y=np.log(rows.sales), t=[m.year * 12 + m.month - 1 for m in rows.month]
    )


def assert_rows(result_df, expected: list[tuple]):
    assert expected
    assert_same_rows(
        result_df, pd.DataFrame(expected, columns=result_df.columns), tolerance=1e-7
    )


def test_holt_winters_forecast(spark, data_dir):
    expected = []
    for key, rows in load_log_sales(data_dir).groupby(SERIES_KEY):
        y = dict(zip(rows.t, rows.y, strict=True))
        first_year = range(min(y), min(y) + 12)
        if not all(t in y for t in first_year):
            continue
        level, trend = np.mean([y[t] for t in first_year]), 0.0
        seasonal = {t % 12: y[t] - level for t in first_year}
        for t in range(min(y) + 12, max(y) + 1):
            error = y[t] - (level + trend + seasonal[t % 12]) if t in y else 0.0
            level += trend + 0.3 * error
            trend += 0.01 * error
            seasonal[t % 12] += 0.15 * error
        for horizon in range(1, 13):
            t = max(y) + horizon
            forecast = np.exp(level + horizon * trend + seasonal[t % 12])
            expected.append((*key, horizon, month(t, 0), forecast))
    assert_rows(queries.seasonal_smoothing_forecast(spark, data_dir), expected)


def test_like_for_like_index(spark, data_dir):
    expected = []
    for category, rows in load_log_sales(data_dir).groupby("category"):
        rows = rows.assign(series=rows.groupby(SERIES_KEY).ngroup())
        connected = rows[rows.month == rows.month.min()]
        for _ in rows.month.unique():
            connected = rows[
                rows.series.isin(rows.series[rows.month.isin(connected.month)])
            ]
        month_dummies = pd.get_dummies(connected.month, drop_first=True)
        design_matrix = np.hstack(
            [month_dummies, pd.get_dummies(connected.series)]
        ).astype(float)
        effects = np.linalg.lstsq(design_matrix, connected.y)[0][
            : month_dummies.shape[1]
        ]
        index = {
            rows.month.min(): 100,
            **dict(zip(month_dummies, 100 * np.exp(effects), strict=True)),
        }
        counts = rows.groupby("month").size()
        expected += [
            (category, period, count, index.get(period))
            for period, count in counts.items()
        ]
    assert_rows(queries.like_for_like_index(spark, data_dir), expected)


def test_macro_sensitivity(spark, data_dir):
    macro = to_pandas(run_sql("staged_macro", data_dir)).set_index("month")[
        [*HEADLINE_INDICATORS]
    ]
    expected = []
    for key, pairs in to_pandas(run_sql("yearly_pairs", data_dir)).groupby(
        ["state", "category"]
    ):
        current = macro.reindex(pairs.month)
        prior = macro.reindex(pairs.prior_month)
        changes = current.to_numpy() - prior.to_numpy()
        is_complete = ~np.isnan(changes).any(axis=1)
        if is_complete.sum() >= 24:
            design_matrix = np.column_stack(
                [np.ones(is_complete.sum()), changes[is_complete]]
            )
            coefs, _, rank, _ = np.linalg.lstsq(
                design_matrix, np.log(pairs.sales / pairs.prior)[is_complete]
            )
            expected.append(
                (*key, is_complete.sum(), *(coefs if rank == 4 else [None] * 4))
            )
    assert_rows(queries.macro_sensitivity(spark, data_dir), expected)


def iter_regression_data(data_dir: str):
    features = to_pandas(run_sql("forecast_features", data_dir)).dropna(
        subset=CONTEXT_FEATURES
    )
    for category in ("445", "448"):
        rows = features.rename(
            columns=lambda name, suffix=f"_{category}": name.removesuffix(suffix)
        )
        yield category, rows[(rows[["target", *LAG_FEATURES]] > 0).all(axis=1)]


def predict(train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, inputs: int) -> np.ndarray:
    def build_design_matrix(rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(rows)), np.log(rows[LAG_FEATURES]), rows[CONTEXT_FEATURES]]
        )

    train_matrix = build_design_matrix(train_pdf)
    independent_cols = []
    for index in range(inputs + 1):
        if np.linalg.matrix_rank(train_matrix[:, [*independent_cols, index]]) > len(
            independent_cols
        ):
            independent_cols.append(index)
    coefs = np.linalg.lstsq(
        train_matrix[:, independent_cols], np.log(train_pdf.target)
    )[0]
    return np.exp(build_design_matrix(test_pdf)[:, independent_cols] @ coefs)
