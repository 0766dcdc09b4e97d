"""Test that sketches and samples stay within their documented error bounds."""

import numpy as np
import pytest

from shelfcast.dashboards import queries
from shelfcast.dashboards.accuracy import ERROR_QUANTILE_RANK_ERROR, ERROR_QUANTILES
from shelfcast.dashboards.weather import POINTS_PER_BAND, QUARTILE_RANK_ERROR, QUARTILES
from shelfcast.domain import SALES_KEY
from tests.compare import assert_same_rows, run_sql, to_pandas


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_close(
    actual, groups, quantiles: dict[str, float], rank_error: float
):
    assert sorted(actual.index) == sorted(groups.groups)
    for key, values in groups:
        for name, p in quantiles.items():
            estimate = actual.loc[key, name]
            assert (values < estimate).sum() <= (p + rank_error) * len(values) + 1
            assert (values <= estimate).sum() >= (p - rank_error) * len(values) - 1


def test_sales_quartiles(spark, data_dir):
    keys = ["state", "season", "category"]
    actual = to_pandas(queries.approx_season_box(spark, data_dir))
    groups = to_pandas(run_sql("season_sales", data_dir)).groupby(keys)["sales"]
    exact = groups.agg(row_count="size", min_sales="min", max_sales="max").reset_index()
    assert_same_rows(actual[exact.columns], exact)
    assert_quantiles_close(
        actual.set_index(keys), groups, QUARTILES, QUARTILE_RANK_ERROR
    )


def test_forecast_error_quantiles(spark, data_dir):
    keys = ["month", "category"]
    actual = to_pandas(queries.approx_forecast_error_quantiles(spark, data_dir)).round(
        8
    )
    errors = (
        to_pandas(run_sql("forecast_errors", data_dir))
        .dropna(subset="ape")
        .round({"ape": 8})
    )
    groups = errors.groupby(keys)["ape"]
    assert_same_rows(
        actual[[*keys, "forecasts"]], groups.agg(forecasts="size").reset_index()
    )
    actual = actual.set_index(keys)
    assert_quantiles_close(actual, groups, ERROR_QUANTILES, ERROR_QUANTILE_RANK_ERROR)


def test_retailer_and_series_counts(spark, data_dir):
    keys = ["period", "state", "row_count"]
    estimates = queries.approx_retailer_coverage(spark, data_dir)
    actual = to_pandas(estimates).set_index(keys).sort_index()
    exact = (
        to_pandas(run_sql("retailer_coverage", data_dir)).set_index(keys).sort_index()
    )
    assert actual.index.equals(exact.index)
    np.testing.assert_allclose(actual, exact, rtol=0.03)


def test_scatter_sample_is_representative_of_each_stratum(spark, data_dir):
    strata_cols = ["temp_category", "precipitation_category"]
    sample = to_pandas(queries.weather_scatter_sample(spark, data_dir))
    population = to_pandas(run_sql("retail_mart", data_dir)).dropna(subset=strata_cols)
    assert len(sample.merge(population).drop_duplicates(list(SALES_KEY))) == len(sample)
    for key, stratum in population.groupby(strata_cols):
        stratum_sample = sample.groupby(strata_cols).get_group(key)
        assert len(stratum_sample) == min(len(stratum), POINTS_PER_BAND)
        assert set(stratum_sample.stratum_rows) == {len(stratum)}
        assert stratum_sample.weight.sum() == pytest.approx(len(stratum))
        for name in ("category_445_sales", "month", "retailer_id"):
            values = np.sort(stratum[name])
            sample_cdf = np.searchsorted(
                np.sort(stratum_sample[name]), values, "right"
            ) / len(stratum_sample)
            stratum_cdf = np.searchsorted(values, values, "right") / len(values)
            assert np.abs(sample_cdf - stratum_cdf).max() < 0.2
