"""Test that approximate queries stay within their error bounds on corrupted tables with hot keys."""

import math

import numpy as np
import pytest

from stayline.queries.catalog import QUERIES
from stayline.settings import CHURNED_OUTCOME, MEASURES
from tests.support import pairwise_auc, run_sql


@pytest.fixture(scope="module")
def accounts(odd_dir):
    accounts_pdf = (
        run_sql(odd_dir, "FROM card_accounts")
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
    )
    return accounts_pdf.assign(
        churn=(accounts_pdf.attrition_flag == CHURNED_OUTCOME) * 1
    )


def test_quartiles_by_outcome(spark, odd_dir, accounts):
    actual = QUERIES["numeric_summary_approx"](spark, odd_dir).collect()
    assert len(actual) == 2 * len(MEASURES)
    for row in actual:
        values = np.sort(accounts[row.feature][accounts.churn == row.churn].dropna())
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            min_rank = math.floor((quantile - 0.001) * (row.n - 1))
            max_rank = math.ceil((quantile + 0.001) * (row.n - 1))
            assert values[min_rank] <= estimate <= values[max_rank]


def test_density_curves(spark, odd_dir, accounts):
    actual = (
        QUERIES["density_curves_approx"](spark, odd_dir)
        .toPandas()
        .sort_values("point_no")
    )
    assert set(actual.feature) == {
        name for name in MEASURES if accounts[name].nunique() > 1
    }
    for name, curve in actual.groupby("feature"):
        values = accounts[name].dropna().to_numpy()
        points = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        distances = (points[:, None] - values) / bandwidth
        exact_density = np.exp(-(distances**2) / 2).mean(axis=1) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        assert curve.x.tolist() == pytest.approx(points)
        assert curve.density.tolist() == pytest.approx(
            exact_density, abs=0.01 * exact_density.max()
        )


def test_auc_per_run(spark, odd_dir):
    predictions = run_sql(
        odd_dir,
        "SELECT DISTINCT * FROM prediction_log WHERE true_label IN (0, 1) AND isfinite(score)",
    )
    runs = dict(list(predictions.to_pandas().groupby("run_id")))
    actual = QUERIES["roc_auc_approx"](spark, odd_dir).collect()
    assert sorted(row.run_id for row in actual) == sorted(runs)
    for row in actual:
        labels = runs[row.run_id].true_label
        scores = runs[row.run_id].score
        assert (row.n_positive, row.n_negative) == (
            labels.sum(),
            len(labels) - labels.sum(),
        )
        assert row.auc == (
            pytest.approx(pairwise_auc(labels, scores), abs=0.002)
            if labels.nunique() == 2
            else None
        )


@pytest.mark.parametrize(
    "name", ["numeric_summary_approx", "density_curves_approx", "roc_auc_approx"]
)
def test_empty_tables_return_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
