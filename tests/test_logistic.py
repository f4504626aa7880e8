"""Tests that logistic regression converges to the optimum for single, per-fold and per-group fits."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stayline.errors import InvalidDataError
from stayline.models.group_logistic import fit_by_group
from stayline.models.logistic import fit_logistic, fit_coefficients
from stayline.queries import sql, training
from stayline.settings import CATEGORIES, DEFAULTS, MEASURES, LogisticSettings
from tests.brute_force import fit_logistic_irls, logistic_objective
from tests.support import pairwise_auc, run_sql

FEATURES = list(DEFAULTS.features)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_encoded_accounts(data_dir):
    return (
        run_sql(data_dir, sql.build_statement("encode_accounts"))
        .to_pandas()
        .dropna(subset=FEATURES)
        .sort_values("row_id")
    )


def assert_minimises_objective(terms, pdf, features):
    """Assert that the objective reported in ``terms`` (one model) matches its coefficients and the IRLS minimum."""
    values = pdf[features].to_numpy(float)
    labels = pdf.churn.to_numpy()
    coefficients = (
        terms.set_index("term").coefficient[["intercept", *features]].to_numpy()
    )
    min_objective = logistic_objective(
        values, labels, fit_logistic_irls(values, labels)
    )
    assert set(terms.n_rows) == {len(pdf)}
    actual_objective = logistic_objective(values, labels, coefficients)
    assert terms.objective.tolist() == pytest.approx(
        [actual_objective] * len(terms), rel=1e-8
    )
    assert terms.objective.iloc[0] == pytest.approx(min_objective, rel=1e-8)


def test_fit_converges_to_optimum(spark, data_dir):
    assert_minimises_objective(
        training.logistic_fit(spark, data_dir).toPandas(),
        read_encoded_accounts(data_dir),
        FEATURES,
    )


@pytest.mark.parametrize(
    "oddity", ["outlier", "offset", "nearly collinear", "separable"]
)
def test_fit_converges_on_ill_conditioned_data(spark, oddity):
    # Synthetic data whose label depends on x and y, with one numerical edge case per run.
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"x": rng.normal(size=3000) * 1e3, "y": rng.normal(size=3000), "z": 7.0}
    )
    pdf["churn"] = (rng.logistic(size=3000) < pdf.x / 1e3 + pdf.y - 1) * 1
    if oddity == "outlier":
        pdf.loc[0, ["x", "churn"]] = 1e10, 1
    elif oddity == "offset":
        pdf["y"] += 1e7
    elif oddity == "nearly collinear":
        pdf["z"] = (pdf.x + pdf.y).round(2)
    else:
        pdf["churn"] = (pdf.y > 0) * 1
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    terms_df = fit_coefficients(df, ["x", "y", "z"], "churn", LogisticSettings())
    assert_minimises_objective(terms_df.toPandas(), pdf, ["x", "y", "z"])


def test_cross_validation_matches_reference_solver(spark, data_dir):
    pdf = read_encoded_accounts(data_dir)
    for _, class_rows in pdf.groupby("churn"):
        for fold, row_indices in enumerate(
            np.array_split(class_rows.index.to_numpy(), 5)
        ):
            pdf.loc[row_indices, "fold"] = fold
    fold_metrics = training.logistic_cross_validation(spark, data_dir).collect()
    assert sorted(row.fold for row in fold_metrics) == list(range(5))
    for row in fold_metrics:
        train = pdf[pdf.fold != row.fold]
        test = pdf[pdf.fold == row.fold]
        coefficients = fit_logistic_irls(
            train[FEATURES].to_numpy(float), train.churn.to_numpy()
        )
        log_odds = coefficients[0] + test[FEATURES].to_numpy(float) @ coefficients[1:]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.accuracy == pytest.approx(((log_odds > 0) == test.churn).mean())
        assert row.auc == pytest.approx(pairwise_auc(test.churn, log_odds), abs=2e-5)


def test_fit_converges_for_each_eligible_branch(spark, data_dir):
    accounts = run_sql(data_dir, "FROM card_accounts").to_pandas()
    accounts = accounts.replace([np.inf, -np.inf], np.nan).dropna(subset=MEASURES)
    accounts["churn"] = (accounts.attrition_flag == "Attrited Customer") * 1
    by_branch = accounts.groupby("branch_code")
    eligible_branches = {
        code: group
        for code, group in by_branch
        if len(group) >= 100 and group.churn.nunique() == 2
    }
    actual = training.logistic_by_branch(spark, data_dir).toPandas()
    assert eligible_branches and set(actual.branch_code) == set(eligible_branches)
    for code, terms in actual.groupby("branch_code"):
        assert_minimises_objective(terms, eligible_branches[code], list(MEASURES))


@pytest.mark.parametrize("block_rows", [10_000, 150])
def test_fit_by_group_handles_collinear_separable_and_multi_block_groups(
    spark, as_if_large, block_rows
):
    rng = np.random.default_rng(4)
    # The synthetic groups include a hot key, a linearly separable group and three that should be skipped.
    group_sizes = {
        "dominant": 2000,
        "separable": 400,
        "plain": 120,
        "one class": 150,
        "small": 99,
        None: 200,
    }
    pdf = pd.DataFrame(
        {"shop": [name for name, size in group_sizes.items() for _ in range(size)]}
    )
    pdf = pdf.assign(id=pdf.index, constant=7.0)
    pdf = pdf.assign(
        x=rng.normal(size=len(pdf)) * 1e4, y=rng.normal(size=len(pdf)) + 1e6
    )
    pdf = pdf.assign(
        total=pdf.x + pdf.y, churn=(rng.logistic(size=len(pdf)) < pdf.x / 1e4 - 1) * 1
    )
    pdf.loc[pdf.shop == "separable", "churn"] = (pdf.x > 0) * 1
    pdf.loc[pdf.shop == "one class", "churn"] = 0
    features = ["x", "y", "total", "constant"]
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    actual = fit_by_group(
        df, "shop", "id", features, "churn", LogisticSettings(), block_rows=block_rows
    ).toPandas()
    assert set(actual.shop) == {"dominant", "separable", "plain"}
    for name, terms in actual.groupby("shop"):
        assert_minimises_objective(terms, pdf[pdf.shop == name], features)


def test_retrained_model_is_compared_on_unseen_customers(spark, data_dir):
    train = read_encoded_accounts(data_dir)
    coefficients = fit_logistic_irls(
        train[FEATURES].to_numpy(float), train.churn.to_numpy()
    )
    known = run_sql(data_dir, "SELECT customer_id FROM card_accounts")[
        "customer_id"
    ].to_pylist()
    holdout = (
        run_sql(data_dir, sql.build_statement("stream_account_upsert"))
        .to_pandas()
        .query("customer_id not in @known")
    )
    scores = run_sql(data_dir, sql.build_statement("stream_scoring")).to_pandas()
    scores = scores.query("model_kind == 'logistic'").dropna(subset="probability")
    rates = run_sql(data_dir, sql.build_statement("category_rates")).to_pandas()
    rates = rates.set_index(["feature", "category_value"]).rounded_rate
    holdout = holdout.assign(
        **{f"{name}_churn": holdout[name].map(rates[name]) for name in CATEGORIES}
    )
    holdout = holdout.dropna(subset=FEATURES)
    holdout = holdout[holdout.update_id.isin(scores.update_id)].set_index("update_id")
    labels = (holdout.attrition_flag == "Attrited Customer") * 1

    expected = {
        None: pairwise_auc(labels, holdout[FEATURES].to_numpy(float) @ coefficients[1:])
    }
    for model_id, model_scores in scores.groupby("model_id"):
        expected[model_id] = pairwise_auc(
            labels, model_scores.set_index("update_id").probability[holdout.index]
        )
    actual = training.retrain_and_compare(spark, data_dir).collect()
    assert {row.n_test for row in actual} == {len(holdout)}
    assert {row.model_id: row.auc for row in actual} == pytest.approx(
        expected, abs=1e-4
    )


def test_single_class_and_empty_inputs(spark, empty_dir):
    with pytest.raises(InvalidDataError, match="both classes"):
        fit_logistic(
            spark.range(5).selectExpr("id", "1 AS churn"),
            ["id"],
            "churn",
            LogisticSettings(),
        )
    assert training.logistic_fit(spark, empty_dir).isEmpty()
    assert training.logistic_by_branch(spark, empty_dir).isEmpty()
    fold_metrics = training.logistic_cross_validation(spark, empty_dir).collect()
    assert sorted(fold_metrics) == [(fold, 0, 0, None, None) for fold in range(5)]
    assert [
        row[1:] for row in training.retrain_and_compare(spark, empty_dir).collect()
    ] == [(0, None)] * 3
