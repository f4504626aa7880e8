"""Test that splits have exact sizes, are random, and depend only on IDs and the seed."""

import math

import pytest
from pyspark.sql.functions import desc

from stayline.operators import splitting
from stayline.plans.small import create_local_df
from stayline.queries import features, sql
from stayline.settings import CATEGORIES, DEFAULTS
from tests.support import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def held_out(df):
    return {row[0] for row in df.where("is_test").collect()}


def assert_stratified(pdf):
    n_test = -(-3 * len(pdf) // 10)
    assert pdf.is_test.sum() == n_test
    assert pdf.churn[pdf.is_test].sum() == (
        2 * n_test * pdf.churn.sum() + len(pdf)
    ) // (2 * len(pdf))


def assert_independent_of_position(pdf):
    rolling_test_counts = pdf.sort_values("row_id").is_test.rolling(1000).sum().dropna()
    assert rolling_test_counts.between(200, 400).all()


def test_ten_rows_split_seven_to_three(spark):
    df = create_local_df(
        spark, enumerate([0, 1, 0, 1, 0, 0, 0, 1, 1, 0]), "id long, churn int"
    )
    counts = (
        splitting.split(df, "id", 0.3, 42, "churn")
        .groupBy("is_test", "churn")
        .count()
        .collect()
    )
    assert sorted(counts) == [(False, 0, 4), (False, 1, 3), (True, 0, 2), (True, 1, 1)]


def test_split_size_and_apportionment():
    assert [
        splitting.compute_test_size(n, 0.3) for n in (0, 1, 10, 11, 10_127, 10**15)
    ] == [0, 1, 3, 4, 3039, 3 * 10**14]
    assert splitting.apportion(3, [5, 5]) == [1, 2]
    assert splitting.apportion(3039, [8500, 1627]) == [2551, 488]


def test_split_depends_only_on_ids_and_seed(spark):
    df = spark.range(9000).selectExpr(
        "concat('id-', id) AS id", "if(id % 9 = 0, NULL, id % 3) AS class"
    )
    test_ids = held_out(splitting.split(df, "id", 0.25, 42, "class"))
    assert len(test_ids) == 2250
    reordered_df = df.repartition(7).sortWithinPartitions(desc("id"))
    assert held_out(splitting.split(reordered_df, "id", 0.25, 42, "class")) == test_ids
    assert len(held_out(splitting.split(df, "id", 0.25, 43, "class")) & test_ids) < 700


def test_small_class_leaves_last_folds_empty(spark):
    df = create_local_df(
        spark, [(9, 1), (-4, 1), *((i, 0) for i in range(7))], "id long, churn int"
    )
    folds = dict(
        splitting.assign_folds(df, "id", "churn", 5).select("id", "fold").collect()
    )
    assert folds == {-4: 0, 9: 1, 0: 0, 1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 6: 4}


def test_random_split(spark, data_dir):
    pdf = features.split_random(spark, data_dir).toPandas()
    assert set(pdf.n_test) == {pdf.is_test.sum()} == {-(-3 * len(pdf) // 10)}
    assert_independent_of_position(pdf)


def test_prepare_train_test_returns_encoded_accounts_without_nulls(spark, data_dir):
    pdf = features.prepare_train_test(spark, data_dir).toPandas().sort_values("row_id")
    columns = ["row_id", "churn", *DEFAULTS.features]
    expected = (
        run_sql(data_dir, sql.build_statement("encode_accounts"))
        .to_pandas()[columns]
        .dropna()
        .sort_values("row_id")
    )
    assert (pdf[columns].to_numpy() == expected.to_numpy()).all()
    assert_stratified(pdf)
    assert_independent_of_position(pdf)


def test_target_encoding_uses_training_rows_only(spark, data_dir):
    accounts_pdf = run_sql(data_dir, "FROM card_accounts").to_pandas()
    pdf = features.encode_train_only(spark, data_dir).toPandas().merge(accounts_pdf)
    assert_stratified(pdf)
    for category in CATEGORIES:
        rates = pdf[~pdf.is_test].groupby(category).churn.mean().round(2)
        assert pdf[f"{category}_churn"].equals(pdf[category].map(rates))


def test_branch_stratified_split_matches_stratum_quotas(spark, data_dir, as_if_large):
    pdf = features.split_stratified_by_branch(spark, data_dir).toPandas()
    strata = (
        pdf.assign(is_named=pdf.branch_code.notna())
        .fillna("")
        .groupby(["is_named", "branch_code", "churn"])
    )
    n_test = -(-3 * len(pdf) // 10)
    sizes = strata.size()
    quotas = n_test * sizes // len(pdf)
    quotas[
        (-(n_test * sizes % len(pdf)))
        .sort_values(kind="stable")
        .index[: n_test - quotas.sum()]
    ] += 1
    for actual in (
        strata.is_test.sum(),
        strata.stratum_quota.min(),
        strata.stratum_quota.max(),
    ):
        assert actual.tolist() == quotas.tolist()
    assert_independent_of_position(pdf)


def test_group_split_assigns_each_customer_consistently(spark, data_dir):
    split_df = features.split_by_customer_approx(spark, data_dir)
    is_test_by_customer = split_df.toPandas().groupby("customer_id").is_test
    assert (is_test_by_customer.nunique() == 1).all()
    assert abs(is_test_by_customer.first().mean() - 0.3) <= 2.5 / math.sqrt(
        is_test_by_customer.ngroups
    )
    subset_df = split_df.where("row_id % 3 = 0")
    assert held_out(
        splitting.split_by_group(subset_df.drop("is_test"), "customer_id", 0.3, 42)
    ) == held_out(subset_df)


@pytest.mark.parametrize(
    "name",
    [
        "split_random",
        "prepare_train_test",
        "encode_train_only",
        "split_stratified_by_branch",
        "split_by_customer_approx",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(features, name)(spark, empty_dir).collect() == []
