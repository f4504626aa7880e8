"""Test that batched computation matches unbatched results and skips completed batches on restart."""

import pytest

from stayline.jobs.evaluation import build_labelled_features
from stayline.models import forests
from stayline.models.forests import WAVE_WORK_SETTING, Forests
from stayline.models.store import ModelSet
from stayline.plans.small import create_local_df
from stayline.plans.waves import content_fingerprint, compute_in_batches
from stayline.plans.workspace import pinned
from stayline.sources.tables import SCHEMAS, read_table
from tests.support import assert_same_table


def test_restart_computes_only_incomplete_batches(spark, tmp_path):
    df = spark.range(100).toDF("row.id")
    batch_sizes = []

    def double_ids(batch_df):
        batch_sizes.append(batch_df.count())
        if len(batch_sizes) == 3:
            raise InterruptedError
        return batch_df.selectExpr("2 * `row.id` AS twice")

    with pytest.raises(InterruptedError):
        compute_in_batches(df, "row.id", 4, double_ids, str(tmp_path))
    result_df = compute_in_batches(
        df.repartition(3), "row.id", 4, double_ids, str(tmp_path)
    )
    assert sorted(row.twice for row in result_df.collect()) == list(range(0, 200, 2))
    assert (
        len(batch_sizes) == 5
        and batch_sizes[2] == batch_sizes[3]
        and sum(batch_sizes) - batch_sizes[2] == 100
    )


@pytest.mark.parametrize("n_rows", [0, 1])
def test_handles_empty_batches(spark, tmp_path, n_rows):
    assert (
        compute_in_batches(
            spark.range(n_rows), "id", 2, lambda batch_df: batch_df, str(tmp_path)
        ).count()
        == n_rows
    )


def test_fingerprint_depends_only_on_content(spark):
    def fingerprint(*rows):
        return content_fingerprint(create_local_df(spark, rows, "a int, b int"))

    assert fingerprint((1, 2), (3, None)) == fingerprint((3, None), (1, 2))
    assert (
        len(
            {
                fingerprint(),
                fingerprint((1, None)),
                fingerprint((None, 1)),
                fingerprint((1, 2), (1, 2)),
                fingerprint((3, 4), (3, 4)),
            }
        )
        == 5
    )


@pytest.mark.parametrize("broadcast_bytes", ["10000000", "0"])
def test_batched_shap_values_are_not_reused_across_forests(
    spark, small_dir, tmp_path, configure, broadcast_bytes
):
    model_set = ModelSet.read(spark, small_dir)
    features_df = pinned(
        build_labelled_features(
            read_table(spark, small_dir, "card_accounts"), model_set
        )
    )
    for tree_filter in ("tree_id % 8 = 0", "tree_id % 8 = 1"):
        forest = Forests(
            model_set.models["forest"].table.filter(tree_filter),
            model_set.settings.features,
        )
        total_work = features_df.count() * forest.nodes().count()
        configure(
            {
                "spark.stayline.broadcastBytes": broadcast_bytes,
                WAVE_WORK_SETTING: str(total_work - 1),
            }
        )
        result_df = forest.explain_in_waves(
            features_df, ["row_id", "customer_age"], str(tmp_path)
        )
        assert_same_table(
            result_df.toArrow(),
            forest.explain(features_df, ["row_id", "customer_age"]).toArrow(),
        )
    assert len(list(tmp_path.glob("*/2_waves/[01]/_SUCCESS"))) == 4


def test_rows_sharing_computation_are_explained_in_one_block(
    spark, tmp_path, configure, monkeypatch
):
    def count_rows(tree, block, out):
        out[0] += block.shape[1]

    configure({"spark.stayline.broadcastBytes": "0"})
    monkeypatch.setattr(forests, "WAVE_WORK", 150_000)
    monkeypatch.setattr(forests, "_add_explanation", count_rows)
    stump = (
        0,
        0,
        "gini",
        ["a", "", ""],
        [0.5, 0.0, 0.0],
        [1, -1, -1],
        [2, -1, -1],
        [1, 1, 0],
        [1, 0, 1],
        None,
    )
    forest = Forests(create_local_df(spark, [stump], SCHEMAS["forest_trees"]), ["a"])
    result_df = forest.explain_in_waves(
        spark.range(150_000).selectExpr("id", "id AS a"), ["id"], str(tmp_path)
    )
    assert result_df.groupBy("base_value").count().collect() == [(150_000, 150_000)]
