"""Profiling queries for the labelled ``card_accounts`` extract. Rows are not deduplicated by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.jobs import exploration
from stayline.operators import correlation, heatmaps, histograms, profile
from stayline.operators.encoding import with_label
from stayline.plans.workspace import get_job_output_dir
from stayline.settings import CATEGORIES, DEFAULTS, MEASURES, STUDY
from stayline.sources.tables import read_table


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_accounts")


def exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all distributions, their breakdowns by outcome and the correlations as one long-format table."""
    return exploration.explore(
        _accounts(spark, data_dir),
        DEFAULTS.under(get_job_output_dir(spark, "exploration_run")),
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five accounts."""
    return profile.head(_accounts(spark, data_dir), "row_id")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape and the number of missing values per column."""
    return profile.null_counts(_accounts(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's count, mean, standard deviation, min, max and exact quartiles."""
    return profile.numeric_summary(_accounts(spark, data_dir), MEASURES)


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measure's quartiles by churn label in one pass, with at most 0.1% rank error."""
    labelled_accounts = with_label(_accounts(spark, data_dir), DEFAULTS.target)
    return profile.approximate_summary(labelled_accounts, MEASURES, DEFAULTS.label)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts, proportions and frequency ranks for each categorical column."""
    return profile.category_shares(_accounts(spark, data_dir), CATEGORIES)


def category_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical column with the raw outcome to show which groups churn."""
    return profile.category_by_outcome(
        _accounts(spark, data_dir), CATEGORIES, DEFAULTS.target.column
    )


def histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's histogram counts and densities, choosing the number of bins automatically."""
    return histograms.automatic_histograms(_accounts(spark, data_dir), MEASURES)


def histogram_ten_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin histograms for each measure and the binary ``STUDY`` label."""
    return histograms.fixed_histograms(
        with_label(_accounts(spark, data_dir), STUDY.target), [*MEASURES, STUDY.label]
    )


def histogram_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's histogram by raw outcome, using the same bins for all outcomes."""
    return histograms.histograms_by_outcome(
        _accounts(spark, data_dir), MEASURES, DEFAULTS.target.column
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the exact kernel density estimate of the yearly transaction count at 200 points."""
    curve = histograms.density_curves(_accounts(spark, data_dir), ["total_trans_ct"])
    return curve.select("point_no", "x", "density", "bandwidth")


def density_curves_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measure's kernel density estimate at 200 points, to within 1%."""
    return histograms.density_curves(_accounts(spark, data_dir), MEASURES, exact=False)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of all measures and the ``STUDY`` label in long format."""
    return correlation.correlations(
        with_label(_accounts(spark, data_dir), STUDY.target), [*MEASURES, STUDY.label]
    )


def correlation_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix in wide format, with one row and one column per measure."""
    return correlation.as_matrix(
        correlation.correlations(_accounts(spark, data_dir), MEASURES), MEASURES
    )


def correlation_plot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's position, colour and marker size for the correlation plot of the measures."""
    return heatmaps.correlation_plot(
        correlation.correlations(_accounts(spark, data_dir), MEASURES), MEASURES
    )


def churn_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of churn rate by education and income, with axes and scales derived from the data."""
    labelled_accounts = with_label(_accounts(spark, data_dir), DEFAULTS.target)
    return heatmaps.rate_heatmap(
        labelled_accounts, "education_level", "income_category", DEFAULTS.label
    )
