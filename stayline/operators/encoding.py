"""Binary label encoding of the outcome, and target encoding of categorical columns as churn rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, try_element_at, when

from stayline.functions.columns import (
    all_finite,
    all_not_null,
    as_double,
    constant,
    finite_or_null,
    name_at,
    quoted,
    round_half_even,
)
from stayline.functions.labels import encode_label
from stayline.operators.profile import unpivot_categories
from stayline.plans.joins import lookup_join
from stayline.plans.small import create_local_df, collect_if_small
from stayline.plans.workspace import pinned
from stayline.settings import RunSettings, Target

# Up to this many rates are inlined as map literals to avoid a join.
INLINED_RATES = 256


def with_label(accounts: DataFrame, target: Target) -> DataFrame:
    """Add each account's outcome as an integer label."""
    return accounts.withColumn(target.label, encode_label(target))


def _non_null_category_values(
    labelled_df: DataFrame, categories: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    return unpivot_categories(labelled_df, categories, keep).filter(
        "category_value IS NOT NULL"
    )


def category_rates(
    labelled_df: DataFrame, categories: Sequence[str], label: str
) -> DataFrame:
    """Compute the row count, churn count and unrounded churn rate per non-null category value in one scan."""
    return (
        _non_null_category_values(labelled_df, categories, [label])
        .groupBy("position", "category_value")
        .agg(count("*").alias("n"), F.sum(label).alias("n_churn"))
        .select(name_at(categories).alias("category"), "category_value", "n", "n_churn")
        .withColumn("rate", col("n_churn") / col("n"))
    )


@dataclass(frozen=True)
class TargetEncoding:
    """A fitted target encoding: a materialised lookup table of ``category``, ``category_value`` and ``rate``."""

    table: DataFrame
    inlined: list[Row] | None

    @classmethod
    def of(cls, table: DataFrame) -> TargetEncoding:
        """Create an encoding from a saved or materialised rate table."""
        table = table.select("category", "category_value", "rate")
        rows = collect_if_small(table, INLINED_RATES)
        if rows is None:
            return cls(table, None)
        return cls(create_local_df(table.sparkSession, rows, table.schema), rows)

    @classmethod
    def learn(cls, labelled_df: DataFrame, settings: RunSettings) -> TargetEncoding:
        """Fit the encoding as the mean label per category value, rounded to ``settings.rate_decimals``."""
        rates = category_rates(labelled_df, settings.categories, settings.label)
        return cls.of(
            pinned(
                rates.withColumn(
                    "rate", round_half_even(col("rate"), settings.rate_decimals)
                )
            )
        )

    def categories(self) -> set[str]:
        """Return the categories that have at least one rate."""
        rows = (
            self.table.select("category").distinct().collect()
            if self.inlined is None
            else self.inlined
        )
        return {row.category for row in rows}

    def apply(
        self, rows: DataFrame, columns: Mapping[str, str], id_column: str
    ) -> DataFrame:
        """Add a rate column per category, named according to ``columns``. Null and unseen values encode as null."""
        if self.inlined is not None:
            return rows.withColumns(
                {name: self._from_map(category) for category, name in columns.items()}
            )
        for category, name in columns.items():
            rates = self.table.filter(col("category") == category)
            rates = rates.select(
                col("category_value").alias("_value"), col("rate").alias(name)
            )
            keyed_df = rows.withColumn("_value", col(quoted(category)).cast("string"))
            rows = lookup_join(keyed_df, rates, ["_value"], id_column).drop("_value")
        return rows

    def _from_map(self, category: str) -> Column:
        rates = {value: rate for name, value, rate in self.inlined if name == category}
        rate_type = self.table.schema["rate"].dataType.simpleString()
        return try_element_at(
            constant(rates, f"map<string, {rate_type}>"),
            col(quoted(category)).cast("string"),
        )


def encode(
    accounts: DataFrame, settings: RunSettings, keep_categories: bool = False
) -> DataFrame:
    """Replace the outcome with its label and target-encode the categories, fitting on all accounts.

    Other columns pass through, with non-finite measures set to null.
    """
    labelled_df = with_label(accounts, settings.target).drop(settings.target.column)
    encoded_df = TargetEncoding.learn(labelled_df, settings).apply(
        labelled_df, settings.rate_columns, settings.id_column
    )
    encoded_df = encoded_df.withColumns(
        {name: finite_or_null(name) for name in settings.measures}
    )
    return encoded_df if keep_categories else encoded_df.drop(*settings.categories)


def build_model_input(
    accounts: DataFrame,
    encoding: TargetEncoding,
    settings: RunSettings,
    keep: Sequence[str],
) -> DataFrame:
    """Select the ``keep`` columns, then the encoded features as doubles. ``keep[0]`` must be a row id."""
    return encoding.apply(accounts, settings.rate_columns, keep[0]).select(
        *keep, *map(as_double, settings.features)
    )


def is_scorable(settings: RunSettings) -> Column:
    """Check that an encoded row has no missing features. The result is never null."""
    return all_finite(settings.measures) & all_not_null(settings.rate_columns.values())


def filter_scorable(rows: DataFrame, settings: RunSettings) -> DataFrame:
    """Filter the model input to rows with no missing features."""
    return rows.filter(is_scorable(settings))


def encode_out_of_fold(df: DataFrame, settings: RunSettings, folds: int) -> DataFrame:
    """Add rates fitted on the other folds, so a row's own label never leaks into its features."""
    out_of_fold_rates = [
        avg(when(col("fold") != fold, col(settings.label))) for fold in range(folds)
    ]
    rates_by_fold = (
        _non_null_category_values(df, settings.categories, [settings.label, "fold"])
        .groupBy("position", "category_value")
        .agg(
            array(
                *(
                    round_half_even(rate, settings.rate_decimals)
                    for rate in out_of_fold_rates
                )
            ).alias("rate")
        )
        .withColumn("category", name_at(settings.categories))
    )
    encoded_df = TargetEncoding.of(pinned(rates_by_fold)).apply(
        df, settings.rate_columns, settings.id_column
    )
    return encoded_df.withColumns(
        {name: col(name)[col("fold")] for name in settings.rate_columns.values()}
    )


def encode_wide_category(
    labelled_df: DataFrame, category: str, settings: RunSettings, count_column: str
) -> DataFrame:
    """Target-encode a high-cardinality category and add the row count behind each rate."""
    rate = round_half_even(avg(settings.label), settings.rate_decimals).alias(
        f"{category}_{settings.label}"
    )
    rates = (
        labelled_df.filter(col(category).isNotNull())
        .groupBy(category)
        .agg(count("*").alias(count_column), rate)
    )
    return lookup_join(labelled_df, rates, [category], settings.id_column)


def rate_drift(
    labelled_df: DataFrame, saved_rates: DataFrame, settings: RunSettings
) -> DataFrame:
    """Compare current and saved rates, giving each value a ``status`` of ``new``, ``gone`` or ``both``."""
    current_df = category_rates(
        labelled_df, settings.categories, settings.label
    ).withColumnRenamed("rate", "current_rate")
    saved_df = saved_rates.withColumnRenamed("rate", "saved_rate")
    return current_df.join(saved_df, ["category", "category_value"], "full").selectExpr(
        "category",
        "category_value",
        "coalesce(n, 0) AS n",
        "current_rate",
        "saved_rate",
        "current_rate - saved_rate AS drift",
        "CASE WHEN saved_rate IS NULL THEN 'new' WHEN n IS NULL THEN 'gone' ELSE 'both' END AS status",
    )
