"""Validation of account fields used as model input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, posexplode, when

from stayline.functions.columns import all_finite, name_at, quoted
from stayline.functions.labels import is_mapped
from stayline.operators.encoding import TargetEncoding, is_scorable
from stayline.settings import RunSettings


def find_invalid_fields(
    accounts: DataFrame, encoding: TargetEncoding, settings: RunSettings
) -> DataFrame:
    """Return one row per account and invalid field, with the ``problem`` and any offending string value.

    Problems are ``missing``, ``not_finite``, ``unknown_category`` and ``unmapped_target``.
    """
    string_columns = [settings.target.column, *settings.categories]

    def check_field(field: str, is_valid: Column, error_code: str) -> Column:
        return when(col(quoted(field)).isNull(), "missing").when(~is_valid, error_code)

    problems = array(
        check_field(
            settings.target.column, is_mapped(settings.target), "unmapped_target"
        ),
        *(
            check_field(name, col(rate).isNotNull(), "unknown_category")
            for name, rate in settings.rate_columns.items()
        ),
        *(
            check_field(name, all_finite([name]), "not_finite")
            for name in settings.measures
        ),
    )
    return (
        encoding.apply(accounts, settings.rate_columns, settings.id_column)
        .filter(~(is_mapped(settings.target) & is_scorable(settings)))
        .select(
            settings.id_column,
            array(*string_columns).alias("texts"),
            posexplode(problems).alias("position", "problem"),
        )
        .filter("problem IS NOT NULL")
        .select(
            settings.id_column,
            name_at([*string_columns, *settings.measures]).alias("field"),
            "problem",
            get("texts", col("position")).alias("found_text"),
        )
    )


def count_unseen_categories(settings: RunSettings) -> Column:
    """Count the non-null category values in each encoded row that have no rate."""
    columns = settings.rate_columns.items()
    unseen = (
        f"int({quoted(category)} IS NOT NULL AND {quoted(rate)} IS NULL)"
        for category, rate in columns
    )
    return expr(" + ".join(["0", *unseen]))
