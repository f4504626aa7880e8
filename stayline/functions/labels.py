"""Convert raw target values and probabilities to class labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from stayline.functions.columns import round_half_even
from stayline.settings import Target


def encode_label(target: Target) -> Column:
    """Encode the target column as an integer label. Strings must match the mapping exactly."""
    outcome = col(target.column)
    cases = [
        when(outcome == raw_value, code) for raw_value, code in target.mapping.items()
    ]
    return coalesce(*cases, lit(target.unmapped)).alias(target.label)


def is_mapped(target: Target) -> Column:
    """Return whether the row's target value is in the mapping; never null."""
    return coalesce(col(target.column).isin(*target.mapping), lit(False))


def predict_class(probability: Column, decimals: int | None = None) -> Column:
    """Return 1 if the optionally rounded probability exceeds 0.5, otherwise 0. Nulls are preserved."""
    return (round_half_even(probability, decimals) > 0.5).cast("int")
