"""Training data helpers: class counts and feature vectors for Spark ML."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if

from stayline.errors import InvalidDataError
from stayline.functions.columns import as_double

# Declaring the number of classes saves Spark ML a pass to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def to_labelled_vectors(
    rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Build the ``features`` and ``label`` columns that Spark ML classifiers expect."""
    vector = array_to_vector(array(*map(as_double, features)))
    return rows.select(
        vector.alias("features"),
        col(label).alias("label", metadata=_BINARY_LABEL_METADATA),
    )


@dataclass(frozen=True)
class ClassCounts:
    """Row counts: total, negative (label 0) and positive (label 1)."""

    total: int
    negatives: int
    positives: int

    @classmethod
    def of(cls, rows: DataFrame, label: str) -> ClassCounts:
        return cls(*rows.agg(*_class_count_exprs(label)).first())

    @classmethod
    def by_fold(
        cls, rows: DataFrame, label: str, n_folds: int
    ) -> list[tuple[ClassCounts, ClassCounts]]:
        """Return the (train, test) class counts for each fold."""
        fold_counts = {
            fold: cls(*counts)
            for fold, *counts in rows.groupBy("fold")
            .agg(*_class_count_exprs(label))
            .collect()
        }
        zero = cls(0, 0, 0)
        return [
            (
                sum(
                    (counts for other, counts in fold_counts.items() if other != fold),
                    zero,
                ),
                fold_counts.get(fold, zero),
            )
            for fold in range(n_folds)
        ]

    def __add__(self, other: ClassCounts) -> ClassCounts:
        return ClassCounts(
            self.total + other.total,
            self.negatives + other.negatives,
            self.positives + other.positives,
        )

    @property
    def has_both(self) -> bool:
        return self.negatives > 0 and self.positives > 0

    def require_both(self) -> ClassCounts:
        if self.negatives + self.positives < self.total:
            raise InvalidDataError("the training rows hold labels other than 0 and 1")
        if not self.has_both:
            raise InvalidDataError(
                f"training needs both classes, but the rows hold {self.negatives} stayers and {self.positives} leavers"
            )
        return self


def _class_count_exprs(label: str) -> list[Column]:
    return [count("*"), count_if(col(label) == 0), count_if(col(label) == 1)]
