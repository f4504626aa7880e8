"""Run settings for feature columns, labelling, train/test splitting, model hyperparameters and output paths."""

from __future__ import annotations

import itertools
import math
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from pathlib import Path
from typing import Any, TypeVar

# The categorical and numeric columns of a card account, in model input order.
CATEGORIES = (
    "gender",
    "education_level",
    "marital_status",
    "income_category",
    "card_category",
)
MEASURES = (
    "customer_age",
    "dependent_count",
    "months_on_book",
    "total_relationship_count",
    "months_inactive_12_mon",
    "contacts_count_12_mon",
    "credit_limit",
    "total_revolving_bal",
    "avg_open_to_buy",
    "total_amt_chng_q4_q1",
    "total_trans_amt",
    "total_trans_ct",
    "total_ct_chng_q4_q1",
    "avg_utilization_ratio",
)

# The two outcomes of an account.
RETAINED_OUTCOME = "Existing Customer"
CHURNED_OUTCOME = "Attrited Customer"

_MAX_FEATURES_FUNCTIONS = {
    "auto": math.sqrt,
    "sqrt": math.sqrt,
    "log2": math.log2,
    "all": float,
}


@dataclass(frozen=True)
class Target:
    """Label encoding from the raw outcome ``column`` to the integer column ``label``.

    Nulls and outcomes missing from ``mapping`` are encoded as ``unmapped``.
    """

    column: str = "attrition_flag"
    label: str = "churn"
    mapping: Mapping[str, int] = field(
        default_factory=lambda: {RETAINED_OUTCOME: 0, CHURNED_OUTCOME: 1}
    )
    unmapped: int = 0


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for L2-regularised logistic regression; ``c`` is the inverse regularisation strength."""

    c: float = 1.0
    max_iterations: int = 200

    def __post_init__(self) -> None:
        if self.c <= 0 or self.max_iterations < 1:
            raise ValueError("c and max_iterations must be positive")


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest.

    ``max_features`` is the number of features considered at each node: a count, ``"sqrt"`` (or its
    alias ``"auto"``), ``"log2"`` or ``"all"``. A ``max_depth`` of None produces fully grown trees. A node
    needs at least ``min_samples_split`` bootstrap samples to be split, and each child must have at least
    ``min_samples_leaf``. Candidate splits come from ``max_bins`` bins per feature.
    """

    criterion: str = "gini"
    max_depth: int | None = None
    max_features: str | int = "sqrt"
    n_estimators: int = 100
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    max_bins: int = 64

    def __post_init__(self) -> None:
        if self.criterion not in ("gini", "entropy"):
            raise ValueError(
                f"criterion must be 'gini' or 'entropy', not {self.criterion!r}"
            )
        if (
            isinstance(self.max_features, str)
            and self.max_features not in _MAX_FEATURES_FUNCTIONS
        ):
            raise ValueError(f"unknown max_features {self.max_features!r}")
        if self.n_estimators < 1 or (self.max_depth is not None and self.max_depth < 1):
            raise ValueError("n_estimators and max_depth must be positive")
        if (
            self.min_samples_split < 2
            or self.min_samples_leaf < 1
            or not 2 <= self.max_bins <= 256
        ):
            raise ValueError(
                "min_samples_split starts at 2, min_samples_leaf at 1, and max_bins runs from 2 to 256"
            )

    def features_tried(self, n_features: int) -> int:
        """Resolve ``max_features`` to the number of features considered at each node."""
        max_features = self.max_features
        if isinstance(max_features, str):
            max_features = _MAX_FEATURES_FUNCTIONS[max_features](n_features)
        return min(max(1, int(max_features)), n_features)


ModelSettings = TypeVar("ModelSettings", LogisticSettings, ForestSettings)


@dataclass(frozen=True)
class ForestGrid:
    """Random forest parameter grid, searched with stratified cross-validation when ``enabled`` is true."""

    enabled: bool = True
    folds: int = 5
    criterion: tuple[str, ...] = ("gini", "entropy")
    max_depth: tuple[int | None, ...] = (4, 5, 100)
    max_features: tuple[str | int, ...] = ("auto", "sqrt")
    n_estimators: tuple[int, ...] = (200, 500)

    def __post_init__(self) -> None:
        if self.folds < 2 or not self.cells():
            raise ValueError(
                "a grid needs at least two folds and one value of each parameter"
            )

    def cells(self, base: ForestSettings | None = None) -> list[ForestSettings]:
        """Return all grid combinations, with the last parameter varying fastest; ``base`` supplies other parameters."""
        param_names = ("criterion", "max_depth", "max_features", "n_estimators")
        return expand_param_grid(
            base or ForestSettings(),
            {name: getattr(self, name) for name in param_names},
        )


@dataclass(frozen=True)
class Tuning:
    """Search grids over any hyperparameters of each model kind; set a grid to None to skip that kind."""

    folds: int = 5
    logistic: Mapping[str, Sequence[Any]] | None = field(
        default_factory=lambda: {"c": (0.0001, 0.01, 1.0, 100.0)}
    )
    forest: Mapping[str, Sequence[Any]] | None = field(
        default_factory=lambda: {
            "min_samples_split": (2, 100),
            "min_samples_leaf": (1, 20),
        }
    )

    def __post_init__(self) -> None:
        expanded_grids = [
            expand_param_grid(LogisticSettings(), self.logistic or {}),
            expand_param_grid(ForestSettings(), self.forest or {}),
        ]
        if self.folds < 2 or not all(expanded_grids):
            raise ValueError(
                "tuning needs at least two folds and one value of each parameter"
            )


def expand_param_grid(
    base: ModelSettings, param_grid: Mapping[str, Sequence[Any]]
) -> list[ModelSettings]:
    """Return a copy of ``base`` for each combination in ``param_grid``, with the last parameter varying fastest."""
    valid_params = [parameter.name for parameter in fields(base)]
    if unknown_params := [name for name in param_grid if name not in valid_params]:
        raise ValueError(
            f"{type(base).__name__} has no parameter {unknown_params[0]!r}; it has {', '.join(valid_params)}"
        )
    return [
        replace(base, **dict(zip(param_grid, combination, strict=True)))
        for combination in itertools.product(*param_grid.values())
    ]


@dataclass(frozen=True)
class RunSettings:
    """Complete configuration for a run.

    ``id_column`` must be a unique, non-null integer column: splits and folds are derived from
    it, which makes them independent of row order and partitioning. Setting ``rate_decimals`` to
    None leaves target-encoding rates unrounded. ``rates_from`` is ``"all"`` or ``"train"``; the latter
    prevents test labels from leaking into the features. ``probabilities`` makes a run return the forest's
    class probabilities instead of its predicted class. ``measures_from`` is ``"list"`` or ``"table"``;
    the latter replaces ``measures`` with every numeric column that is neither the target nor a category.
    """

    id_column: str = "row_id"
    categories: tuple[str, ...] = CATEGORIES
    measures: tuple[str, ...] = MEASURES
    target: Target = field(default_factory=Target)
    rate_decimals: int | None = 2
    rates_from: str = "all"
    test_share: float = 0.3
    stratify: bool = True
    seed: int = 42
    logistic: LogisticSettings = field(default_factory=LogisticSettings)
    forest: ForestSettings = field(default_factory=ForestSettings)
    grid: ForestGrid = field(default_factory=ForestGrid)
    probabilities: bool = False
    results_dir: str = "results"
    models_dir: str = "models"
    measures_from: str = "list"
    tuning: Tuning = field(default_factory=Tuning)

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie between 0 and 1")
        if self.rates_from not in ("all", "train"):
            raise ValueError(
                f"rates_from must be 'all' or 'train', not {self.rates_from!r}"
            )
        if self.measures_from not in ("list", "table"):
            raise ValueError(
                f"measures_from must be 'list' or 'table', not {self.measures_from!r}"
            )
        if (not self.features and self.measures_from == "list") or len(
            set(self.features)
        ) < len(self.features):
            raise ValueError(
                "a run needs at least one feature, and none may be named twice"
            )

    @property
    def label(self) -> str:
        return self.target.label

    @property
    def rate_columns(self) -> dict[str, str]:
        """Mapping from each categorical column to its target-encoded column name."""
        return {category: f"{category}_{self.label}" for category in self.categories}

    @property
    def features(self) -> tuple[str, ...]:
        """Model input columns: the measures followed by the target-encoded categories."""
        return (*self.measures, *self.rate_columns.values())

    def under(self, output_dir: str) -> RunSettings:
        """Return a copy with the results and models directories under ``output_dir``."""
        return replace(
            self, results_dir=f"{output_dir}/results", models_dir=f"{output_dir}/models"
        )

    def with_values(self, overrides: Mapping[str, Any]) -> RunSettings:
        """Return a copy with nested ``overrides`` applied; omitted keys are unchanged and unknown keys raise an error."""
        changes = {
            name: (
                replace(getattr(self, name, None), **value)
                if isinstance(value, Mapping)
                else value
            )
            for name, value in _freeze_config_value(overrides).items()
        }
        return replace(self, **changes)

    def with_file(self, path: str | Path) -> RunSettings:
        """Return a copy with overrides from a TOML file, where the string ``"none"`` is parsed as None."""
        return self.with_values(tomllib.loads(Path(path).read_text(encoding="utf-8")))


def _freeze_config_value(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {name: _freeze_config_value(item) for name, item in value.items()}
    if isinstance(value, list):
        return tuple(_freeze_config_value(item) for item in value)
    return None if value == "none" else value


DEFAULTS = RunSettings()

# Exploratory study preset: any account not explicitly marked as retained is labelled as churned,
# target-encoding rates are not rounded, and the split is not stratified.
STUDY = RunSettings(
    target=Target(mapping={RETAINED_OUTCOME: 0}, unmapped=1),
    rate_decimals=None,
    stratify=False,
    logistic=LogisticSettings(max_iterations=3000),
)

# Preset that uses four demographic and credit columns and returns class probabilities.
FOUR_FIELDS = RunSettings(
    categories=("gender", "marital_status"),
    measures=("customer_age", "credit_limit"),
    probabilities=True,
)
