"""Tests for run settings: bundled config files, partial overrides and validation."""

from pathlib import Path

import pytest

from stayline.settings import (
    DEFAULTS,
    FOUR_FIELDS,
    STUDY,
    ForestSettings,
    LogisticSettings,
)

CONFIG_DIR = Path(__file__).parent.parent / "config"


def test_bundled_config_files_match_built_in_settings():
    assert DEFAULTS.with_file(CONFIG_DIR / "default.toml") == DEFAULTS
    assert DEFAULTS.with_file(CONFIG_DIR / "four_fields.toml") == FOUR_FIELDS


def test_with_values_overrides_only_specified_keys():
    updated = STUDY.with_values(
        {"seed": 7, "logistic": {"c": 0.5}, "grid": {"max_depth": [3, "none"]}}
    )
    assert (updated.seed, updated.logistic, updated.grid.max_depth) == (
        7,
        LogisticSettings(0.5, 3000),
        (3, None),
    )
    assert (updated.target, updated.stratify, updated.grid.folds) == (
        STUDY.target,
        False,
        5,
    )


def test_parameter_grid_order():
    param_grid = DEFAULTS.grid.cells()
    assert len(param_grid) == 24
    assert param_grid[:2] == [
        ForestSettings("gini", 4, "auto", 200),
        ForestSettings("gini", 4, "auto", 500),
    ]
    assert param_grid[-1] == ForestSettings("entropy", 100, "sqrt", 500)


@pytest.mark.parametrize(
    "values",
    [
        {"test_share": 1.5},
        {"rates_from": "test"},
        {"measures": ["age", "age"]},
        {"grid": {"folds": 1}},
        {"grid": {"criterion": ["log_loss"]}},
        {"forest": {"max_features": "half"}},
        {"logistic": {"c": 0}},
        {"forest": {"min_samples_split": 1}},
        {"tuning": {"logistic": {"max_depth": [3]}}},
        {"tuning": {"forest": {"min_samples_leaf": []}}},
        {"measures_from": "file"},
        {"seeds": 1},
        {"grids": {"folds": 3}},
    ],
)
def test_invalid_settings_fail_fast(values):
    with pytest.raises((ValueError, TypeError)):
        DEFAULTS.with_values(values)
