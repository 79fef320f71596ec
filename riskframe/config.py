"""Settings and defaults for the model-building stages."""

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace

from riskframe.errors import InputError

SEED = 42
THRESHOLD_METHODS = ("business", "roc", "f1", "hybrid")

# A search space maps each hyperparameter to a list of choices, an inclusive integer range
# such as (3, 7), or an inclusive float range such as (0.01, 0.3).
SearchSpace = Mapping[str, list | tuple]

SEARCH_SPACES: Mapping[str, SearchSpace] = {
    "boosted_trees": {
        "n_trees": (100, 300),
        "max_depth": (3, 7),
        "learning_rate": (0.01, 0.3),
        "subsample": (0.6, 1.0),
        "min_leaf_rows": (5, 50),
    },
    "random_forest": {
        "n_trees": (100, 300),
        "max_depth": (4, 8),
        "subsample": (0.6, 1.0),
        "min_leaf_rows": (5, 50),
        "features_per_split": ["sqrt", "log2", "onethird"],
    },
    "logistic_regression": {
        "penalty": (0.0001, 0.05),
        "l1_share": (0.0, 1.0),
    },
}

# Shallow trees still capture pairwise interactions, but don't overfit a few thousand rows as deep trees do.
SELECTION_BOOSTER_PARAMS = {
    "n_trees": 30,
    "max_depth": 2,
    "learning_rate": 0.3,
    "min_leaf_rows": 30,
}
# Segments and periods can have very few rows, so allow a smaller minimum leaf size.
SEGMENT_BOOSTER_PARAMS = {
    "n_trees": 30,
    "max_depth": 2,
    "learning_rate": 0.25,
    "min_leaf_rows": 5,
}


@dataclass(frozen=True)
class EncoderSettings:
    """Settings for feature filtering, type inference and encoding."""

    max_missing_share: float = 0.9
    text_min_length: float = 5.0
    text_min_distinct: int = 20
    vocabulary_size: int = 100
    # Features above this cardinality store their dictionary in a lookup table and are encoded with a join.
    max_inline_categories: int = 500


@dataclass(frozen=True)
class SelectionSettings:
    """Minimum feature counts for the two elimination stages, and settings for the model they refit."""

    importance_floor: int = 25
    permutation_floor: int = 20
    n_shuffles: int = 10
    twin_correlation: float = 0.995
    # Parameters passed to `fit_boosted_trees`.
    booster: Mapping[str, float] = field(
        default_factory=lambda: SELECTION_BOOSTER_PARAMS
    )
    seed: int = SEED


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter search settings. Model families without a search space are skipped."""

    spaces: Mapping[str, SearchSpace] = field(default_factory=lambda: SEARCH_SPACES)
    n_trials: int = 20
    concurrent_fits: int = 8
    seed: int = SEED


@dataclass(frozen=True)
class ThresholdSettings:
    """Decision threshold selection method and misclassification costs."""

    method: str = "hybrid"
    cost_fp: float = 1
    cost_fn: float = 5

    def __post_init__(self) -> None:
        if self.method not in THRESHOLD_METHODS:
            raise InputError(
                f"unknown threshold method {self.method!r}; choose one of {', '.join(THRESHOLD_METHODS)}"
            )


@dataclass(frozen=True)
class ExplainSettings:
    """Settings for global and local explanations. `sample_size=None` computes attributions for every row."""

    sample_size: int | None = None
    top_features: int = 10
    min_interaction: float = 0.3
    n_local_rows: int = 3
    n_local_features: int = 10
    n_neighbours: int = 500
    kernel_width: float = 3.0
    # Also write the report's tables as CSV, for spreadsheets.
    csv_copy: bool = False
    seed: int = SEED


@dataclass(frozen=True)
class BuildSettings:
    """Settings for an end-to-end model build."""

    encoder: EncoderSettings = EncoderSettings()
    selection: SelectionSettings = SelectionSettings()
    search: SearchSettings = SearchSettings()
    threshold: ThresholdSettings = ThresholdSettings()
    explain: ExplainSettings = ExplainSettings()
    split_seed: int = SEED

    @classmethod
    def from_tables(cls, overrides: Mapping) -> "BuildSettings":
        """Return the default settings with overrides from a nested mapping, such as parsed TOML or JSON.

        These formats have no tuples, so a search space range is written as a mapping with `low` and `high` keys.
        """
        return _apply_overrides(cls(), overrides)


def _apply_overrides[Settings](defaults: Settings, overrides: Mapping) -> Settings:
    if unknown_keys := overrides.keys() - {
        setting.name for setting in fields(defaults)
    }:
        raise InputError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
    values = {
        name: (
            _apply_overrides(nested, value)
            if is_dataclass(nested := getattr(defaults, name))
            else _parse_ranges(value)
        )
        for name, value in overrides.items()
    }
    return replace(defaults, **values)


def _parse_ranges(value: object) -> object:
    match value:
        case {"low": low, "high": high}:
            return low, high
        case dict():
            return {name: _parse_ranges(nested) for name, nested in value.items()}
    return value
