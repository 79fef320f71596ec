import math

import numpy as np
import pandas as pd
import pytest
from riskframe.operators.stability import numeric_stability
from tests.support import (
    replace_inf_with_nan,
    load,
    make_matrix,
    to_pandas,
)


def _psi(baseline_bins, current_bins) -> float:
    proportions = [
        pd.Series(bins).value_counts(normalize=True)
        for bins in (baseline_bins, current_bins)
    ]
    p, q = pd.concat(proportions, axis=1).fillna(0).clip(lower=0.0001).to_numpy().T
    return float(((q - p) * np.log(q / p)).sum())


def _numeric_drift(*samples: pd.Series) -> tuple[float, int]:
    def to_numeric(values: pd.Series) -> np.ndarray:
        if values.map(type).eq(str).any():
            is_number = values.str.fullmatch(
                r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", na=False
            )
            values = values.where(is_number)
        return replace_inf_with_nan(values).to_numpy()

    baseline, current = map(to_numeric, samples)
    sorted_baseline = np.sort(baseline[~np.isnan(baseline)])
    edges = [
        sorted_baseline[math.ceil(k * len(sorted_baseline) / 10) - 1]
        for k in range(1, 10)
    ]
    bins = (
        np.where(np.isnan(values), -1, np.searchsorted(edges, values))
        for values in (baseline, current)
    )
    return _psi(*bins), int(
        ((current < sorted_baseline[0]) | (current > sorted_baseline[-1])).sum()
    )


def _categorical_drift(*samples: pd.Series) -> tuple[float, int]:
    cleaned = (
        replace_inf_with_nan(values) if values.dtype == float else values
        for values in samples
    )
    baseline, current = (
        ["nan" if pd.isna(value) else str(value) for value in values]
        for values in cleaned
    )
    category_to_bin = {category: index for index, category in enumerate(baseline)}
    current_bins = [category_to_bin.get(category, -1) for category in current]
    return _psi(
        [category_to_bin[category] for category in baseline], current_bins
    ), current_bins.count(-1)


def test_numeric_stability_matches_hand_computed_psi(spark):
    baseline = make_matrix(spark, np.array([[1, np.nan], [2, np.nan]]), [0, 0])
    current = make_matrix(
        spark, np.array([[1, 5], [2, 5], [2, np.nan], [2, np.nan]]), [0] * 4
    )
    shifted, newly_populated = sorted(numeric_stability(baseline, current).collect())
    assert shifted[1:] == pytest.approx(
        (-0.25 * math.log(0.5) + 0.25 * math.log(1.5), 0)
    )
    assert newly_populated[1:] == pytest.approx(
        (-0.5 * math.log(0.5) + 0.4999 * math.log(5000), 2)
    )
