"""Small test cases with hand-computed results, for jobs that are otherwise checked against reference SQL."""

from datetime import date, datetime

import pandas as pd
import pytest

from riskframe.jobs import attributions, evaluation, thresholds

MAY = datetime(2024, 5, 31, 23, 59)
JUNE = datetime(2024, 6, 1)
SCORES = [
    (1, "a", 10, MAY, 0.2, 0),
    (2, "a", 10, MAY, 0.7, 1),
    (3, "a", 20, JUNE, 0.6, 0),
    (4, "a", 20, JUNE, 0.4, 1),
    (1, "b", 30, MAY, 0.9, 0),
    (1, "b", 30, JUNE, 0.1, 0),
    (2, "b", 30, JUNE, 0.3, 1),
    (3, "b", 30, JUNE, 999.0, 0),
]
# SHAP values of model 'a' for applications 1 to 4. Every feature takes the values 1, 1, 2 and 2, respectively.
SHAP = {
    "rising": [-3.0, -1.0, 1.0, 3.0],
    "falling": [1.5, 0.5, -0.5, -1.5],
    "unrelated": [0.25, -0.25, -0.25, 0.25],
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    columns = [
        "application_id",
        "model_name",
        "partner_id",
        "scored_at",
        "score",
        "default_12m",
    ]
    scores = pd.DataFrame(SCORES, columns=columns).assign(split_name="test")
    scores.to_parquet(data_dir / "model_scores.parquet", coerce_timestamps="us")
    pd.DataFrame({"partner_id": [20], "cost_fp": [9], "cost_fn": [2]}).to_parquet(
        data_dir / "partners.parquet"
    )
    rows = [
        (i + 1, "a", name, 1.0 + i // 2, shap)
        for name, values in SHAP.items()
        for i, shap in enumerate(values)
    ]
    columns = ["application_id", "model_name", "feature", "feature_value", "shap"]
    pd.DataFrame(rows, columns=columns).to_parquet(data_dir / "attributions.parquet")

    def round_floats(row) -> tuple:
        return tuple(
            round(value, 9) if isinstance(value, float) else value for value in row
        )

    return lambda job, where="true": sorted(
        map(round_floats, job(spark, str(data_dir)).where(where).collect())
    )


def test_swap_sets_use_latest_valid_score_per_model(result_of):
    assert result_of(evaluation.decision_swap_sets) == [
        ("a", "b", False, False, 1, 0),
        ("a", "b", True, False, 0, 1),
    ]


def test_backtest_applies_same_hybrid_threshold_to_every_month(result_of):
    """The cost and F1 thresholds are both 0.21 and the ROC threshold is 0.7, giving a weighted average of 0.357."""
    assert result_of(evaluation.monthly_backtest, "model_name = 'a'") == [
        ("a", date(2024, 5, 1), 2, 0.5, 0.45, 1.0, 0.357, 0.5, 0.0),
        ("a", date(2024, 6, 1), 2, 0.5, 0.5, 0.0, 0.357, 0.0, None),
    ]


def test_high_false_positive_cost_raises_partner_threshold(result_of):
    actual = result_of(thresholds.partner_cost_thresholds, "model_name = 'a'")
    assert actual == [("a", 10, 2, 1, 5, 0.21, 0), ("a", 20, 2, 9, 2, 0.61, 2)]


def test_shap_importance_and_distribution_statistics(result_of):
    predicate = "feature = 'rising'"
    assert result_of(attributions.shap_global_importance, predicate) == [
        ("a", "rising", 4, 2, 3, round(5**0.5, 9), 1)
    ]
    assert result_of(attributions.shap_summary, predicate) == [
        ("a", "rising", 4, -3, -1.5, 0, 1.5, 3, round(0.8**0.5, 9))
    ]
    assert [row[2:] for row in result_of(attributions.shap_dependence, predicate)] == [
        (1, 2, -2, -3, -1),
        (2, 2, 2, 1, 3),
    ]
    by_class = result_of(attributions.shap_importance_by_class, predicate)
    assert by_class == [("a", 0, "rising", 2, 3), ("a", 1, "rising", 2, 1)]


def test_interaction_pairs_require_correlated_shap_values(result_of):
    pairs = result_of(attributions.shap_interaction_pairs)
    assert pairs == [
        ("a", "falling", "rising", 4, -1),
        ("a", "rising", "falling", 4, -1),
    ]
