import numpy as np
import pandas as pd
import pytest
from riskframe.jobs import explanations
from tests.support import (
    SavedTrees,
    assert_auc_matches_logistic_baseline,
    replace_inf_with_nan,
    load,
    load_messages,
    pairwise_auc,
    to_pandas,
)


def test_tree_shap_matches_brute_force_shapley_values(spark, data_dir):
    trees = SavedTrees(data_dir)
    messages = load_messages(data_dir)
    actual = to_pandas(explanations.tree_shap_values(spark, data_dir))
    pivoted = actual.pivot(index="message_id", columns="feature")
    shap_values = pivoted["shap"]
    feature_values = pivoted["feature_value"]
    np.testing.assert_array_equal(
        feature_values[trees.features], replace_inf_with_nan(messages[trees.features])
    )
    np.testing.assert_allclose(
        actual.base_value[0] + shap_values.sum(axis=1),
        trees.margins(messages),
        atol=1e-12,
    )
    for message_id in messages.index[:: 1 if len(trees.features) < 8 else 50]:
        expected, base_value = trees.shapley_values(messages.loc[message_id])
        assert shap_values.loc[message_id].to_dict() == pytest.approx(
            expected, abs=1e-12
        )
        assert actual.base_value.unique() == pytest.approx([base_value])


def test_trained_model_explanations_cover_all_test_loans(spark, medium_dir):
    actual = to_pandas(explanations.explain_trained_model(spark, medium_dir))
    loans = load(medium_dir, "bureau_matrix").set_index("loan_id").sort_index()
    per_loan = actual.groupby("loan_id").agg(
        n=("shap", "size"), total=("shap", "sum"), log_odds=("log_odds", "first")
    )
    assert per_loan.index.equals(loans.index[loans.split_name == "test"]) and set(
        per_loan.n
    ) == {64}
    np.testing.assert_allclose(
        actual.base_value[0] + per_loan.total, per_loan.log_odds, atol=1e-10
    )
    assert (
        actual.shap[actual.feature.isin(loans.columns[loans.nunique() == 1])] == 0
    ).all()
    auc = pairwise_auc(loans.default_12m[per_loan.index], per_loan.log_odds)
    assert_auc_matches_logistic_baseline(
        auc, loans.filter(like="x_"), loans.default_12m, loans.split_name
    )


def test_rejection_reasons_are_top_positive_contributions(spark, data_dir):
    trees = SavedTrees(data_dir)
    messages = load_messages(data_dir)
    shap_values = to_pandas(explanations.tree_shap_values(spark, data_dir))
    shap_values["pd"] = shap_values.message_id.map(
        pd.Series(trees.pd(messages), messages.index)
    )
    shap_values["listed"] = shap_values.feature.map(trees.features.index)
    ranked = shap_values.sort_values(
        ["message_id", "shap", "listed"], ascending=[True, False, True]
    )
    ranked["place"] = ranked.groupby("message_id").cumcount() + 1
    expected = ranked[
        (ranked.pd >= trees.threshold) & (ranked.shap > 1e-9) & (ranked.place <= 10)
    ]
    reasons_df = explanations.rejection_reasons(spark, data_dir)
    actual = to_pandas(reasons_df).sort_values(
        ["message_id", "place"], ignore_index=True
    )
    assert len(actual)
    pd.testing.assert_frame_equal(
        actual, expected[actual.columns].reset_index(drop=True), check_dtype=False
    )


def _make_large_neighbourhood(background: pd.DataFrame, n_samples: int):
    """Return per-feature bin edges, and the bins and values of far more neighbours than an explanation samples."""
    rng = np.random.default_rng(11)
    edges, bins, values = {}, {}, {}
    for name, column in background.fillna(background.min()).items():
        edges[name] = np.unique(column.quantile([0.25, 0.5, 0.75]).dropna())
        bin_indices = np.searchsorted(edges[name], column)
        bins[name], values[name] = rng.choice(bin_indices, n_samples), np.empty(
            n_samples
        )
        for bin_index, group in column.groupby(bin_indices):
            samples = rng.normal(group.mean(), group.std(ddof=0), n_samples)
            samples = (
                samples[(samples >= group.min()) & (samples <= group.max())]
                if group.nunique() > 1
                else group
            )
            values[name][bins[name] == bin_index] = rng.choice(
                samples, (bins[name] == bin_index).sum()
            )
    return edges, pd.DataFrame(bins), values


def test_surrogate_weights_approximate_large_sample_fit(spark, data_dir):
    trees = SavedTrees(data_dir)
    messages = load_messages(data_dir)
    edges, bins, values = _make_large_neighbourhood(
        replace_inf_with_nan(load(data_dir, "applications")[trees.features]), 40_000
    )
    neighbour_pd = trees.pd(values)
    actual = to_pandas(
        explanations.local_surrogate_explanations(spark, data_dir)
    ).sort_values(["message_id", "place"])
    assert set(actual.message_id) == set(
        messages.index[trees.pd(messages) >= trees.threshold]
    )

    errors = []
    for message_id, rows in actual.groupby("message_id"):
        instance = replace_inf_with_nan(messages.loc[message_id, trees.features])
        instance_bins = pd.Series(
            {name: (edges[name] < instance[name]).sum() for name in trees.features}
        )
        assert rows.place.tolist() == list(range(1, min(len(instance), 10) + 1))
        assert rows.weight.abs().is_monotonic_decreasing
        assert rows.bin_no.tolist() == instance_bins[rows.feature].tolist()
        np.testing.assert_allclose(rows.pd, trees.pd(instance))
        design = np.column_stack([bins == instance_bins, np.ones(len(bins))])
        weighted = design.T * np.exp(
            -(bins != instance_bins).sum(axis=1).to_numpy() / 18
        )
        expected = np.linalg.solve(
            weighted @ design + np.diag([1.0] * len(instance) + [0.0]),
            weighted @ neighbour_pd,
        )
        errors += [
            abs(row.weight - expected[trees.features.index(row.feature)])
            for row in rows.itertuples()
        ]
    assert np.mean(np.array(errors) <= 0.04) >= 0.95


def test_surrogate_explanations_are_deterministic(spark, awkward_dir):
    first, second = (
        sorted(explanations.local_surrogate_explanations(spark, awkward_dir).collect())
        for _ in range(2)
    )
    assert first == second
