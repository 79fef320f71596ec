import csv

import numpy as np
import pandas as pd
import pytest
from riskframe.jobs import explanations
from riskframe.session import local_table
from riskframe.sources.tables import NUMERIC_FEATURES
from tests.support import (
    assert_auc_matches_logistic_baseline,
    load,
    load_messages,
    pairwise_auc,
    to_pandas,
)

KEYS = ["file_id", "record_no"]


@pytest.fixture(scope="module")
def forms(spark):
    return local_table(
        spark,
        [("a", 0.0, True, 1), ("b", 4.0, False, 2)],
        "kind string, x double, owns boolean, z int",
    )


def test_raw_feature_contributions_sum_to_log_odds(spark, medium_dir):
    actual = to_pandas(explanations.raw_feature_contributions(spark, medium_dir))
    contributions = np.stack(actual.contributions)
    assert (
        contributions.shape[1] == 26
        and not contributions[:, [18, 19]].any()
        and actual.base_value.nunique() == 1
    )
    np.testing.assert_allclose(
        actual.base_value + contributions.sum(axis=1), actual.log_odds, atol=1e-9
    )
    assert (
        sorted(actual.row_id[actual.is_incoming])
        == load_messages(medium_dir).index.tolist()
    )
    historical_scores = actual[~actual.is_incoming].rename(
        columns={"row_id": "application_id"}
    )
    scored = load(medium_dir, "applications").merge(historical_scores)
    test = scored[scored.split_name == "test"]
    auc = pairwise_auc(test.default_12m, test.pd)
    assert_auc_matches_logistic_baseline(
        auc, scored[list(NUMERIC_FEATURES)], scored.default_12m, scored.split_name
    )
