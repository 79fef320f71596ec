import numpy as np
import pandas as pd
import pytest
from riskframe.jobs import encoding
from riskframe.sources.tables import read_table
from tests.plain_encoder import reference_encode
from tests.support import load, load_messages, to_pandas


def test_slots_and_names_match_reference_encoder(spark, data_dir):
    applications = load(data_dir, "applications")
    slots, _ = reference_encode(applications, applications[:1])
    assert (
        sorted(map(tuple, encoding.encoded_feature_names(spark, data_dir).collect()))
        == slots
    )


def test_encoded_new_applications_match_reference_encoder(spark, data_dir):
    messages = load_messages(data_dir)
    slots, expected = reference_encode(load(data_dir, "applications"), messages)
    actual = to_pandas(encoding.encode_new_applications(spark, data_dir))
    dense = np.zeros(expected.shape)
    dense[messages.index.get_indexer(actual.message_id), actual.slot] = (
        actual.encoded_value
    )
    np.testing.assert_allclose(dense, expected, rtol=1e-12)
    assert len(actual) == np.count_nonzero(expected)
    assert actual.encoded_name.tolist() == [slots[slot][-1] for slot in actual.slot]
    assert set(actual.width) == {len(slots)}


def test_slots_highly_correlated_with_earlier_slot_are_redundant(spark, data_dir):
    applications = load(data_dir, "applications")
    correlations = (
        pd.DataFrame(reference_encode(applications, applications)[1]).corr().abs()
    )
    expected = correlations.where(np.tri(len(correlations), k=-1, dtype=bool)).max(
        axis=1
    )
    actual = to_pandas(
        encoding.redundant_encoded_features(spark, data_dir)
    ).sort_values("slot")
    np.testing.assert_allclose(actual.max_abs_correlation, expected, atol=1e-10)
    assert actual.kept.tolist() == (~(expected >= 0.995)).tolist()
