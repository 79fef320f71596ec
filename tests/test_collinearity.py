import numpy as np
import pytest

from riskframe.jobs import selection
from riskframe.operators.collinearity import variance_inflation
from tests.support import replace_inf_with_nan, load, make_matrix


def test_vif_matches_per_feature_least_squares_fit(spark, data_dir):
    train = replace_inf_with_nan(
        load(data_dir, "bureau_matrix").query("split_name == 'train'").filter(like="x_")
    )
    shifted = (train - train.min()).loc[:, train.nunique() > 1]
    standardized = ((shifted - shifted.mean()) / shifted.std()).fillna(0.0)
    actual = selection.variance_inflation(spark, data_dir).collect()
    assert {row.feature: row.n_values for row in actual} == train.count().to_dict()
    for name, _, r_squared, vif in actual:
        if name not in standardized:
            assert r_squared is None and vif is None
            continue
        predictors = standardized.drop(columns=name).to_numpy()
        target = standardized[name].to_numpy()
        unexplained = np.sum(
            (target - predictors @ np.linalg.lstsq(predictors, target)[0]) ** 2
        ) / np.sum(target**2)
        assert r_squared == pytest.approx(1 - unexplained, abs=1e-10)
        assert vif == (None if unexplained < 1e-6 else pytest.approx(1 / unexplained))


def test_detects_multicollinearity_regardless_of_offset_or_partitioning(spark):
    a, b, c = np.array([[1, 1, -1, -1] * 2, [1, -1] * 4, [1] * 4 + [-1] * 4], float)
    matrix = make_matrix(
        spark, np.column_stack([a, 1.7e9 + b, 1e-9 * (a + b), 3 * a + c]), [0] * 8
    )
    actual = variance_inflation(matrix.with_rows(matrix.rows.repartition(11))).collect()
    assert [row.r_squared for row in actual] == pytest.approx([1, 1, 1, 0.9], abs=1e-12)
    assert [row.vif for row in actual] == [None, None, None, pytest.approx(10)]
    assert variance_inflation(matrix.select(["f00"])).first()[1:] == (8, 0.0, 1.0)
    assert variance_inflation(matrix.split("none")).first()[1:] == (0, None, None)
