import math

import pytest

from riskframe.errors import InputError
from riskframe.models.fitted import SplitNode, Leaf, LinearModel, TreeModel
from riskframe.session import local_table
from riskframe.sources.model_store import ModelBundle, read_saved_model
from tests.support import hybrid_threshold, load, to_pandas

STUMP = TreeModel(
    ("a",), (SplitNode(0, 0.5, False, Leaf(-800.0, 3), Leaf(800.0, 1), 4),)
)


def test_save_overwrites_model_and_preserves_other_files(spark, tmp_path):
    model_dir = ModelBundle("mine", STUMP, 0.3).save(spark, str(tmp_path))
    assert ModelBundle.load(spark, model_dir).model.trees == STUMP.trees
    (tmp_path / "mine" / "notes.txt").write_text("kept")

    linear_model = LinearModel(("a", "b"), (0.1, -0.2), (1.0, 2.0), -1.5)
    assert (
        ModelBundle("mine", linear_model, None).save(spark, str(tmp_path)) == model_dir
    )
    loaded = ModelBundle.load(spark, model_dir)
    assert vars(loaded.model) == vars(linear_model) and loaded.threshold is None
    assert sorted(path.name for path in (tmp_path / "mine").glob("[!.]*")) == [
        "model.json",
        "notes.txt",
    ]


def test_thresholds_are_inclusive_and_non_finite_values_are_missing(spark):
    df = local_table(
        spark,
        list(enumerate([0.5, 0.6, None, math.nan, -math.inf])),
        "id int, a double",
    )
    scored = sorted(ModelBundle("stump", STUMP, 1 - 1e-15).score(df).collect())
    assert [(row.pd, row.rejected) for row in scored] == [(1e-15, False)] + [
        (1 - 1e-15, True)
    ] * 4
    assert [row.log_odds for row in scored] == pytest.approx(
        [math.log(row.pd / (1 - row.pd)) for row in scored]
    )


def test_unknown_model_or_missing_features_raise_input_error(
    spark, small_dir, tmp_path
):
    with pytest.raises(InputError, match="no saved model named 'ghost'"):
        read_saved_model(spark, small_dir, "ghost")
    with pytest.raises(InputError, match="no saved model in"):
        ModelBundle.load(spark, str(tmp_path))
    with pytest.raises(InputError, match="lacks the features a"):
        ModelBundle("stump", STUMP).score(spark.range(1))
