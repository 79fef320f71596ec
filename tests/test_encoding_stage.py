import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier

from riskframe.encoding.stage import EncodingModel, EncodingStage
from riskframe.errors import NotFittedError
from riskframe.session import local_table

SCHEMA = "id int, income double, job string, label int"


def test_encoder_fits_saves_and_loads_in_mllib_pipeline(spark, tmp_path):
    train_df = local_table(
        spark,
        [(1, 10.0, "a", 0), (2, 30.0, "b", 0), (3, None, "a", 1), (4, None, "b", 1)],
        SCHEMA,
    )
    new_df = local_table(
        spark, [(5, 20.0, "unseen", None), (6, float("inf"), "b", None)], SCHEMA
    )
    stages = [
        EncodingStage(inputCols=["income", "job"], missingValue=-9),
        DecisionTreeClassifier(),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(train_df).save(f"{tmp_path}/fitted")

    scored = (
        PipelineModel.load(f"{tmp_path}/fitted")
        .transform(new_df)
        .orderBy("id")
        .collect()
    )
    assert [(list(row.features), row.prediction) for row in scored] == [
        ([0.5, 0, 0], 0),
        ([-9, 0, 1], 1),
    ]


def test_settings_are_passed_to_encoder_and_unfitted_model_raises(spark):
    df = local_table(spark, [(1, 10.0, "a", 0), (2, None, "b", 1)], SCHEMA)
    stage = EncodingStage(
        inputCols=["income", "job"], settings={"max_missing_share": 0.4}
    )
    assert stage.fit(df).encoder.features == ["job"]
    with pytest.raises(NotFittedError):
        EncodingModel().transform(df)
