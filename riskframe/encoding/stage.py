"""MLlib `Pipeline` stage that wraps the feature encoder."""

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.config import EncoderSettings
from riskframe.encoding.encoder import FeatureEncoder
from riskframe.functions.columns import named


class _EncodingParams(HasInputCols, HasOutputCol):
    settings = Param(
        Params._dummy(),
        "settings",
        "fields of EncoderSettings that differ from their defaults",
    )
    missingValue = Param(
        Params._dummy(),
        "missingValue",
        "stands in for missing numbers, which MLlib refuses",
        TypeConverters.toFloat,
    )

    def __init__(self) -> None:
        super().__init__()
        # Training values are scaled to [0, 1], so a tree can isolate the -1.0 missing-value sentinel with a split.
        self._setDefault(outputCol="features", missingValue=-1.0, settings={})


class EncodingStage(
    Estimator, _EncodingParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits a `FeatureEncoder` on the raw `inputCols`. Its model appends them as one MLlib vector."""

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: Sequence[str] | None = None,
        outputCol: str = "features",
        missingValue: float = -1.0,
        settings: dict | None = None,
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "EncodingModel":
        encoder = FeatureEncoder(EncoderSettings(**self.getOrDefault(self.settings)))
        return self._copyValues(
            EncodingModel(encoder.fit(dataset, self.getInputCols()))
        )


class EncodingModel(
    Model, _EncodingParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Model fitted by `EncodingStage`. Supports batch and streaming DataFrames and standard MLlib persistence."""

    def __init__(self, encoder: FeatureEncoder = FeatureEncoder()) -> None:
        super().__init__()
        self.encoder = encoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        fill_value = F.lit(self.getOrDefault(self.missingValue))
        filled = F.transform(
            named(output_col), lambda value: F.coalesce(value, fill_value)
        )
        return self.encoder.encode(dataset, output_col).withColumn(
            output_col, array_to_vector(filled)
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.encoder.save(self.sparkSession, path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> EncodingModel:
        model = super().load(path)
        model.encoder = FeatureEncoder.load(self.sparkSession, path)
        return model
