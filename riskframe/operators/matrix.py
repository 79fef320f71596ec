"""The feature matrix used by models, correlations and explanations: one numeric array per row."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.columns import (
    collection_literal,
    posexplode_non_empty,
    named,
    quote_identifier,
)
from riskframe.functions.numeric import normalize_float, finite_or_null
from riskframe.operators.validation import require_columns, require_features
from riskframe.session import parallelism
from riskframe.sources.storage import materialize


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame keyed by `keys`, with an array column `values` that holds the `features` in order.

    Null, NaN and infinite values are all treated as missing by `cells` and `to_columns`.
    Labelled matrices also have a `label` column (0 good, 1 bad), and split matrices a `split_name` column.
    Feature names are not used as column names, so there is no limit on their characters or count.
    """

    rows: DataFrame
    features: tuple[str, ...]
    keys: tuple[str, ...]

    @classmethod
    def from_columns(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        label: str | None = None,
        keep: Sequence[str] = (),
    ) -> "FeatureMatrix":
        """Assemble numeric columns, treating NaN and infinities as missing; `keep` columns are passed through."""
        require_features(df, features)
        require_columns(
            df.columns, [*keys, *keep, *([label] if label else [])], "columns"
        )
        label_cols = [named(label).cast("int").alias("label")] if label else []
        values = _build_array_column(
            f"CAST({quote_identifier(name)} AS DOUBLE)" for name in features
        )
        assembled_df = df.select(
            *keys, *map(named, keep), *label_cols, values.alias("values")
        )
        return cls(assembled_df, tuple(features), tuple(keys))

    @classmethod
    def from_train_and_test(
        cls,
        train_df: DataFrame,
        test_df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        label: str,
    ) -> "FeatureMatrix":
        """Union train and test DataFrames into a labelled matrix with a `split_name` column."""
        if missing_features := [
            name for name in features if name not in test_df.columns
        ]:
            raise InputError(
                f"the test rows lack the features {', '.join(missing_features)}"
            )
        train_df, test_df = (
            cls.from_columns(df, keys, features, label).rows.withColumn(
                "split_name", F.lit(name)
            )
            for name, df in (("train", train_df), ("test", test_df))
        )
        return cls(train_df.union(test_df), tuple(features), tuple(keys))

    def slots_of(self, features: Sequence[str]) -> list[int]:
        """Return the array indices of the given features."""
        require_columns(self.features, features)
        index_by_name = {name: index for index, name in enumerate(self.features)}
        return [index_by_name[name] for name in features]

    def values_of(self, features: Sequence[str]) -> Column:
        """Return an array column of the given features, in the given order."""
        if tuple(features) == self.features:
            return F.col("values")
        return _build_array_column(
            f"`values`[{index}]" for index in self.slots_of(features)
        )

    def select(self, features: Sequence[str]) -> "FeatureMatrix":
        """Return a matrix with only the given features."""
        return replace(
            self,
            rows=self.rows.withColumn("values", self.values_of(features)),
            features=tuple(features),
        )

    def split(self, *split_names: str) -> "FeatureMatrix":
        """Filter the matrix to the given splits."""
        return self.with_rows(self.rows.filter(F.col("split_name").isin(*split_names)))

    def with_rows(self, df: DataFrame) -> "FeatureMatrix":
        """Return a matrix with the same features and keys, backed by `df`."""
        return replace(self, rows=df)

    def spread(
        self, *partition_cols: str, max_partitions: int | None = None
    ) -> "FeatureMatrix":
        """Repartition across all cores, by the key columns by default, ahead of expensive per-row work.

        Spark sizes partitions by bytes, which would otherwise leave such work on only a few cores.
        """
        n_tasks = parallelism(self.rows.sparkSession)
        return self.with_rows(
            self.rows.repartition(
                min(n_tasks, max_partitions or n_tasks), *(partition_cols or self.keys)
            )
        )

    def materialized(self) -> "FeatureMatrix":
        """Materialize the matrix to shared storage, for stages that read it repeatedly."""
        return self.with_rows(materialize(self.rows, "matrix"))

    def feature_at(self, index: Column) -> Column:
        """Return the name of the feature at the given array index."""
        return F.get(collection_literal(self.features, "array<string>"), index)

    def cells(self, *keep_cols: str) -> DataFrame:
        """Explode to one (slot, value) row per cell, so a single aggregation handles any number of features."""
        cells = self.rows.select(
            *keep_cols, posexplode_non_empty("values").alias("slot", "value")
        )
        return cells.withColumn("value", finite_or_null(F.col("value")))

    def wide(self) -> DataFrame:
        """Expand `values` into one column per feature, for tools that expect a wide table."""
        other_cols = (
            quote_identifier(name) for name in self.rows.columns if name != "values"
        )
        feature_exprs = (
            f"`values`[{index}] AS {quote_identifier(name)}"
            for index, name in enumerate(self.features)
        )
        return self.rows.selectExpr(*other_cols, *feature_exprs)

    def filled_vector(
        self,
        fill_value: float,
        repeated_indices: Sequence[int],
        repeated_fill_value: float,
    ) -> Column:
        """Build an MLlib vector: all features, then those at the sorted `repeated_indices`, each part with its own fill value."""
        repeated_values = _build_array_column(
            f"`values`[{index}]" for index in repeated_indices
        )
        return array_to_vector(
            F.concat(
                F.transform(
                    "values",
                    lambda value: F.coalesce(normalize_float(value), F.lit(fill_value)),
                ),
                F.transform(
                    repeated_values,
                    lambda value: F.coalesce(
                        normalize_float(value), F.lit(repeated_fill_value)
                    ),
                ),
            )
        )

    def by_name(self, df: DataFrame) -> DataFrame:
        """Replace the `slot` index with the `feature` name in a DataFrame derived from `cells`."""
        return df.withColumn("slot", self.feature_at(F.col("slot"))).withColumnRenamed(
            "slot", "feature"
        )


def to_columns(arrays: pa.Array | pa.ChunkedArray, n_features: int) -> np.ndarray:
    """Convert a batch of `values` arrays to a (features, rows) matrix with NaN for missing values."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    columns = np.array(
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), n_features)
        .T,
        order="C",
    )
    columns[np.isinf(columns)] = np.nan
    return columns


def from_columns(columns: np.ndarray) -> pa.Array:
    """Convert a (features, rows) matrix to one Arrow list per row; the inverse of `to_columns`."""
    n_features, n_rows = columns.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_features, columns.T.ravel()
    )


def _build_array_column(expressions: Iterable[str]) -> Column:
    """Build an array<double> column from any number of SQL expressions in a single JVM call."""
    return F.expr(f"CAST(array({', '.join(expressions)}) AS ARRAY<DOUBLE>)")
