"""Sparse representation for matrices of data-dependent width, such as encoded rows with one slot per category."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.validation import require_columns
from riskframe.session import local_table


class SlotNames(Sequence):
    """Feature names backed by a table of `slot` and `encoded_name`, collected only when indexed or iterated."""

    def __init__(self, layout: DataFrame, width: int):
        self.layout, self._width = layout, width

    def __len__(self) -> int:
        return self._width

    def __getitem__(self, slot: int) -> str:
        return self._all[slot]

    def slots_of(self, names: Sequence[str]) -> list[int]:
        """Look up the slots for `names` without collecting the full layout."""
        names_df = local_table(
            self.layout.sparkSession, [(name,) for name in names], "encoded_name string"
        )
        slot_by_name = dict(
            self.layout.join(names_df, "encoded_name")
            .select("encoded_name", "slot")
            .collect()
        )
        require_columns(list(slot_by_name), names)
        return [slot_by_name[name] for name in names]

    @cached_property
    def _all(self) -> list[str]:
        return (
            self.layout.select("slot", "encoded_name")
            .toArrow()
            .sort_by("slot")["encoded_name"]
            .to_pylist()
        )


@dataclass(frozen=True)
class SparseMatrix(FeatureMatrix):
    """A matrix whose `values` column stores only non-zero (slot, value) entries, ordered by slot.

    `cells` also omits zeros. Selecting features returns a dense `FeatureMatrix` of those features.
    """

    features: SlotNames

    def slots_of(self, features: Sequence[str]) -> list[int]:
        return self.features.slots_of(features)

    def values_of(self, features: Sequence[str]) -> Column:
        slots = self.slots_of(features)

        @F.arrow_udf("array<double>")
        def to_dense(batch: pa.Array) -> pa.Array:
            row_indices, entry_slots, values = _to_coo_arrays(batch)
            col_indices = (
                pc.index_in(entry_slots, pa.array(slots, pa.int32()))
                .fill_null(len(slots))
                .to_numpy()
            )
            # Entries for unselected slots go to an extra last column, which is dropped below.
            dense = np.zeros((len(batch), len(slots) + 1))
            dense[row_indices, col_indices] = values
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(slots)
            return pa.ListArray.from_arrays(
                offsets, pa.array(dense[:, :-1].ravel(), from_pandas=True)
            )

        return to_dense("values")

    def select(self, features: Sequence[str]) -> FeatureMatrix:
        return FeatureMatrix(
            self.rows.withColumn("values", self.values_of(features)),
            tuple(features),
            self.keys,
        )

    def cells(self, *keep_cols: str) -> DataFrame:
        return self.rows.select(*keep_cols, F.inline_outer("values")).where(
            F.col("slot").isNotNull()
        )

    def feature_at(self, slot: Column) -> Column:
        return FeatureMatrix(self.rows, tuple(self.features), self.keys).feature_at(
            slot
        )

    def wide(self) -> DataFrame:
        return self.select(list(self.features)).wide()

    def filled_vector(
        self, fill: float, repeated: Sequence[int], repeat_fill: float
    ) -> Column:
        width = len(self.features)
        vector_type = to_arrow_type(VectorUDT.sqlType())

        @F.arrow_udf(VectorUDT())
        def to_sparse_vectors(batch: pa.Array) -> pa.Array:
            row_indices, slots, values = _to_coo_arrays(batch)
            is_repeated = np.isin(slots, repeated)
            row_indices = np.append(row_indices, row_indices[is_repeated])
            slots = np.append(
                slots, width + np.searchsorted(repeated, slots[is_repeated])
            ).astype(np.int32)
            values = np.append(
                np.nan_to_num(values, nan=fill),
                np.nan_to_num(values[is_repeated], nan=repeat_fill),
            )
            order = np.argsort(row_indices, kind="stable")
            offsets = np.searchsorted(
                row_indices[order], np.arange(len(batch) + 1)
            ).astype(np.int32)
            type_and_size = [
                np.zeros(len(batch), np.int8),
                np.full(len(batch), width + len(repeated), np.int32),
            ]
            indices_and_values = [
                pa.ListArray.from_arrays(offsets, flat[order])
                for flat in (slots, values)
            ]
            return pa.StructArray.from_arrays(
                [*type_and_size, *indices_and_values], vector_type.names
            ).cast(vector_type)

        return to_sparse_vectors("values")


def _to_coo_arrays(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch to COO arrays of row indices, slots and values, with NaN for missing values."""
    slots, values = pc.list_flatten(batch).flatten()
    return (
        pc.list_parent_indices(batch).to_numpy(),
        slots.to_numpy(),
        values.to_numpy(zero_copy_only=False),
    )
