"""General-purpose column expression helpers."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as an SQL identifier, so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return F.col(quote_identifier(name))


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal from JSON, since `lit` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def posexplode_non_empty(array: Column | str) -> Column:
    """Explode an array that is known to be non-empty, with element positions.

    For plain `posexplode`, Spark adds a non-empty filter that evaluates the whole array a second time.
    """
    return F.posexplode_outer(array)


def sparse_entry(slot: Column, value: Column) -> Column:
    """Build the (slot, value) struct for one sparse vector entry."""
    return F.struct(slot.alias("slot"), value.alias("value"))


def random_sort_key(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the row's keys that is deterministic across partitionings and retries.

    Different salts give independent hashes, so sampling is uncorrelated with the train/test split.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *map(named, key_cols))
