"""Category conversion and text tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType

from riskframe.functions.numeric import finite_or_null

# Placeholder for missing category and text values.
MISSING_CATEGORY = "nan"
# A term is a run of two or more Unicode letters, numbers and underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}+"


def to_category(value: Column, data_type: DataType) -> Column:
    """Cast a value to a category string. Booleans become 'True' or 'False'; nulls and non-finite numbers, 'nan'."""
    if isinstance(data_type, BooleanType):
        value = F.when(value, "True").when(~value, "False")
    elif isinstance(data_type, FloatType | DoubleType):
        value = finite_or_null(value)
    return F.coalesce(value.cast("string"), F.lit(MISSING_CATEGORY))


def extract_terms(text: Column) -> Column:
    """Lowercase the text and tokenize it into terms, keeping duplicates."""
    lowercased = F.lower(F.coalesce(text.cast("string"), F.lit(MISSING_CATEGORY)))
    return F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)
