import pytest

from tests.llm.support import CONFLICTING_COLUMN_NAMES, edge_case_rows


@pytest.fixture(scope="session")
def awkward_docs(spark):
    """Return documents with nulls, duplicates, a very long text, and column names that collide with internal ones."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    rows = [(*row, *CONFLICTING_COLUMN_NAMES) for row in edge_case_rows()]
    return (
        spark.createDataFrame(
            rows, f"doc_id bigint, text string, source string, {extra_schema}"
        )
        .coalesce(3)
        .cache()
    )


@pytest.fixture(scope="session")
def no_docs(awkward_docs):
    return awkward_docs.limit(0)
