import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA, EDGE_CASE_ROWS
from tests.support import make_df, read_table_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` as a DataFrame, with extra columns whose names collide with operator columns."""
    return make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA).select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def stored_docs(data_dir):
    return read_table_rows(data_dir, "documents")
