import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_documents

# Names that could collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key Copy words spans size count shard fingerprint n_words removed position score row draw a.b".split()


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for multi-partition DataFrames with extra columns to expose name collisions."""

    def build_df(rows, schema=DOCUMENTS_SCHEMA):
        extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
        return frame(rows, schema).select("*", *extra_columns)

    return build_df


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_documents()
