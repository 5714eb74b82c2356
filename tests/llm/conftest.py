import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, table, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS).repartition(3))


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
