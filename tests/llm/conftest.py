import pytest

from starcast.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS, table, with_conflicting_columns


@pytest.fixture(scope="session")
def documents(spark):
    return materialize(with_conflicting_columns(table(spark, DOCUMENTS)).repartition(3))


@pytest.fixture(scope="session")
def no_documents(documents):
    return materialize(documents.limit(0))
