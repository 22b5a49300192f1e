import pytest

from slotcast.llm.queries import read_table
from slotcast.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def sample_documents(spark, sample_source):
    return read_table(spark, sample_source, "documents").orderBy("doc_id").collect()
