import pytest

from feedwright.llm.corpus import Corpus
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def corpus(spark):
    return Corpus(spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def large_corpus(spark):
    return Corpus(spark, get_data_dir("sf0.1"))
