from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import DOCUMENTS


@pytest.fixture(scope="session")
def corpus(frame: Callable) -> Callable[[Sequence[tuple]], DataFrame]:
    """Return a factory that builds a documents DataFrame with multiple partitions."""
    return lambda rows: frame(DOCUMENTS, rows).repartition(3)
