from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame

from reelwise.llm.corpus import Corpus
from reelwise.session import create_small_dataframe


@pytest.fixture(scope="session")
def corpus(spark, data_root) -> Corpus:
    """Return the mid-sized (sf0.01) sample corpus."""
    return Corpus(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows, with default schema (doc_id, text)."""

    def create_df(
        rows: Sequence[tuple], schema: str = "doc_id long, text string"
    ) -> DataFrame:
        return create_small_dataframe(spark, list(rows), schema).coalesce(3)

    return create_df
