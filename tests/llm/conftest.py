from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from tests.compare import configured
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module", autouse=True)
def small_batches(spark) -> Iterator[None]:
    """Use few shuffle partitions and small Arrow batches so that groups of rows span multiple batches."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return make_documents_df(spark, [])
