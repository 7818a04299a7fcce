"""Tests that corpus results can be recomputed after executors and their shuffle output are lost."""

from __future__ import annotations

import pytest

from tapledger.llm import queries
from tests.llm.corpus import sorted_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.duplicate_classes,
        queries.benchmark_contamination,
        queries.archived_pages,
    ],
)
def test_result_is_recomputable_after_executor_loss(spark, small_data, query):
    result = query(spark, small_data)
    expected = sorted_rows(result.collect())
    simulate_executor_loss(spark)
    assert expected and sorted_rows(result.collect()) == expected
