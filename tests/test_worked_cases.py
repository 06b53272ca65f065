"""Check queries against hand-calculated results that are independent of the query logic."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_csv
from tests.worked_cases import CASES
from tillroll.catalog import discover_queries


def check(spark, name: str, data_dir: str) -> None:
    result = discover_queries()[name](spark, data_dir).filter(CASES[name].where)
    joined_arrays = {
        c: F.array_join(c, "+")
        for c, dtype in result.dtypes
        if dtype.startswith("array")
    }
    assert_matches_csv(result.withColumns(joined_arrays), CASES[name].expected)


@pytest.fixture(scope="module")
def outcomes(spark, inputs, request) -> Iterator[dict[str, Future]]:
    """Run the selected cases concurrently, since small jobs spend most of their time waiting."""
    selected = (
        item for item in request.session.items if item.function is test_worked_case
    )
    names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        n: pool.submit(check, spark, n, inputs(**CASES[n].tables).folder) for n in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_worked_case(outcomes, name):
    outcomes[name].result()
