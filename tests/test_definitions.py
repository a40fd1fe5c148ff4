"""Every plan with a SQL definition matches that definition's columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from geomarts.plans.catalog import discover_plans
from geomarts.plans.definitions import list_definition_names
from tests.support import assert_rows, run_sql_definition, collect_sorted_rows


def column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


@pytest.fixture(scope="module")
def results(request, spark, export):
    """Yield a future per selected plan. Plans mostly idle on small data, so run them concurrently."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    plan_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda n: discover_plans()[n](spark, export).toArrow(), name)
        for name in plan_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in discover_plans() if name in list_definition_names()]
)
def test_plan_matches_sql_definition(results, export, name):
    actual = results[name].result()
    expected = run_sql_definition(export, name)
    assert column_types(actual) == column_types(expected)
    assert_rows(actual, collect_sorted_rows(expected))
