"""Every deterministic query matches its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest

import clickloom.queries
from tests.compare import assert_same_rows, run_sql

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# One query for each lookup and ranking usage pattern.
SCALE_SENSITIVE = (
    "encode_impressions",
    "tag_threshold_sweep",
    "holdout_day_split",
    "ctr_feature_bank",
    "past_days_rates",
    "attach_preference_features",
    "backtest_feature_matrix",
    "selected_feature_matrix",
    "fold_model_metrics",
    "stream_rate_features",
)


def _load_reference_queries() -> dict[str, tuple]:
    queries = {}
    for module in iter_modules(clickloom.queries.__path__, "clickloom.queries."):
        if module.name.endswith("_sql") and not module.name.endswith("inputs_sql"):
            query_module = import_module(module.name.removesuffix("_sql"))
            for name, sql in vars(import_module(module.name)).items():
                query = getattr(query_module, name.lower(), None)
                if (
                    isinstance(sql, str)
                    and getattr(query, "__module__", "") == query_module.__name__
                ):
                    queries[name.lower()] = (query, sql)
    return queries


QUERIES = _load_reference_queries()


def check(spark, name: str, data_dir: str) -> None:
    query, sql = QUERIES[name]
    result = query(spark, data_dir)
    assert_same_rows(result, run_sql(sql, data_dir))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir, odd_dir) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since a small job leaves most cores idle."""
    data_dirs = {"ordinary": small_dir, "odd": odd_dir}
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(check, spark, case[0], data_dirs[case[1]])
            for case in cases
        }


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("name", SCALE_SENSITIVE)
def test_query_matches_sql_when_tables_exceed_broadcast_limit(
    spark, odd_dir, as_if_large, name
):
    check(spark, name, odd_dir)
