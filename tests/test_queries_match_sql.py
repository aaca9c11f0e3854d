"""Check that every query with an exact result matches its DuckDB reference SQL."""

import pytest

from tests.support import assert_matches_sql
from tillroll.plans import (
    business,
    business_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    loading,
    loading_sql,
    orders,
    orders_sql,
    quality,
    quality_sql,
)

MODULES = {
    loading: loading_sql,
    quality: quality_sql,
    orders: orders_sql,
    evaluation: evaluation_sql,
    business: business_sql,
    deliveries: deliveries_sql,
}

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for module, sql_module in MODULES.items()
        for name, query in vars(module).items()
        if callable(query) and hasattr(sql_module, name.upper())
    ],
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_dir, large_data_plans, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
