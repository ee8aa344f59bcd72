"""Check that every query runs on empty inputs, as it must on a new deployment."""

import pytest

from playledger.cli import QUERIES
from tests.support import run_in_parallel

# Queries that return one row per table, column or hour regardless of the input data.
FIXED_ROW_COUNTS = {
    "catch_up_warehouse": 6,
    "etl_append_run": 7,
    "etl_resume_after_stop": 7,
    "forecast_hourly_plays": 168,
    "full_etl": 7,
    "populate_star_schema": 5,
    "profile_staging": 30,
    "publish_warehouse_tables": 21,
    "reset_warehouse": 61,
    "trial_etl": 7,
}


@pytest.fixture(scope="module")
def results(spark, empty_dir):
    return run_in_parallel(
        lambda name: QUERIES[name](spark, empty_dir).collect(), QUERIES
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_inputs(name, results):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
