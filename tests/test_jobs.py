"""Tests that jobs on a persisted warehouse match the same reference SQL as the queries on its inputs."""

import pytest

from playledger import Warehouse, jobs
from playledger.plans import etl
from playledger.schemas import ERROR_TABLES, STAGING_TABLES
from playledger.sources.inputs import Inputs
from tests.support import assert_matches_reference, run_in_parallel
from tests.test_definitions import REFERENCE_SQL_BY_QUERY


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    warehouse = Warehouse.scratch(spark)
    for spec in STAGING_TABLES + ERROR_TABLES:
        warehouse.table(spec).append(inputs.table(spec.name), keep_ids=True)
    etl.populate_star(warehouse, inputs.events, inputs.catalogue)
    for future in run_in_parallel(
        lambda name: jobs.BUILDS[name](warehouse), jobs.BUILDS
    ).values():
        future.result()
    return warehouse


@pytest.fixture(scope="module")
def outcomes(stored, odd_dir):
    def check_report(name):
        report_df = jobs.REPORTS[name](stored)
        if name in REFERENCE_SQL_BY_QUERY:
            assert_matches_reference(report_df, odd_dir, REFERENCE_SQL_BY_QUERY[name])
        else:
            assert report_df.collect()

    return run_in_parallel(check_report, jobs.REPORTS)


@pytest.mark.parametrize("name", jobs.REPORTS)
def test_report_on_stored_tables(name, outcomes):
    outcomes[name].result()


@pytest.mark.parametrize(
    ("table", "defined_by"),
    [("clean_events", "distinct_events"), ("user_level_history", "level_history")],
)
def test_derived_table_can_be_queried_by_name(stored, odd_dir, table, defined_by):
    assert_matches_reference(
        stored.sql(f"SELECT * FROM {table}", jobs.DERIVED_TABLES), odd_dir, defined_by
    )
