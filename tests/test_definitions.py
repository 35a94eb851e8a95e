"""Test that every job with a SQL definition returns the same result as that SQL."""

import pytest

from skyproof.plans.catalog import discover_jobs
from skyproof.plans.definitions import definition, is_defined
from tests.awkward_data import write_awkward_tables, write_empty_tables
from tests.support import assert_same_table, blocks_of, run_sql, sample_dir

JOBS = {name: job for name, job in discover_jobs().items() if is_defined(name)}


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_awkward_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


def assert_job_matches_sql(spark, name, data_dir):
    assert_same_table(
        JOBS[name](spark, data_dir).toArrow(), run_sql(definition(name), data_dir)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_tables(spark, name):
    assert_job_matches_sql(spark, name, sample_dir("sf0.001"))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_tables_with_skew_handling(
    spark, awkward_dir, name
):
    with blocks_of(spark, 16):
        assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)
