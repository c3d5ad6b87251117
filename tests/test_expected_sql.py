"""Every query with an exact answer matches its DuckDB statement on the test tables."""

import pytest

from branchlens.plans import expected_sql, queries
from conftest import assert_same

NAMES = sorted(expected_sql.ALL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    assert_same(df, sf001, expected_sql.ALL[name])


@pytest.mark.parametrize("name", ["stage_reviews", "dim_bank", "dim_branch", "update_addresses",
                                   "cleaning_audit",
                                  "reviewer_bursts", "branch_rating_trend",
                                  "clean_reviews", "volume_anomalies"])
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    df = getattr(queries, name)(spark, odd)
    assert_same(df, odd, expected_sql.ALL[name])
