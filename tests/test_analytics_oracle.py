"""Wide-table analytics and change-log audits against their reference SQL."""

from __future__ import annotations

import pytest

from ridefold import jobs
from ridefold.plans.analytics_sql import ANALYTICS_SQL
from ridefold.plans.feed_sql import FEED_SQL
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = {**ANALYTICS_SQL, **FEED_SQL}


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, sf001, duck001, name):
    actual = spark_rows(getattr(jobs, name)(spark, sf001))
    assert_same_rows(actual, duck_rows(duck001, CASES[name]))


@pytest.mark.parametrize("name", ["version_history_stats", "feed_quality_by_file", "dimension_duplicates",
                                  "trip_changes_in_batch", "unknown_dimension_keys", "city_alias_audit",
                                  "driver_weekly_payouts", "trips_conformed"])
def test_odd_rows_match_reference_sql(spark, odd_dir, duck_odd, name):
    actual = spark_rows(getattr(jobs, name)(spark, odd_dir))
    assert_same_rows(actual, duck_rows(duck_odd, CASES[name]))
