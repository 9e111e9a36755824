"""Tests that jobs expressible in SQL match their reference queries on sample, edge-case and empty data."""

import pytest
from orderlake.definitions import read_sql_definition
from orderlake.models import locations
from orderlake.plans import dimensions, silver, star
from orderlake.quality import files, orders, trends
from orderlake.reports import delays, service
from orderlake.session import with_settings
from tests.support import NO_BROADCAST, assert_matches_sql

JOBS_WITH_LOOKUPS = [
    star.fact_orders,
    files.duplicate_records,
    files.identical_files,
    files.resent_file_changes,
    trends.monthly_mix_drift,
    orders.order_rule_violations,
    delays.delay_outliers,
    service.star_quarterly_report,
    locations.city_spelling_clusters,
]

# Surrogate keys and load timestamps are nondeterministic, so each job's own tests cover them.
GENERATED_COLUMNS = {
    silver.silver_orders: ["order_key", "record_created_at"],
    dimensions.dimension_upsert: ["new_key"],
}


@pytest.mark.parametrize("job", JOBS_WITH_LOOKUPS)
def test_job_matches_sql_with_broadcast_disabled(spark, awkward_dir, job):
    with with_settings(spark, NO_BROADCAST):
        assert_matches_sql(
            job(spark, awkward_dir), read_sql_definition(job.__name__), awkward_dir
        )


def test_unknown_sql_definition_raises_key_error():
    with pytest.raises(KeyError):
        read_sql_definition("no_such_job")
