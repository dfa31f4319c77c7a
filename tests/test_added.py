import pytest

from contrail.plans import bookings, network
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [
    (bookings.run_booking_cohort_retention, bookings.BOOKING_COHORT_RETENTION_SQL),
    (network.run_airport_connectivity, network.AIRPORT_CONNECTIVITY_SQL),
], ids=["cohorts", "connectivity"])
def test_matches_reference_sql(spark, request, which, run, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(run(spark, folder), folder, sql)


def test_cohort_month_zero_is_whole_cohort(spark, odd):
    rows = bookings.run_booking_cohort_retention(spark, odd).where("months_since = 0").collect()
    assert rows and all(r.active_customers == r.cohort_customers and r.retention == 1.0 for r in rows)
