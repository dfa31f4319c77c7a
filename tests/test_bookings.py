import pandas as pd
import pytest

from contrail.plans import bookings as b
from tests.oracle import assert_matches_sql, duckdb_result

CASES = [
    (b.run_booking_revenue_by_month, b.BOOKING_REVENUE_BY_MONTH_SQL, False),
    (b.run_booking_status_by_channel, b.BOOKING_STATUS_BY_CHANNEL_SQL, False),
    (b.run_revenue_by_route, b.REVENUE_BY_ROUTE_SQL, False),
    (b.run_daily_booking_running_total, b.DAILY_BOOKING_RUNNING_TOTAL_SQL, False),
    (b.run_customer_lifetime_value, b.CUSTOMER_LIFETIME_VALUE_SQL, False),
    (b.run_top_customers_by_fare, b.TOP_CUSTOMERS_BY_FARE_SQL, True),
    (b.run_customer_age_band_revenue, b.CUSTOMER_AGE_BAND_REVENUE_SQL, False),
    (b.run_repeat_customer_rate_by_month, b.REPEAT_CUSTOMER_RATE_BY_MONTH_SQL, False),
    (b.run_passenger_reconciliation, b.PASSENGER_RECONCILIATION_SQL, False),
    (b.run_fare_outliers_by_route, b.FARE_OUTLIERS_BY_ROUTE_SQL, False),
    (b.run_booking_dedup, b.BOOKING_DEDUP_SQL, False),
]


@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_matches_sql(run(spark, folder), folder, sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_customer_estimate_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = duckdb_result(folder, """
        SELECT d.departure_airport_key, d.arrival_airport_key, COUNT(*) AS booking_rows,
               COUNT(DISTINCT b.customer_key) AS customers
        FROM fact_booking b JOIN dim_flight d ON b.flight_key = d.flight_key
        WHERE b.customer_key IS NOT NULL GROUP BY 1, 2""")

    def k(v):
        return None if pd.isna(v) else int(v)

    want = {(k(r[0]), k(r[1])): (int(r[2]), int(r[3])) for r in exact.itertuples(index=False, name=None)}
    got = {(r[0], r[1]): (r[2], r[3]) for r in b.run_approx_distinct_customers_by_route(spark, folder).collect()}
    assert set(got) == set(want)
    for route, (rows, customers) in want.items():
        assert got[route][0] == rows
        assert abs(got[route][1] - customers) <= 0.05 * customers


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fare_outliers_without_broadcasts(spark, request, which):
    """Large flights and routes: nothing fits a broadcast, and many routes count as busy."""
    folder = request.getfixturevalue(which)
    settings = {"contrail.broadcast.maxBytes": "-1", "contrail.skew.hotKeyShare": "0.001", "contrail.skew.saltBuckets": "4",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert_matches_sql(b.run_fare_outliers_by_route(spark, folder), folder, b.FARE_OUTLIERS_BY_ROUTE_SQL)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
