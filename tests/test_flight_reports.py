import pytest

from contrail.plans import delays
from contrail.plans import flight_reports as r
from tests.oracle import assert_matches_sql

CASES = [
    (r.run_arrival_airport_performance, r.ARRIVAL_AIRPORT_PERFORMANCE_SQL, False),
    (r.run_route_performance, r.ROUTE_PERFORMANCE_SQL, False),
    (r.run_aircraft_model_delay, r.AIRCRAFT_MODEL_DELAY_SQL, False),
    (r.run_delay_by_scheduled_hour, r.DELAY_BY_SCHEDULED_HOUR_SQL, False),
    (r.run_cancellation_diversion_rates, r.CANCELLATION_DIVERSION_RATES_SQL, False),
    (r.run_load_factor_by_route, r.LOAD_FACTOR_BY_ROUTE_SQL, False),
    (r.run_fuel_efficiency_by_manufacturer, r.FUEL_EFFICIENCY_BY_MANUFACTURER_SQL, False),
    (r.run_baggage_per_passenger_by_airport, r.BAGGAGE_PER_PASSENGER_BY_AIRPORT_SQL, False),
    (r.run_distance_band_performance, r.DISTANCE_BAND_PERFORMANCE_SQL, False),
    (r.run_on_time_rollup_by_geography, r.ON_TIME_ROLLUP_BY_GEOGRAPHY_SQL, False),
    (r.run_delay_cube_airport_manufacturer, r.DELAY_CUBE_AIRPORT_MANUFACTURER_SQL, False),
    (r.run_median_delay_by_airport, r.MEDIAN_DELAY_BY_AIRPORT_SQL, False),
    (r.run_delay_histogram_by_airport, r.DELAY_HISTOGRAM_BY_AIRPORT_SQL, False),
    (r.run_busiest_flights_top_k, r.BUSIEST_FLIGHTS_TOP_K_SQL, True),
    (r.run_airport_rank_within_country, r.AIRPORT_RANK_WITHIN_COUNTRY_SQL, False),
    (r.run_worst_routes_per_airport, r.WORST_ROUTES_PER_AIRPORT_SQL, False),
    (r.run_on_time_rate_by_flight_number, r.ON_TIME_RATE_BY_FLIGHT_NUMBER_SQL, False),
    (r.run_flight_outcomes_enriched, r.FLIGHT_OUTCOMES_ENRICHED_SQL, False),
    (r.run_route_distance_check, r.ROUTE_DISTANCE_CHECK_SQL, False),
]


@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_matches_sql(run(spark, folder), folder, sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_are_exact_ranks(spark, request, which):
    """Each quantile is the value at rank ceil(q * n) of the group's sorted delays (brute force)."""
    import math

    from tests.oracle import duckdb_result

    folder = request.getfixturevalue(which)
    got = {r_.airport_name: r_ for r_ in r.run_approx_delay_quantiles_by_airport(spark, folder).collect()}
    raw = duckdb_result(folder, """
        SELECT a.airport_name, f.departure_delay FROM fact_flight f
        JOIN dim_flight d ON f.flight_key = d.flight_key
        JOIN dim_airport a ON d.departure_airport_key = a.airport_key
        WHERE f.departure_delay IS NOT NULL""")
    groups = {}
    for name, delay in raw.itertuples(index=False, name=None):
        groups.setdefault(None if name is None or name != name else name, []).append(int(delay))
    assert set(groups) == set(got)
    for name, values in groups.items():
        values.sort()
        row = got[name]
        assert row.flight_rows == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v == values[max(math.ceil(q * len(values)), 1) - 1]
        assert row.p50 <= row.p90 <= row.p99


@pytest.mark.parametrize("run,sql", [
    (delays.run_airport_performance, delays.AIRPORT_PERFORMANCE_SQL),
    (delays.run_departure_delay_ranking, delays.DEPARTURE_DELAY_RANKING_SQL),
    (r.run_route_performance, r.ROUTE_PERFORMANCE_SQL),
    (r.run_median_delay_by_airport, r.MEDIAN_DELAY_BY_AIRPORT_SQL),
    (r.run_flight_outcomes_enriched, r.FLIGHT_OUTCOMES_ENRICHED_SQL),
], ids=["airport_performance", "ranking", "route_performance", "median_delay", "enriched"])
def test_large_dimension_plans_agree(spark, odd, run, sql):
    """With broadcasts disabled the reports take the shuffle plans and must give the same rows."""
    spark.conf.set("contrail.broadcast.maxBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("contrail.skew.hotKeyShare", "0.01")
    try:
        assert_matches_sql(run(spark, odd), odd, sql)
    finally:
        spark.conf.unset("contrail.broadcast.maxBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("contrail.skew.hotKeyShare")
