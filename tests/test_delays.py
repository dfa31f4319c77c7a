import pytest

from contrail.plans import delays as q
from tests.oracle import assert_matches_sql

CASES = [
    (q.run_flight_delays, q.FLIGHT_DELAYS_SQL, False),
    (q.run_flight_delays_wide, q.FLIGHT_DELAYS_WIDE_SQL, False),
    (q.run_delays_with_airports, q.DELAYS_WITH_AIRPORTS_SQL, False),
    (q.run_airport_performance, q.AIRPORT_PERFORMANCE_SQL, False),
    (q.run_airport_performance_named, q.AIRPORT_PERFORMANCE_NAMED_SQL, False),
    (q.run_departure_delay_ranking, q.DEPARTURE_DELAY_RANKING_SQL, True),
    (q.run_departure_delay_ranking_named, q.DEPARTURE_DELAY_RANKING_NAMED_SQL, True),
    (q.run_departure_airport_lookup, q.DEPARTURE_AIRPORT_LOOKUP_SQL, False),
]


@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_matches_sql(run(spark, folder), folder, sql, ordered=ordered)
