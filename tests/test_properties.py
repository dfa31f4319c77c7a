"""Properties over random small star schemas: fused and step-wise plans agree, partitioning is irrelevant."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.plans import delays as q
from contrail.schema import DIM_AIRPORT, DIM_FLIGHT, FACT_FLIGHT

keys = st.one_of(st.none(), st.integers(0, 6))
delay = st.one_of(st.none(), st.integers(-30, 30))
names = st.sampled_from([None, "Alpha", "alpha", "Alpha ", "Beta"])

facts_st = st.lists(st.tuples(keys, delay, delay, st.booleans()), max_size=40)
flights_st = st.lists(st.tuples(keys, keys), max_size=10)
airports_st = st.lists(st.tuples(keys, names), max_size=8)


def _frames(spark, facts, flights, airports):
    fact = spark.createDataFrame([(k, None, None, d, a, c, False, None, None, None) for k, d, a, c in facts],
                                 FACT_FLIGHT)
    flight = spark.createDataFrame([(k, "F", d, None, None, None, None, None) for k, d in flights], DIM_FLIGHT)
    airport = spark.createDataFrame([(k, "C", n, None, None, None, None, None) for k, n in airports], DIM_AIRPORT)
    return fact, flight, airport


def _as_map(df):
    return {r[0]: tuple(round(v, 9) if v is not None else None for v in r[1:]) for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts_st, flights_st, airports_st)
def test_fused_plan_equals_steps_and_ignores_partitioning(spark, facts, flights, airports):
    fact, flight, airport = _frames(spark, facts, flights, airports)
    step1 = q.flight_delays(fact)
    assert step1.count() == len(facts)
    fused = _as_map(q.airport_performance(fact, flight, airport))
    stepwise = _as_map(q.airport_metrics(q.delays_with_airports(step1, flight, airport)))
    assert fused == stepwise
    shuffled = _as_map(q.airport_performance(fact.repartition(3), flight.repartition(2), airport.repartition(4)))
    assert shuffled == fused
    for avg_delay, rate in fused.values():
        assert 0.0 <= rate <= 1.0
