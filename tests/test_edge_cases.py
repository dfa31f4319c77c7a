"""Hand-worked cases: shared and NULL names, missing keys, duplicate dimension keys, cancelling delays."""

import pytest
from pyspark.sql import functions as F

from contrail.operators.joins import hot_keys, skew_safe_join
from contrail.plans import delays as q
from contrail.schema import DIM_AIRPORT, DIM_FLIGHT, FACT_FLIGHT


@pytest.fixture(scope="module")
def star(spark):
    # Made-up airports, flights and delays for the test.
    airports = [(1, "A1", "Alpha"), (2, "A2", "Alpha"), (3, "A3", None), (4, "A4", "Delta"), (5, "A5", "Echo"),
                (6, "A6", "Foxtrot")]
    flights = [(10, 1), (11, 2), (12, 3), (13, 4), (14, 99), (15, 6), (15, 6)]
    facts = [(10, 10, -10), (10, 5, None), (11, -3, -4), (12, 20, 1), (13, None, None), (14, 7, 7), (15, 1, 0),
             (77, 9, 9), (None, 2, 2)]
    dim_airport = spark.createDataFrame(
        [(k, c, n, None, None, None, None, None) for k, c, n in airports], DIM_AIRPORT)
    dim_flight = spark.createDataFrame(
        [(k, f"FL{k}", d, None, None, None, None, None) for k, d in flights], DIM_FLIGHT)
    fact_flight = spark.createDataFrame(
        [(k, None, None, dd, ad, k == 13, False, None, None, None) for k, dd, ad in facts], FACT_FLIGHT)
    return fact_flight, dim_flight, dim_airport


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


def test_step_1(star):
    fact, _, _ = star
    assert _rows(q.flight_delays(fact)) == _rows(fact.sparkSession.createDataFrame(
        [(10, 0, 1), (10, 5, 0), (11, -7, 1), (12, 21, 0), (13, 0, 1), (14, 14, 0), (15, 1, 0), (77, 18, 0),
         (None, 4, 0)], "flight_key bigint, total_delay bigint, on_time_performance bigint"))


def test_step_2(star):
    fact, flights, airports = star
    got = _rows(q.delays_with_airports(q.flight_delays(fact), flights, airports))
    assert got == sorted([(0, 1, "Alpha"), (5, 0, "Alpha"), (-7, 1, "Alpha"), (21, 0, None), (0, 1, "Delta"),
                          (1, 0, "Foxtrot"), (1, 0, "Foxtrot")], key=lambda t: tuple((v is None, v) for v in t))


def test_step_3(star):
    got = {r.airport_name: (r.average_total_delay, r.on_time_percentage)
           for r in q.airport_performance(*star).collect()}
    assert got.keys() == {"Alpha", None, "Delta", "Foxtrot"}
    assert got["Alpha"] == pytest.approx((-2 / 3, 2 / 3))
    assert got[None] == (21.0, 0.0) and got["Delta"] == (0.0, 1.0) and got["Foxtrot"] == (1.0, 0.0)
    named = {r.airport_name for r in q.airport_performance(*star, drop_null_name=True).collect()}
    assert named == {"Alpha", "Delta", "Foxtrot"}


def test_rankings_in_order(star):
    assert [tuple(r) for r in q.departure_delay_ranking(*star).collect()] == [
        (None, 20.0), ("Alpha", 4.0), ("Foxtrot", 1.0), ("Delta", None)]
    assert [tuple(r) for r in q.departure_delay_ranking(*star, drop_null_name=True).collect()] == [
        ("Alpha", 4.0), ("Foxtrot", 1.0), ("Delta", None)]


def test_join_row_counts(star):
    fact, flights, airports = star
    j1 = fact.join(flights, "flight_key")
    j2 = j1.join(airports, j1["departure_airport_key"] == airports["airport_key"])
    assert (j1.count(), j2.count(), q.departure_airport_lookup(fact, flights, airports).count()) == (8, 7, 10)


def test_salted_join_equals_plain_join(spark, star):
    fact, flights, _ = star
    many = fact.unionByName(fact.where(F.col("flight_key") == 15)).unionByName(
        fact.where(F.col("flight_key") == 15))
    small = flights.select(F.col("flight_key").alias("k"), "departure_airport_key")
    assert 15 in hot_keys(many, "flight_key", 0.2)
    spark.conf.set("contrail.broadcast.maxBytes", "0")
    spark.conf.set("contrail.skew.hotKeyShare", "0.2")
    try:
        for how in ("inner", "left"):
            salted = skew_safe_join(many, small, "flight_key", "k", how=how, buckets=4)
            plain = many.join(small, many["flight_key"] == small["k"], how)
            assert _rows(salted) == _rows(plain)
    finally:
        spark.conf.unset("contrail.broadcast.maxBytes")
        spark.conf.unset("contrail.skew.hotKeyShare")


def test_left_join_spreads_rows_without_a_key(spark):
    large = spark.range(4000).select(F.when(F.col("id") % 4 == 0, F.col("id")).alias("flight_key"), "id")
    small = spark.range(0, 4000, 8).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    settings = {"contrail.broadcast.maxBytes": "0", "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = skew_safe_join(large, small, "flight_key", "k", how="left")
        per_task = joined.where("flight_key is null").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in per_task) == 3000 and max(r["count"] for r in per_task) < 1500
        assert joined.count() == 4000 and joined.where("twice = 2 * flight_key").count() == 500
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_skew_limits_follow_the_partitions():
    from contrail.operators.joins import skew_limits

    assert skew_limits(8) == (0.02, 32)
    assert skew_limits(10_000) == (0.0004, 10_000)
