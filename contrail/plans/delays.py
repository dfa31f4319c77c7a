"""The delay pipeline: per-flight delays, the airport join and per-airport metrics.

Step 1 derives ``total_delay`` and the on-time flag per operated flight, step 2
attaches the departure airport's name, step 3 averages both per airport name.
The step functions take and return DataFrames so they chain into one plan or run
one at a time from stored tables (``contrail.plans.refresh``).

Joins follow SQL inner-join semantics: unmatched and NULL keys drop, repeated
dimension keys multiply rows, nothing is deduplicated.  Airport names group as
exact strings, NULL being one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.flight import delay_metrics
from contrail.operators.joins import broadcast_if_small, can_broadcast, skew_safe_join
from contrail.operators.rollups import measures_by_flight, merge_rollups, standard_measures
from contrail.schema import FACT_FLIGHT
from contrail.sources.tables import StarTables

STEP1_COLUMNS = ["flight_key", "total_delay", "on_time_performance"]
STEP2_COLUMNS = ["total_delay", "on_time_performance", "airport_name"]
STEP3_COLUMNS = ["airport_name", "average_total_delay", "on_time_percentage"]


# ---------------------------------------------------------------- step 1

def flight_delays(fact_flight: DataFrame) -> DataFrame:
    """Step 1: ``flight_key, total_delay, on_time_performance`` per fact row."""
    m = delay_metrics()
    return fact_flight.select("flight_key", m["total_delay"].alias("total_delay"),
                              m["on_time_performance"].alias("on_time_performance"))


def flight_delays_wide(fact_flight: DataFrame) -> DataFrame:
    """Step 1 keeping all ten fact columns, then the two derived ones."""
    return fact_flight.select(*FACT_FLIGHT.fieldNames()).withColumns(delay_metrics())


# ---------------------------------------------------------------- step 2

def _departures(dim_flight: DataFrame) -> DataFrame:
    return dim_flight.select(F.col("flight_key").alias("f_flight_key"), "departure_airport_key")


def _airport_names_plain(dim_airport: DataFrame, key_alias: str = "a_airport_key") -> DataFrame:
    return dim_airport.select(F.col("airport_key").alias(key_alias), "airport_name")


def _airport_names(dim_airport: DataFrame, key_alias: str = "a_airport_key") -> DataFrame:
    return broadcast_if_small(_airport_names_plain(dim_airport, key_alias))


def delays_with_airports(delays: DataFrame, dim_flight: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Step 2: a step-1 frame joined to its flight's departure airport name.

    ``delays`` needs ``flight_key`` and the two delay columns; any extra columns
    (as in the wide step 1) are dropped.  Hot flight keys are salted when the
    flight dimension is too large to broadcast.
    """
    joined = skew_safe_join(
        delays.select(*STEP1_COLUMNS), _departures(dim_flight), "flight_key", "f_flight_key"
    )
    airports = _airport_names(dim_airport)
    return joined.join(airports, joined["departure_airport_key"] == airports["a_airport_key"]).select(
        *STEP2_COLUMNS
    )


# ---------------------------------------------------------------- step 3

def airport_metrics(delays_with_names: DataFrame, drop_null_name: bool = False) -> DataFrame:
    """Step 3 on a stored step-2 frame: means per airport name."""
    df = delays_with_names
    if drop_null_name:
        df = df.where(F.col("airport_name").isNotNull())
    return df.groupBy("airport_name").agg(
        F.avg("total_delay").cast("double").alias("average_total_delay"),
        F.avg("on_time_performance").cast("double").alias("on_time_percentage"),
    )


def departure_measures(fact_flight: DataFrame, dim_flight: DataFrame, dim_airport: DataFrame,
                       measures=None) -> DataFrame:
    """Additive measures of operated flights with their departure airport's name.

    When both dimensions are provably small, every fact row is joined to them
    map-side and the measures are aggregated once per airport name, so a single
    exchange of partial sums runs.  Otherwise the measures are first summed per
    departure airport key (see ``measures_by_flight``) and then named.
    """
    if measures is None:
        measures = standard_measures()
    flights = _departures(dim_flight)
    names = _airport_names_plain(dim_airport)
    if can_broadcast(flights) and can_broadcast(names):
        facts = fact_flight.where(F.col("flight_key").isNotNull())
        small_flights, small_names = F.broadcast(flights), F.broadcast(names)
        joined = facts.join(small_flights, facts["flight_key"] == small_flights["f_flight_key"])
        joined = joined.join(small_names, joined["departure_airport_key"] == small_names["a_airport_key"])
        return joined.groupBy("airport_name").agg(*[expr.alias(name) for name, expr in measures.items()])
    with_flight = measures_by_flight(fact_flight, dim_flight, ["departure_airport_key"], measures)
    airports = _airport_names(dim_airport)
    return with_flight.join(airports, with_flight["departure_airport_key"] == airports["a_airport_key"])


def airport_performance(fact_flight: DataFrame, dim_flight: DataFrame, dim_airport: DataFrame,
                        drop_null_name: bool = False) -> DataFrame:
    """Steps 1 to 3 fused: mean total delay and on-time fraction per departure airport name.

    Equal to ``airport_metrics(delays_with_airports(flight_delays(...)))`` but
    only partial sums cross a shuffle (see ``measures_by_flight``).
    """
    joined = departure_measures(fact_flight, dim_flight, dim_airport)
    if drop_null_name:
        joined = joined.where(F.col("airport_name").isNotNull())
    return merge_rollups(joined, ["airport_name"]).select(*STEP3_COLUMNS)


# ---------------------------------------------------------------- rankings and lookups

def departure_delay_ranking(fact_flight: DataFrame, dim_flight: DataFrame, dim_airport: DataFrame,
                            drop_null_name: bool = False) -> DataFrame:
    """Mean raw departure delay per departure airport name, worst first.

    NULL delays are skipped, so an all-NULL group gives NULL; ordered by the
    mean descending with NULL last, ties by name with NULL first.
    """
    measures = {
        "dep_sum": F.sum("departure_delay").cast("bigint"),
        "dep_n": F.count("departure_delay"),
    }
    joined = departure_measures(fact_flight, dim_flight, dim_airport, measures)
    if drop_null_name:
        joined = joined.where(F.col("airport_name").isNotNull())
    ranked = joined.groupBy("airport_name").agg(
        F.try_divide(F.sum("dep_sum"), F.sum("dep_n")).cast("double").alias("average_departure_delay")
    )
    return ranked.orderBy(F.desc_nulls_last("average_departure_delay"), F.asc_nulls_first("airport_name"))


def departure_airport_lookup(fact_flight: DataFrame, dim_flight: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Every fact row with its departure airport key and name, looked up with left joins.

    A miss at a hop gives NULL from that hop on; repeated dimension keys multiply rows.
    """
    facts = fact_flight.select("flight_key", "departure_delay", "arrival_delay")
    joined = skew_safe_join(facts, _departures(dim_flight), "flight_key", "f_flight_key", how="left")
    airports = _airport_names(dim_airport)
    joined = joined.join(airports, joined["departure_airport_key"] == airports["a_airport_key"], "left")
    return joined.select("flight_key", "departure_delay", "arrival_delay", "departure_airport_key", "airport_name")


# ---------------------------------------------------------------- runners over a table folder

def run_flight_delays(spark: SparkSession, folder: str) -> DataFrame:
    return flight_delays(StarTables(spark, folder).fact_flight)


def run_flight_delays_wide(spark: SparkSession, folder: str) -> DataFrame:
    return flight_delays_wide(StarTables(spark, folder).fact_flight)


def run_delays_with_airports(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return delays_with_airports(flight_delays(t.fact_flight), t.dim_flight, t.dim_airport)


def run_airport_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return airport_performance(t.fact_flight, t.dim_flight, t.dim_airport)


def run_airport_performance_named(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return airport_performance(t.fact_flight, t.dim_flight, t.dim_airport, drop_null_name=True)


def run_departure_delay_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return departure_delay_ranking(t.fact_flight, t.dim_flight, t.dim_airport)


def run_departure_delay_ranking_named(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return departure_delay_ranking(t.fact_flight, t.dim_flight, t.dim_airport, drop_null_name=True)


def run_departure_airport_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return departure_airport_lookup(t.fact_flight, t.dim_flight, t.dim_airport)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

FLIGHT_DELAYS_SQL = """
SELECT flight_key,
       CAST(COALESCE(departure_delay, 0) + COALESCE(arrival_delay, 0) AS BIGINT) AS total_delay,
       CAST(CASE WHEN COALESCE(departure_delay, 0) + COALESCE(arrival_delay, 0) <= 0 THEN 1 ELSE 0 END AS BIGINT)
           AS on_time_performance
FROM fact_flight
"""

FLIGHT_DELAYS_WIDE_SQL = """
SELECT *,
       CAST(COALESCE(departure_delay, 0) + COALESCE(arrival_delay, 0) AS BIGINT) AS total_delay,
       CAST(CASE WHEN COALESCE(departure_delay, 0) + COALESCE(arrival_delay, 0) <= 0 THEN 1 ELSE 0 END AS BIGINT)
           AS on_time_performance
FROM fact_flight
"""

DELAYS_WITH_AIRPORTS_SQL = """
SELECT CAST(COALESCE(f.departure_delay, 0) + COALESCE(f.arrival_delay, 0) AS BIGINT) AS total_delay,
       CAST(CASE WHEN COALESCE(f.departure_delay, 0) + COALESCE(f.arrival_delay, 0) <= 0 THEN 1 ELSE 0 END AS BIGINT)
           AS on_time_performance,
       a.airport_name
FROM fact_flight f
JOIN dim_flight d ON f.flight_key = d.flight_key
JOIN dim_airport a ON d.departure_airport_key = a.airport_key
"""

AIRPORT_PERFORMANCE_SQL = """
SELECT a.airport_name,
       AVG(COALESCE(f.departure_delay, 0) + COALESCE(f.arrival_delay, 0)) AS average_total_delay,
       AVG(CASE WHEN COALESCE(f.departure_delay, 0) + COALESCE(f.arrival_delay, 0) <= 0 THEN 1 ELSE 0 END)
           AS on_time_percentage
FROM fact_flight f
JOIN dim_flight d ON f.flight_key = d.flight_key
JOIN dim_airport a ON d.departure_airport_key = a.airport_key
GROUP BY a.airport_name
"""

AIRPORT_PERFORMANCE_NAMED_SQL = AIRPORT_PERFORMANCE_SQL.replace(
    "GROUP BY", "WHERE a.airport_name IS NOT NULL\nGROUP BY"
)

DEPARTURE_DELAY_RANKING_SQL = """
SELECT a.airport_name, AVG(f.departure_delay) AS average_departure_delay
FROM fact_flight f
JOIN dim_flight d ON f.flight_key = d.flight_key
JOIN dim_airport a ON d.departure_airport_key = a.airport_key
GROUP BY a.airport_name
ORDER BY average_departure_delay DESC NULLS LAST, a.airport_name ASC NULLS FIRST
"""

DEPARTURE_DELAY_RANKING_NAMED_SQL = DEPARTURE_DELAY_RANKING_SQL.replace(
    "GROUP BY", "WHERE a.airport_name IS NOT NULL\nGROUP BY"
)

DEPARTURE_AIRPORT_LOOKUP_SQL = """
SELECT f.flight_key, f.departure_delay, f.arrival_delay, d.departure_airport_key, a.airport_name
FROM fact_flight f
LEFT JOIN dim_flight d ON f.flight_key = d.flight_key
LEFT JOIN dim_airport a ON d.departure_airport_key = a.airport_key
"""
