"""Operational reports over operated flights: airports, routes, aircraft, time of day.

All reports share one shape: operated flights are first summed per
``flight_key`` (``contrail.operators.rollups``), then joined to the scheduled
flight and its dimensions, then grouped.  The fact table never crosses a
shuffle row by row, and the busiest flight is one pre-aggregated row per task.
Joins are inner unless stated: unmatched and NULL keys drop and repeated
dimension keys multiply, exactly as joining each fact row would.  Distribution
reports (median, quantiles, histogram) pre-aggregate to (flight, delay value)
counts, so their per-group state is the number of distinct delay values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.flight import flag_count
from contrail.operators.joins import broadcast_if_small, skew_safe_join
from contrail.operators.rollups import measures_by_flight, merge_rollups, standard_measures
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.sources.tables import StarTables


# ---------------------------------------------------------------- shared joins

def rolled_flights(fact_flight: DataFrame, dim_flight: DataFrame, flight_cols: list[str],
                   measures: dict[str, Column] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Pre-aggregated measures per the scheduled flight's ``flight_cols`` (inner join on flight_key)."""
    return measures_by_flight(fact_flight, dim_flight, flight_cols, measures, by)


def attach(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, columns: dict[str, str],
           how: str = "inner") -> DataFrame:
    """Join a small dimension on ``left_key = dim_key``, bringing ``columns`` (source -> output name)."""
    key_alias = f"__k_{dim_key}_{left_key}"
    side = broadcast_if_small(
        dim.select(F.col(dim_key).alias(key_alias), *[F.col(s).alias(o) for s, o in columns.items()])
    )
    return df.join(side, df[left_key] == side[key_alias], how).drop(key_alias)


def _airports(df, dim_airport, key="departure_airport_key", cols=None):
    return attach(df, dim_airport, key, "airport_key", cols or {"airport_name": "airport_name"})


def _with_extra_measures(extra: dict[str, Column]) -> dict[str, Column]:
    m = standard_measures()
    m.update(extra)
    return m


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


# ---------------------------------------------------------------- per-airport and per-route metrics

def arrival_airport_performance(fact_flight, dim_flight, dim_airport) -> DataFrame:
    joined = rolled_flights(fact_flight, dim_flight, ["arrival_airport_key"])
    joined = _airports(joined, dim_airport, "arrival_airport_key")
    return merge_rollups(joined, ["airport_name"]).select(
        "airport_name", "flight_rows", "average_total_delay", "on_time_percentage")


def route_performance(fact_flight, dim_flight) -> DataFrame:
    measures = _with_extra_measures({"cancelled": flag_count(F.col("is_cancelled"))})
    joined = rolled_flights(fact_flight, dim_flight, ["departure_airport_key", "arrival_airport_key"], measures)
    return merge_rollups(
        joined, ["departure_airport_key", "arrival_airport_key"],
        {"cancelled_rows": F.sum("cancelled").cast("bigint")},
    ).select("departure_airport_key", "arrival_airport_key", "flight_rows", "average_total_delay",
             "on_time_percentage", "cancelled_rows")


def aircraft_model_delay(fact_flight, dim_flight, dim_aircraft) -> DataFrame:
    measures = _with_extra_measures({
        "dep_sum": F.sum("departure_delay"), "dep_n": F.count("departure_delay"),
        "arr_sum": F.sum("arrival_delay"), "arr_n": F.count("arrival_delay"),
    })
    joined = rolled_flights(fact_flight, dim_flight, ["aircraft_key"], measures)
    joined = attach(joined, dim_aircraft, "aircraft_key", "aircraft_key",
                    {"manufacturer": "manufacturer", "aircraft_model": "aircraft_model"})
    return joined.groupBy("manufacturer", "aircraft_model").agg(
        F.sum("rows").cast("bigint").alias("flight_rows"),
        _ratio(F.sum("dep_sum"), F.sum("dep_n")).alias("average_departure_delay"),
        _ratio(F.sum("arr_sum"), F.sum("arr_n")).alias("average_arrival_delay"),
        _ratio(F.sum("on_time_rows"), F.sum("rows")).alias("on_time_percentage"),
    )


def delay_by_scheduled_hour(fact_flight, dim_flight, dim_time) -> DataFrame:
    measures = _with_extra_measures({
        "dep_sum": F.sum("departure_delay"), "dep_n": F.count("departure_delay"),
        "cancelled": flag_count(F.col("is_cancelled")),
    })
    joined = rolled_flights(fact_flight, dim_flight, ["scheduled_departure_time_key"], measures)
    joined = attach(joined, dim_time, "scheduled_departure_time_key", "time_key", {"hour": "hour"})
    return joined.groupBy("hour").agg(
        F.sum("rows").cast("bigint").alias("flight_rows"),
        _ratio(F.sum("dep_sum"), F.sum("dep_n")).alias("average_departure_delay"),
        _ratio(F.sum("on_time_rows"), F.sum("rows")).alias("on_time_percentage"),
        _ratio(F.sum("cancelled"), F.sum("rows")).alias("cancelled_percentage"),
    )


def cancellation_diversion_rates(fact_flight, dim_flight, dim_airport) -> DataFrame:
    measures = {
        "rows": F.count(F.lit(1)),
        "cancelled": flag_count(F.col("is_cancelled")),
        "diverted": flag_count(F.col("is_diverted")),
    }
    joined = _airports(rolled_flights(fact_flight, dim_flight, ["departure_airport_key"], measures), dim_airport)
    return joined.groupBy("airport_name").agg(
        F.sum("rows").cast("bigint").alias("flight_rows"),
        F.sum("cancelled").cast("bigint").alias("cancelled_rows"),
        F.sum("diverted").cast("bigint").alias("diverted_rows"),
    ).select(
        "airport_name", "flight_rows", "cancelled_rows", "diverted_rows",
        _ratio(F.col("cancelled_rows"), F.col("flight_rows")).alias("cancelled_percentage"),
        _ratio(F.col("diverted_rows"), F.col("flight_rows")).alias("diverted_percentage"),
    )


def load_factor_by_route(fact_flight, dim_flight, dim_aircraft) -> DataFrame:
    """Mean of passenger_count / capacity over rows with both known and capacity > 0."""
    measures = {"pax_sum": F.sum("passenger_count"), "pax_n": F.count("passenger_count")}
    joined = rolled_flights(fact_flight, dim_flight,
                            ["departure_airport_key", "arrival_airport_key", "aircraft_key"], measures)
    joined = attach(joined, dim_aircraft, "aircraft_key", "aircraft_key", {"capacity": "capacity"})
    joined = joined.where((F.col("capacity") > 0) & (F.col("pax_n") > 0))
    return joined.groupBy("departure_airport_key", "arrival_airport_key").agg(
        F.sum("pax_n").cast("bigint").alias("measured_rows"),
        (F.sum(F.col("pax_sum") / F.col("capacity")) / F.sum("pax_n")).cast("double").alias("average_load_factor"),
    )


def fuel_efficiency_by_manufacturer(fact_flight, dim_flight, dim_aircraft) -> DataFrame:
    """sum(fuel) / sum(passengers * distance) over rows where all three are positive."""
    measured = (F.col("fuel_consumption") > 0) & (F.col("passenger_count") > 0)
    measures = {
        "n": F.count(F.when(measured, F.lit(1))),
        "fuel": F.sum(F.when(measured, F.col("fuel_consumption"))),
        "pax": F.sum(F.when(measured, F.col("passenger_count"))),
    }
    joined = rolled_flights(fact_flight, dim_flight, ["aircraft_key", "distance"], measures)
    joined = joined.where((F.col("n") > 0) & (F.col("distance") > 0))
    joined = attach(joined, dim_aircraft, "aircraft_key", "aircraft_key", {"manufacturer": "manufacturer"})
    return joined.groupBy("manufacturer").agg(
        F.sum("n").cast("bigint").alias("measured_rows"),
        _ratio(F.sum("fuel"), F.sum(F.col("pax").cast("decimal(38,0)") * F.col("distance")))
        .alias("fuel_per_passenger_mile"),
    )


def baggage_per_passenger_by_airport(fact_flight, dim_flight, dim_airport) -> DataFrame:
    measured = F.col("baggage_count").isNotNull() & (F.col("passenger_count") > 0)
    measures = {
        "n": F.count(F.when(measured, F.lit(1))),
        "pax": F.sum(F.when(measured, F.col("passenger_count"))),
        "bags": F.sum(F.when(measured, F.col("baggage_count"))),
    }
    joined = rolled_flights(fact_flight, dim_flight, ["departure_airport_key"], measures).where(F.col("n") > 0)
    joined = _airports(joined, dim_airport)
    return joined.groupBy("airport_name").agg(
        F.sum("n").cast("bigint").alias("measured_rows"),
        F.sum("pax").cast("bigint").alias("passengers"),
        F.sum("bags").cast("bigint").alias("bags"),
    ).withColumn("bags_per_passenger", _ratio(F.col("bags"), F.col("passengers")))


def distance_band_performance(fact_flight, dim_flight) -> DataFrame:
    joined = rolled_flights(fact_flight, dim_flight, ["distance"])
    joined = joined.withColumn("band_start_miles", (F.floor(F.col("distance") / 500) * 500).cast("bigint"))
    return merge_rollups(joined, ["band_start_miles"]).select(
        "band_start_miles", "flight_rows", "average_total_delay", "on_time_percentage")


def on_time_rollup_by_geography(fact_flight, dim_flight, dim_airport) -> DataFrame:
    """On-time fraction per (country, city, airport name), per (country, city), per country and overall."""
    joined = rolled_flights(fact_flight, dim_flight, ["departure_airport_key"])
    joined = _airports(joined, dim_airport, cols={"country": "country", "city": "city", "airport_name": "airport_name"})
    rolled = joined.rollup("country", "city", "airport_name").agg(
        F.grouping_id().alias("gid"),
        F.sum("rows").cast("bigint").alias("flight_rows"),
        _ratio(F.sum("on_time_rows"), F.sum("rows")).alias("on_time_percentage"),
    )
    level = (F.lit(3) - F.expr("bit_count(gid)")).cast("int")
    return rolled.select(level.alias("level"), "country", "city", "airport_name", "flight_rows",
                         "on_time_percentage")


def delay_cube_airport_manufacturer(fact_flight, dim_flight, dim_airport, dim_aircraft) -> DataFrame:
    joined = rolled_flights(fact_flight, dim_flight, ["departure_airport_key", "aircraft_key"])
    joined = _airports(joined, dim_airport)
    joined = attach(joined, dim_aircraft, "aircraft_key", "aircraft_key", {"manufacturer": "manufacturer"})
    cube = joined.cube("airport_name", "manufacturer").agg(
        (F.grouping("airport_name") == 0).alias("by_airport"),
        (F.grouping("manufacturer") == 0).alias("by_manufacturer"),
        F.sum("rows").cast("bigint").alias("flight_rows"),
        _ratio(F.sum("delay_sum"), F.sum("rows")).alias("average_total_delay"),
    )
    return cube.select("airport_name", "manufacturer", "by_airport", "by_manufacturer", "flight_rows",
                       "average_total_delay")


# ---------------------------------------------------------------- distributions

def departure_delay_distribution(fact_flight, dim_flight, dim_airport) -> DataFrame:
    """(airport_name, departure_delay, rows) over joined rows with a known departure delay."""
    measures = {"rows": F.count(F.lit(1))}
    facts = fact_flight.where(F.col("departure_delay").isNotNull())
    joined = rolled_flights(facts, dim_flight, ["departure_airport_key"], measures, by=("departure_delay",))
    joined = _airports(joined, dim_airport)
    return joined.groupBy("airport_name", "departure_delay").agg(F.sum("rows").cast("bigint").alias("rows"))


def _positioned(dist: DataFrame, group: str, value: str) -> DataFrame:
    """Adds each value's first and last position in its group's sorted order, and the group size."""
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        dist.withColumn("last_pos", F.sum("rows").over(w))
        .withColumn("first_pos", F.col("last_pos") - F.col("rows") + 1)
        .withColumn("n", F.sum("rows").over(Window.partitionBy(group)))
    )


def _value_at(position: Column, value: str = "departure_delay") -> Column:
    """Aggregate: the value whose position range holds ``position``."""
    return F.max(F.when((F.col("first_pos") <= position) & (F.col("last_pos") >= position), F.col(value)))


def median_delay_by_airport(fact_flight, dim_flight, dim_airport) -> DataFrame:
    pos = _positioned(departure_delay_distribution(fact_flight, dim_flight, dim_airport),
                      "airport_name", "departure_delay")
    lower = F.floor((F.col("n") + 1) / 2)
    upper = F.floor(F.col("n") / 2) + 1
    return pos.groupBy("airport_name").agg(
        F.first("n").cast("bigint").alias("flight_rows"),
        ((_value_at(lower) + _value_at(upper)) / 2).cast("double").alias("median_departure_delay"),
    )


def approx_delay_quantiles_by_airport(fact_flight, dim_flight, dim_airport) -> DataFrame:
    """p50, p90 and p99 departure delay; the values are exact (rank ceil(q * n))."""
    pos = _positioned(departure_delay_distribution(fact_flight, dim_flight, dim_airport),
                      "airport_name", "departure_delay")

    def rank_of(q: float) -> Column:
        return F.greatest(F.ceil(F.col("n") * F.lit(q)), F.lit(1))

    return pos.groupBy("airport_name").agg(
        F.first("n").cast("bigint").alias("flight_rows"),
        _value_at(rank_of(0.5)).cast("bigint").alias("p50"),
        _value_at(rank_of(0.9)).cast("bigint").alias("p90"),
        _value_at(rank_of(0.99)).cast("bigint").alias("p99"),
    )


def delay_histogram_by_airport(fact_flight, dim_flight, dim_airport) -> DataFrame:
    dist = departure_delay_distribution(fact_flight, dim_flight, dim_airport)
    bucket = (F.floor(F.col("departure_delay") / 15) * 15).cast("bigint")
    return dist.groupBy("airport_name", bucket.alias("bucket_start")).agg(
        F.sum("rows").cast("bigint").alias("flight_rows"))


# ---------------------------------------------------------------- rankings

def busiest_flights_top_k(fact_flight, k: int = 20) -> DataFrame:
    counts = fact_flight.where(F.col("flight_key").isNotNull()).groupBy("flight_key").agg(
        F.count(F.lit(1)).alias("flight_rows"))
    top = counts.orderBy(F.desc("flight_rows"), F.asc("flight_key")).limit(k)
    w = Window.orderBy(F.desc("flight_rows"), F.asc("flight_key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "flight_key", "flight_rows")


def airport_rank_within_country(fact_flight, dim_flight, dim_airport) -> DataFrame:
    joined = rolled_flights(fact_flight, dim_flight, ["departure_airport_key"])
    joined = _airports(joined, dim_airport, cols={"country": "country", "airport_name": "airport_name"})
    groups = joined.groupBy("country", "airport_name").agg(
        F.sum("rows").cast("bigint").alias("flight_rows"),
        _ratio(F.sum("on_time_rows"), F.sum("rows")).alias("on_time_percentage"),
    )
    w = Window.partitionBy("country").orderBy(F.desc("on_time_percentage"))
    return groups.withColumn("rank_in_country", F.rank().over(w).cast("int"))


def worst_routes_per_airport(fact_flight, dim_flight, k: int = 3) -> DataFrame:
    joined = rolled_flights(fact_flight, dim_flight, ["departure_airport_key", "arrival_airport_key"])
    joined = joined.where(F.col("departure_airport_key").isNotNull() & F.col("arrival_airport_key").isNotNull())
    routes = merge_rollups(joined, ["departure_airport_key", "arrival_airport_key"])
    w = Window.partitionBy("departure_airport_key").orderBy(F.desc("average_total_delay"),
                                                            F.asc("arrival_airport_key"))
    ranked = routes.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
    return ranked.select("departure_airport_key", "position", "arrival_airport_key", "flight_rows",
                         "average_total_delay")


def on_time_rate_by_flight_number(fact_flight, dim_flight) -> DataFrame:
    joined = rolled_flights(fact_flight, dim_flight, ["flight_number"])
    joined = joined.withColumn("flight_number", F.upper(F.trim(F.col("flight_number"))))
    return merge_rollups(joined, ["flight_number"]).select(
        "flight_number", "flight_rows", "on_time_percentage", "average_total_delay")


# ---------------------------------------------------------------- row-level outputs

def flight_outcomes_enriched(fact_flight, dim_flight, dim_airport, dim_aircraft, dim_time) -> DataFrame:
    """Each operated flight with its schedule, both airports, aircraft and scheduled departure slot."""
    facts = fact_flight.select("flight_key", "departure_delay", "arrival_delay", "is_cancelled", "passenger_count")
    flights = dim_flight.select(
        F.col("flight_key").alias("f_flight_key"), "flight_number", "distance", "departure_airport_key",
        "arrival_airport_key", "aircraft_key", "scheduled_departure_time_key")
    df = skew_safe_join(facts, flights, "flight_key", "f_flight_key")
    df = attach(df, dim_airport, "departure_airport_key", "airport_key",
                {"airport_name": "departure_airport_name"}, "left")
    df = attach(df, dim_airport, "arrival_airport_key", "airport_key",
                {"airport_name": "arrival_airport_name"}, "left")
    df = attach(df, dim_aircraft, "aircraft_key", "aircraft_key",
                {"aircraft_model": "aircraft_model", "manufacturer": "manufacturer", "capacity": "capacity"}, "left")
    df = attach(df, dim_time, "scheduled_departure_time_key", "time_key",
                {"time_of_day": "scheduled_departure_time"}, "left")
    return df.select("flight_key", "departure_delay", "arrival_delay", "is_cancelled", "passenger_count",
                     "flight_number", "distance", "departure_airport_name", "arrival_airport_name",
                     "aircraft_model", "manufacturer", "capacity", "scheduled_departure_time")


EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dlat = p2 - p1
    dlon = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_MILES) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def route_distance_check(dim_flight, dim_airport) -> DataFrame:
    coords = dim_airport.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    df = dim_flight.select("flight_key", "distance", "departure_airport_key", "arrival_airport_key")
    df = attach(df, coords, "departure_airport_key", "airport_key", {"latitude": "lat1", "longitude": "lon1"})
    df = attach(df, coords, "arrival_airport_key", "airport_key", {"latitude": "lat2", "longitude": "lon2"})
    gc = great_circle_miles(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    df = df.select("flight_key", gc.alias("great_circle_miles"), F.col("distance").cast("double").alias("distance"))
    ratio = F.when(F.col("great_circle_miles") != 0, F.col("distance") / F.col("great_circle_miles"))
    return df.withColumn("ratio", ratio)


# ---------------------------------------------------------------- runners over a table folder

def _t(spark, folder) -> StarTables:
    return StarTables(spark, folder)


def run_arrival_airport_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return arrival_airport_performance(t.fact_flight, t.dim_flight, t.dim_airport)


def run_route_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return route_performance(t.fact_flight, t.dim_flight)


def run_aircraft_model_delay(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return aircraft_model_delay(t.fact_flight, t.dim_flight, t.dim_aircraft)


def run_delay_by_scheduled_hour(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delay_by_scheduled_hour(t.fact_flight, t.dim_flight, t.dim_time)


def run_cancellation_diversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return cancellation_diversion_rates(t.fact_flight, t.dim_flight, t.dim_airport)


def run_load_factor_by_route(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return load_factor_by_route(t.fact_flight, t.dim_flight, t.dim_aircraft)


def run_fuel_efficiency_by_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fuel_efficiency_by_manufacturer(t.fact_flight, t.dim_flight, t.dim_aircraft)


def run_baggage_per_passenger_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return baggage_per_passenger_by_airport(t.fact_flight, t.dim_flight, t.dim_airport)


def run_distance_band_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return distance_band_performance(t.fact_flight, t.dim_flight)


def run_on_time_rollup_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return on_time_rollup_by_geography(t.fact_flight, t.dim_flight, t.dim_airport)


def run_delay_cube_airport_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delay_cube_airport_manufacturer(t.fact_flight, t.dim_flight, t.dim_airport, t.dim_aircraft)


def run_median_delay_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return median_delay_by_airport(t.fact_flight, t.dim_flight, t.dim_airport)


def run_approx_delay_quantiles_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return approx_delay_quantiles_by_airport(t.fact_flight, t.dim_flight, t.dim_airport)


def run_delay_histogram_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return delay_histogram_by_airport(t.fact_flight, t.dim_flight, t.dim_airport)


def run_busiest_flights_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_flights_top_k(_t(spark, folder).fact_flight)


def run_airport_rank_within_country(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return airport_rank_within_country(t.fact_flight, t.dim_flight, t.dim_airport)


def run_worst_routes_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return worst_routes_per_airport(t.fact_flight, t.dim_flight)


def run_on_time_rate_by_flight_number(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return on_time_rate_by_flight_number(t.fact_flight, t.dim_flight)


def run_flight_outcomes_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the wide table, stores it, and returns the stored table."""
    t = _t(spark, folder)
    store = TableStore(spark, fresh_run_root(spark, "flight_outcomes_enriched"))
    return store.replace("flight_outcomes_enriched", flight_outcomes_enriched(
        t.fact_flight, t.dim_flight, t.dim_airport, t.dim_aircraft, t.dim_time))


def run_route_distance_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return route_distance_check(t.dim_flight, t.dim_airport)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_TOTAL = "(COALESCE(f.departure_delay, 0) + COALESCE(f.arrival_delay, 0))"
_ON_TIME = f"CASE WHEN {_TOTAL} <= 0 THEN 1 ELSE 0 END"
_FACT_FLIGHT = "fact_flight f JOIN dim_flight d ON f.flight_key = d.flight_key"

ARRIVAL_AIRPORT_PERFORMANCE_SQL = f"""
SELECT a.airport_name, COUNT(*) AS flight_rows, AVG({_TOTAL}) AS average_total_delay,
       AVG({_ON_TIME}) AS on_time_percentage
FROM {_FACT_FLIGHT} JOIN dim_airport a ON d.arrival_airport_key = a.airport_key
GROUP BY a.airport_name
"""

ROUTE_PERFORMANCE_SQL = f"""
SELECT d.departure_airport_key, d.arrival_airport_key, COUNT(*) AS flight_rows,
       AVG({_TOTAL}) AS average_total_delay, AVG({_ON_TIME}) AS on_time_percentage,
       COUNT(*) FILTER (WHERE f.is_cancelled) AS cancelled_rows
FROM {_FACT_FLIGHT}
GROUP BY d.departure_airport_key, d.arrival_airport_key
"""

AIRCRAFT_MODEL_DELAY_SQL = f"""
SELECT c.manufacturer, c.aircraft_model, COUNT(*) AS flight_rows,
       AVG(f.departure_delay) AS average_departure_delay, AVG(f.arrival_delay) AS average_arrival_delay,
       AVG({_ON_TIME}) AS on_time_percentage
FROM {_FACT_FLIGHT} JOIN dim_aircraft c ON d.aircraft_key = c.aircraft_key
GROUP BY c.manufacturer, c.aircraft_model
"""

DELAY_BY_SCHEDULED_HOUR_SQL = f"""
SELECT t.hour, COUNT(*) AS flight_rows, AVG(f.departure_delay) AS average_departure_delay,
       AVG({_ON_TIME}) AS on_time_percentage,
       AVG(CASE WHEN f.is_cancelled THEN 1 ELSE 0 END) AS cancelled_percentage
FROM {_FACT_FLIGHT} JOIN dim_time t ON d.scheduled_departure_time_key = t.time_key
GROUP BY t.hour
"""

CANCELLATION_DIVERSION_RATES_SQL = f"""
SELECT a.airport_name, COUNT(*) AS flight_rows,
       COUNT(*) FILTER (WHERE f.is_cancelled) AS cancelled_rows,
       COUNT(*) FILTER (WHERE f.is_diverted) AS diverted_rows,
       (COUNT(*) FILTER (WHERE f.is_cancelled)) / COUNT(*) AS cancelled_percentage,
       (COUNT(*) FILTER (WHERE f.is_diverted)) / COUNT(*) AS diverted_percentage
FROM {_FACT_FLIGHT} JOIN dim_airport a ON d.departure_airport_key = a.airport_key
GROUP BY a.airport_name
"""

LOAD_FACTOR_BY_ROUTE_SQL = f"""
SELECT d.departure_airport_key, d.arrival_airport_key, COUNT(*) AS measured_rows,
       AVG(f.passenger_count / c.capacity) AS average_load_factor
FROM {_FACT_FLIGHT} JOIN dim_aircraft c ON d.aircraft_key = c.aircraft_key
WHERE f.passenger_count IS NOT NULL AND c.capacity > 0
GROUP BY d.departure_airport_key, d.arrival_airport_key
"""

FUEL_EFFICIENCY_BY_MANUFACTURER_SQL = f"""
SELECT c.manufacturer, COUNT(*) AS measured_rows,
       CAST(SUM(f.fuel_consumption) AS DOUBLE) / CAST(SUM(f.passenger_count * d.distance) AS DOUBLE)
           AS fuel_per_passenger_mile
FROM {_FACT_FLIGHT} JOIN dim_aircraft c ON d.aircraft_key = c.aircraft_key
WHERE f.fuel_consumption > 0 AND f.passenger_count > 0 AND d.distance > 0
GROUP BY c.manufacturer
"""

BAGGAGE_PER_PASSENGER_BY_AIRPORT_SQL = f"""
SELECT a.airport_name, COUNT(*) AS measured_rows, SUM(f.passenger_count) AS passengers,
       SUM(f.baggage_count) AS bags, SUM(f.baggage_count) / SUM(f.passenger_count) AS bags_per_passenger
FROM {_FACT_FLIGHT} JOIN dim_airport a ON d.departure_airport_key = a.airport_key
WHERE f.baggage_count IS NOT NULL AND f.passenger_count > 0
GROUP BY a.airport_name
"""

DISTANCE_BAND_PERFORMANCE_SQL = f"""
SELECT CAST(floor(d.distance / 500) * 500 AS BIGINT) AS band_start_miles, COUNT(*) AS flight_rows,
       AVG({_TOTAL}) AS average_total_delay, AVG({_ON_TIME}) AS on_time_percentage
FROM {_FACT_FLIGHT}
GROUP BY 1
"""

ON_TIME_ROLLUP_BY_GEOGRAPHY_SQL = f"""
SELECT CAST(3 - bit_count(GROUPING(a.country, a.city, a.airport_name)) AS INTEGER) AS level,
       a.country, a.city, a.airport_name, COUNT(*) AS flight_rows, AVG({_ON_TIME}) AS on_time_percentage
FROM {_FACT_FLIGHT} JOIN dim_airport a ON d.departure_airport_key = a.airport_key
GROUP BY ROLLUP (a.country, a.city, a.airport_name)
"""

DELAY_CUBE_AIRPORT_MANUFACTURER_SQL = f"""
SELECT a.airport_name, c.manufacturer, GROUPING(a.airport_name) = 0 AS by_airport,
       GROUPING(c.manufacturer) = 0 AS by_manufacturer, COUNT(*) AS flight_rows,
       AVG({_TOTAL}) AS average_total_delay
FROM {_FACT_FLIGHT} JOIN dim_airport a ON d.departure_airport_key = a.airport_key
     JOIN dim_aircraft c ON d.aircraft_key = c.aircraft_key
GROUP BY CUBE (a.airport_name, c.manufacturer)
"""

MEDIAN_DELAY_BY_AIRPORT_SQL = f"""
SELECT a.airport_name, COUNT(*) AS flight_rows,
       CAST(quantile_cont(f.departure_delay, 0.5) AS DOUBLE) AS median_departure_delay
FROM {_FACT_FLIGHT} JOIN dim_airport a ON d.departure_airport_key = a.airport_key
WHERE f.departure_delay IS NOT NULL
GROUP BY a.airport_name
"""

DELAY_HISTOGRAM_BY_AIRPORT_SQL = f"""
SELECT a.airport_name, CAST(floor(f.departure_delay / 15) * 15 AS BIGINT) AS bucket_start,
       COUNT(*) AS flight_rows
FROM {_FACT_FLIGHT} JOIN dim_airport a ON d.departure_airport_key = a.airport_key
WHERE f.departure_delay IS NOT NULL
GROUP BY 1, 2
"""

BUSIEST_FLIGHTS_TOP_K_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY flight_rows DESC, flight_key) AS INTEGER) AS rank,
       flight_key, flight_rows
FROM (SELECT flight_key, COUNT(*) AS flight_rows FROM fact_flight
      WHERE flight_key IS NOT NULL GROUP BY flight_key)
ORDER BY rank
LIMIT 20
"""

AIRPORT_RANK_WITHIN_COUNTRY_SQL = f"""
SELECT country, airport_name, flight_rows, on_time_percentage,
       CAST(RANK() OVER (PARTITION BY country ORDER BY on_time_percentage DESC) AS INTEGER) AS rank_in_country
FROM (SELECT a.country, a.airport_name, COUNT(*) AS flight_rows, AVG({_ON_TIME}) AS on_time_percentage
      FROM {_FACT_FLIGHT} JOIN dim_airport a ON d.departure_airport_key = a.airport_key
      GROUP BY a.country, a.airport_name)
"""

WORST_ROUTES_PER_AIRPORT_SQL = f"""
SELECT departure_airport_key, position, arrival_airport_key, flight_rows, average_total_delay
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY departure_airport_key
                                        ORDER BY average_total_delay DESC, arrival_airport_key) AS INTEGER)
                 AS position
      FROM (SELECT d.departure_airport_key, d.arrival_airport_key, COUNT(*) AS flight_rows,
                   AVG({_TOTAL}) AS average_total_delay
            FROM {_FACT_FLIGHT}
            WHERE d.departure_airport_key IS NOT NULL AND d.arrival_airport_key IS NOT NULL
            GROUP BY 1, 2))
WHERE position <= 3
"""

ON_TIME_RATE_BY_FLIGHT_NUMBER_SQL = f"""
SELECT upper(trim(d.flight_number)) AS flight_number, COUNT(*) AS flight_rows,
       AVG({_ON_TIME}) AS on_time_percentage, AVG({_TOTAL}) AS average_total_delay
FROM {_FACT_FLIGHT}
GROUP BY 1
"""

FLIGHT_OUTCOMES_ENRICHED_SQL = f"""
SELECT f.flight_key, f.departure_delay, f.arrival_delay, f.is_cancelled, f.passenger_count,
       d.flight_number, d.distance, da.airport_name AS departure_airport_name,
       aa.airport_name AS arrival_airport_name, c.aircraft_model, c.manufacturer, c.capacity,
       t.time_of_day AS scheduled_departure_time
FROM {_FACT_FLIGHT}
LEFT JOIN dim_airport da ON d.departure_airport_key = da.airport_key
LEFT JOIN dim_airport aa ON d.arrival_airport_key = aa.airport_key
LEFT JOIN dim_aircraft c ON d.aircraft_key = c.aircraft_key
LEFT JOIN dim_time t ON d.scheduled_departure_time_key = t.time_key
"""

ROUTE_DISTANCE_CHECK_SQL = """
SELECT flight_key, gc AS great_circle_miles, distance,
       CASE WHEN gc <> 0 THEN distance / gc END AS ratio
FROM (SELECT d.flight_key, CAST(d.distance AS DOUBLE) AS distance,
             2 * 3958.8 * asin(sqrt(least(1.0,
                 pow(sin((radians(CAST(a2.latitude AS DOUBLE)) - radians(CAST(a1.latitude AS DOUBLE))) / 2), 2)
                 + cos(radians(CAST(a1.latitude AS DOUBLE))) * cos(radians(CAST(a2.latitude AS DOUBLE)))
                 * pow(sin((radians(CAST(a2.longitude AS DOUBLE)) - radians(CAST(a1.longitude AS DOUBLE))) / 2), 2)
             ))) AS gc
      FROM dim_flight d
      JOIN dim_airport a1 ON d.departure_airport_key = a1.airport_key
      JOIN dim_airport a2 ON d.arrival_airport_key = a2.airport_key
      WHERE a1.latitude IS NOT NULL AND a1.longitude IS NOT NULL
        AND a2.latitude IS NOT NULL AND a2.longitude IS NOT NULL)
"""
