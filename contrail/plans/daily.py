"""Reports by flight day: the stored daily performance, disrupted days, and days against weekdays.

``refresh_days`` keeps airport performance per flight day current from nightly loads.  Flights and results are
stored in folders by flight day, so one day is read alone and a load writes only the days that it
brings rows for.  Each run writes files under its own name and is then entered in a log, in one atomic step
that also lists its loads and days.  What the log doesn't name isn't read, so a stopped run changes
nothing and its loads are applied again.  No file is rewritten: a day's newest results count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small
from contrail.operators.rollups import measures_by_flight, merge_rollups, standard_measures
from contrail.plans.flight_reports import attach
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.sources.tables import StarTables

DAY = "flight_date_key"
LOG = "applied_loads"
PERFORMANCE = "airport_name string, flights long, average_total_delay double, on_time_percentage double"
USUAL_DAYS = 28
DISRUPTED_MINUTES = 30


def real_date(key: str | Column) -> Column:
    """The date that a yyyyMMdd number stands for, or NULL where there is no such day."""
    text = (F.col(key) if isinstance(key, str) else key).cast("string")
    dashed = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike("^[0-9]{8}$"), dashed).try_cast("date")


def measures_by_day(flights: DataFrame, dim_flight: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Additive delay measures by flight day and departure airport name."""
    joined = measures_by_flight(flights, dim_flight, ["departure_airport_key"], by=(DAY,))
    return attach(joined, dim_airport, "departure_airport_key", "airport_key", {"airport_name": "airport_name"})


# ---------------------------------------------------------------- stored by day

def _write_by_day(frame: DataFrame, path: str) -> None:
    """A day's rows lie together; Spark splits days that are too large for one task."""
    frame.hint("rebalance", DAY).write.partitionBy(DAY).parquet(path)


def _runs(log: DataFrame) -> list[str]:
    return [r["run"] for r in log.select("run").distinct().orderBy("run").collect()]


def _read_runs(spark: SparkSession, path: str, columns: str, runs: list[str]) -> DataFrame:
    """Rows that the named runs wrote, with the run and the day taken from the folders."""
    rows = spark.read.schema(f"{columns}, {DAY} long, run string").parquet(path)
    return rows.where(F.col("run").isin(runs))


def _flights_of(spark: SparkSession, root: str, runs: list[str]) -> DataFrame:
    columns = spark.read.parquet(f"{root}/flights/run={runs[0]}").drop(DAY).schema
    return _read_runs(spark, f"{root}/flights", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns), runs)


def stored_flights(spark: SparkSession, root: str) -> DataFrame:
    """All applied flights; a filter on the flight day reads only that day's files."""
    return _flights_of(spark, root, _runs(TableStore(spark, root).read(LOG)))


def stored_performance(spark: SparkSession, root: str) -> DataFrame:
    """The newest results of each flight day."""
    log = TableStore(spark, root).read(LOG)
    newest = broadcast_if_small(log.groupBy(F.col(DAY).alias("day")).agg(F.max("run").alias("newest")))
    rows = _read_runs(spark, f"{root}/performance", PERFORMANCE, _runs(log))
    current = rows.join(newest, rows[DAY].eqNullSafe(newest["day"]) & (rows["run"] == newest["newest"]), "left_semi")
    return current.select(DAY, "airport_name", "flights", "average_total_delay", "on_time_percentage")


def refresh_days(spark: SparkSession, root: str, flights: DataFrame, dim_flight: DataFrame, dim_airport: DataFrame,
                 loads_at_once: int | None = None) -> None:
    """Apply every load (``loaded_at``) of ``flights`` that is not yet in the log, in order.

    ``loads_at_once`` loads share one run, all by default; the results are the same.  A late
    row belongs to its own flight day, whose results are then computed from all its stored flights.
    """
    store = TableStore(spark, root)
    while True:
        new = flights
        if store.exists(LOG):
            done = broadcast_if_small(store.read(LOG).select("loaded_at").distinct())
            new = flights.join(done, "loaded_at", "left_anti")
        if new.isEmpty():
            return
        waiting = new.select("loaded_at").distinct().orderBy("loaded_at")
        last = (waiting.limit(loads_at_once) if loads_at_once else waiting).agg(F.max("loaded_at").alias("at"))
        new = new.join(F.broadcast(last), F.col("loaded_at") <= F.col("at")).select(flights.columns)
        earlier = _runs(store.read(LOG)) if store.exists(LOG) else []
        run = f"{len(earlier):06d}-{uuid.uuid4().hex[:8]}"
        _write_by_day(new, f"{root}/flights/run={run}")
        brought = _flights_of(spark, root, [run])
        applied = store.replace("brought", brought.groupBy("loaded_at", DAY, "run").agg(F.count(F.lit(1)).alias("rows")))
        days = [r[DAY] for r in applied.select(DAY).distinct().collect()]  # a load brings few days
        in_them = F.col(DAY).isin([d for d in days if d is not None])
        touched = _flights_of(spark, root, [*earlier, run]).where(in_them | F.col(DAY).isNull() if None in days else in_them)
        results = merge_rollups(measures_by_day(touched, dim_flight, dim_airport), [DAY, "airport_name"])
        _write_by_day(results.withColumnRenamed("flight_rows", "flights"), f"{root}/performance/run={run}")
        if earlier:
            store.append(LOG, applied, tag=run)
        else:
            store.replace(LOG, applied, tag=run)


# ---------------------------------------------------------------- reports

def airport_disruption_days(flights: DataFrame, dim_flight: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Days on which a departure airport ran far later than in the 28 calendar days before.

    The usual delay weighs every flight the same and leaves the day itself out; days without
    flights have no row but still pass.  Sums are compared, so the limit of 30 minutes is exact.
    """
    dated = flights.where(real_date(DAY).isNotNull())
    daily = measures_by_day(dated, dim_flight, dim_airport).groupBy("airport_name", real_date(DAY).alias("flight_date")).agg(
        F.sum("rows").alias("flights"), F.sum("delay_sum").alias("delay"))
    before = Window.partitionBy("airport_name").orderBy(F.unix_date("flight_date")).rangeBetween(-USUAL_DAYS, -1)
    usual = daily.withColumn("usual_flights", F.sum("flights").over(before)).withColumn("usual_delay", F.sum("delay").over(before))
    whole = "decimal(38,0)"
    own, other = F.col("flights").cast("decimal(18,0)"), F.col("usual_flights").cast("decimal(18,0)")
    excess = (F.col("delay").cast("decimal(18,0)") * other - F.col("usual_delay").cast("decimal(18,0)") * own).cast(whole)
    return usual.select(
        "airport_name", "flight_date", F.col("flights").cast("long").alias("flights"),
        (F.col("delay") / F.col("flights")).cast("double").alias("average_total_delay"),
        (F.col("usual_delay") / F.col("usual_flights")).cast("double").alias("usual_total_delay"),
        F.coalesce(excess > (own * other * DISRUPTED_MINUTES).cast(whole), F.lit(False)).alias("is_disrupted"),
    )


def delay_by_flight_date(flights: DataFrame, dim_date: DataFrame) -> DataFrame:
    """On-time rate and mean total delay of each operated day and of each weekday over all days."""
    measures = standard_measures()
    daily = flights.groupBy(DAY).agg(*[measure.alias(name) for name, measure in measures.items()])
    named = attach(daily, dim_date, DAY, "date_key", {"date": "flight_date", "day_name": "day_name"})
    days = merge_rollups(named, ["flight_date", "day_name"]).withColumn("level", F.lit("day"))
    weekdays = merge_rollups(named, ["day_name"]).withColumn("level", F.lit("weekday"))
    weekdays = weekdays.withColumn("flight_date", F.lit(None).cast("date"))
    return days.unionByName(weekdays).select(
        "level", "flight_date", "day_name", F.col("flight_rows").alias("flights"), "average_total_delay", "on_time_percentage")


# ---------------------------------------------------------------- runners over a table folder

def run_daily_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly loads of a folder, half a year of them at a time."""
    root, t = fresh_run_root(spark, "daily_partition_refresh"), StarTables(spark, folder)
    refresh_days(spark, root, t.table("fact_flight_dated"), t.dim_flight, t.dim_airport, loads_at_once=183)
    return stored_performance(spark, root)


def run_airport_disruption_days(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return airport_disruption_days(t.table("fact_flight_dated"), t.dim_flight, t.dim_airport)


def run_delay_by_flight_date(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return delay_by_flight_date(t.table("fact_flight_dated"), t.dim_date)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_JOINED_SQL = """
WITH joined AS (
    SELECT f.flight_date_key, a.airport_name,
           COALESCE(f.departure_delay, 0) + COALESCE(f.arrival_delay, 0) AS total_delay
    FROM fact_flight_dated AS f JOIN dim_flight AS s ON f.flight_key = s.flight_key
    JOIN dim_airport AS a ON s.departure_airport_key = a.airport_key)
"""

DAILY_PARTITION_REFRESH_SQL = _JOINED_SQL + """
SELECT flight_date_key, airport_name, COUNT(*) AS flights, AVG(total_delay) AS average_total_delay,
       AVG(CASE WHEN total_delay <= 0 THEN 1 ELSE 0 END) AS on_time_percentage
FROM joined GROUP BY flight_date_key, airport_name
"""

AIRPORT_DISRUPTION_DAYS_SQL = _JOINED_SQL + """
, dated AS (
    SELECT airport_name, CAST(try_strptime(CAST(flight_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS flight_date, total_delay
    FROM joined WHERE length(CAST(flight_date_key AS VARCHAR)) = 8),
daily AS (
    SELECT airport_name, flight_date, COUNT(*) AS n, SUM(total_delay) AS s FROM dated
    WHERE flight_date IS NOT NULL GROUP BY airport_name, flight_date)
SELECT d.airport_name, d.flight_date, d.n AS flights, d.s / d.n AS average_total_delay,
       SUM(p.s) / SUM(p.n) AS usual_total_delay,
       COALESCE(d.s * SUM(p.n) - SUM(p.s) * d.n > 30 * d.n * SUM(p.n), false) AS is_disrupted
FROM daily AS d LEFT JOIN daily AS p ON d.airport_name IS NOT DISTINCT FROM p.airport_name
    AND date_diff('day', p.flight_date, d.flight_date) BETWEEN 1 AND 28
GROUP BY d.airport_name, d.flight_date, d.n, d.s
"""

DELAY_BY_FLIGHT_DATE_SQL = """
WITH joined AS (
    SELECT d.date AS flight_date, d.day_name, COALESCE(f.departure_delay, 0) + COALESCE(f.arrival_delay, 0) AS total_delay
    FROM fact_flight_dated AS f JOIN dim_date AS d ON f.flight_date_key = d.date_key)
SELECT CASE WHEN GROUPING(flight_date) = 0 THEN 'day' ELSE 'weekday' END AS level, flight_date, day_name,
       COUNT(*) AS flights, AVG(total_delay) AS average_total_delay,
       AVG(CASE WHEN total_delay <= 0 THEN 1 ELSE 0 END) AS on_time_percentage
FROM joined GROUP BY GROUPING SETS ((flight_date, day_name), (day_name))
"""
