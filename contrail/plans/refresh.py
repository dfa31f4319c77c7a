"""The delay refresh: steps 1 to 3 stored as tables, in interchangeable forms.

- ``sql_refresh``: each step is SQL text with table names bound as parameters;
- ``staged_refresh``: DataFrame steps, each stored and read back by the next;
- ``run_step`` / ``main``: one step per invocation, for restarts from any step;
- ``chained_refresh``: one lazy chain of the three steps, optionally stored;
- ``frame_refresh``: the wide step 1 (all fact columns) and the named-only step 3;
- ``named_refresh``: inputs and steps as catalog tables with qualified names.

Step tables are ``etl_step_1_delays<suffix>``,
``etl_step_2_flight_delays_with_airports<suffix>`` and
``etl_step_3_airport_performance<suffix>`` in a ``TableStore``; every replace is
atomic, so a failed step leaves the previous contents readable and a rerun
from that step gives the same tables.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.joins import hot_keys, skew_limits
from contrail.plans.delays import (
    airport_metrics,
    airport_performance,
    delays_with_airports,
    flight_delays,
    flight_delays_wide,
)
from contrail.sources.catalog import register_folder, register_stored
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.session import build_session
from contrail.sources.tables import NamedTables, StarTables


def step_tables(suffix: str) -> tuple[str, str, str]:
    return (
        f"etl_step_1_delays{suffix}",
        f"etl_step_2_flight_delays_with_airports{suffix}",
        f"etl_step_3_airport_performance{suffix}",
    )


# ---------------------------------------------------------------- SQL text

STEP_1_SQL = """
SELECT f.flight_key,
       CAST(COALESCE(f.departure_delay, 0) + COALESCE(f.arrival_delay, 0) AS BIGINT) AS total_delay,
       CAST(CASE WHEN COALESCE(f.departure_delay, 0) + COALESCE(f.arrival_delay, 0) <= 0 THEN 1 ELSE 0 END
            AS BIGINT) AS on_time_performance
FROM IDENTIFIER(:fact_flight) AS f
"""

# Rows of busy flights are spread over several tasks, and only those flights are repeated for each of them.
# Their keys are bound as text: as numbers, small and large ones would differ in type, which an array parameter rejects.
STEP_2_SQL = """
WITH delays AS (
    SELECT flight_key, total_delay, on_time_performance,
           IF(array_contains(CAST(:busy_flights AS ARRAY<BIGINT>), flight_key),
              pmod(xxhash64(total_delay, on_time_performance), :tasks), 0) AS task
    FROM IDENTIFIER(:step_1)
),
flights AS (
    SELECT flight_key, departure_airport_key,
           explode(IF(array_contains(CAST(:busy_flights AS ARRAY<BIGINT>), flight_key),
                      sequence(0, :tasks - 1), array(0))) AS task
    FROM IDENTIFIER(:dim_flight)
)
SELECT d.total_delay, d.on_time_performance, a.airport_name
FROM delays AS d
JOIN flights AS f ON d.flight_key = f.flight_key AND d.task = f.task
JOIN IDENTIFIER(:dim_airport) AS a ON f.departure_airport_key = a.airport_key
"""

STEP_3_SQL = """
SELECT s.airport_name,
       CAST(AVG(s.total_delay) AS DOUBLE) AS average_total_delay,
       CAST(AVG(s.on_time_performance) AS DOUBLE) AS on_time_percentage
FROM IDENTIFIER(:step_2) AS s
GROUP BY s.airport_name
"""

# The whole computation as one statement, for engines or users that want SQL text only.
# Facts are summed per flight before the joins, so a busy flight is one row in them.
AIRPORT_PERFORMANCE_TEXT = """
WITH per_flight AS (
    SELECT flight_key,
           COUNT(*) AS flown,
           SUM(COALESCE(departure_delay, 0) + COALESCE(arrival_delay, 0)) AS delay,
           COUNT_IF(COALESCE(departure_delay, 0) + COALESCE(arrival_delay, 0) <= 0) AS on_time
    FROM IDENTIFIER(:fact_flight)
    WHERE flight_key IS NOT NULL
    GROUP BY flight_key
)
SELECT a.airport_name,
       CAST(SUM(f.delay) / SUM(f.flown) AS DOUBLE) AS average_total_delay,
       CAST(SUM(f.on_time) / SUM(f.flown) AS DOUBLE) AS on_time_percentage
FROM per_flight AS f
JOIN IDENTIFIER(:dim_flight) AS df ON f.flight_key = df.flight_key
JOIN IDENTIFIER(:dim_airport) AS a ON df.departure_airport_key = a.airport_key
GROUP BY a.airport_name
"""


DEPARTURE_DELAY_RANKING_TEXT = """
SELECT a.airport_name, CAST(AVG(f.departure_delay) AS DOUBLE) AS average_departure_delay
FROM IDENTIFIER(:fact_flight) AS f
JOIN IDENTIFIER(:dim_flight) AS df ON f.flight_key = df.flight_key
JOIN IDENTIFIER(:dim_airport) AS a ON df.departure_airport_key = a.airport_key
GROUP BY a.airport_name
ORDER BY average_departure_delay DESC NULLS LAST, a.airport_name ASC NULLS FIRST
"""


def departure_delay_ranking_sql(spark: SparkSession, fact_flight: str, dim_flight: str,
                                dim_airport: str) -> DataFrame:
    """The departure-delay ranking from SQL text over tables or views bound by name."""
    return spark.sql(
        DEPARTURE_DELAY_RANKING_TEXT,
        args={"fact_flight": fact_flight, "dim_flight": dim_flight, "dim_airport": dim_airport},
    )


def airport_performance_sql(spark: SparkSession, fact_flight: str, dim_flight: str, dim_airport: str) -> DataFrame:
    """The flagship from SQL text; the three arguments are (possibly qualified) table names."""
    return spark.sql(
        AIRPORT_PERFORMANCE_TEXT,
        args={"fact_flight": fact_flight, "dim_flight": dim_flight, "dim_airport": dim_airport},
    )


def sql_refresh(spark: SparkSession, store: TableStore, fact_flight: str, dim_flight: str,
                dim_airport: str, suffix: str = "_sql") -> DataFrame:
    """Run the three SQL steps, each replacing its stored table; returns step 3's table.

    Each step reads the table the step before stored, through a view named for this run.
    """
    t1, t2, t3 = step_tables(suffix)
    token = uuid.uuid4().hex[:8]
    delays = store.replace(t1, spark.sql(STEP_1_SQL, args={"fact_flight": fact_flight}))
    v1 = register_stored(spark, store, t1, f"{t1}_{token}")
    busy = hot_keys(delays, "flight_key")
    tasks = skew_limits(int(spark.conf.get("spark.sql.shuffle.partitions")))[1]
    store.replace(t2, spark.sql(STEP_2_SQL, args={
        "step_1": v1, "dim_flight": dim_flight, "dim_airport": dim_airport,
        "busy_flights": F.array(*[F.lit(str(key)) for key in busy]), "tasks": tasks}))
    v2 = register_stored(spark, store, t2, f"{t2}_{token}")
    return store.replace(t3, spark.sql(STEP_3_SQL, args={"step_2": v2}))


# ---------------------------------------------------------------- DataFrame steps

STEPS = (1, 2, 3)


def run_step(step: int, spark: SparkSession, tables: StarTables, store: TableStore,
             suffix: str = "_spark", wide: bool = False, drop_null_name: bool = False) -> DataFrame:
    """Run one step from its stored input and replace its own table; returns it read back."""
    if step not in STEPS:
        raise ValueError("step must be 1, 2 or 3")
    t1, t2, t3 = step_tables(suffix)
    if step == 1:
        fact = tables.fact_flight
        return store.replace(t1, flight_delays_wide(fact) if wide else flight_delays(fact))
    if step == 2:
        return store.replace(t2, delays_with_airports(store.read(t1), tables.dim_flight, tables.dim_airport))
    return store.replace(t3, airport_metrics(store.read(t2), drop_null_name=drop_null_name))


def staged_refresh(spark: SparkSession, tables: StarTables, store: TableStore, suffix: str = "_spark",
                   wide: bool = False, drop_null_name: bool = False) -> DataFrame:
    """Steps 1, 2 and 3 in order, each stored and read back by the next."""
    result = None
    for step in STEPS:
        result = run_step(step, spark, tables, store, suffix, wide, drop_null_name)
    return result


def chained_refresh(tables: StarTables, store: TableStore | None = None, suffix: str = "_spark") -> DataFrame:
    """The three steps as one chain, each taking the previous frame.

    Without a store nobody reads the rows of the first two steps, so the chain is one lazy
    plan that sums the facts before it joins them.  With a store, each step's frame is
    written and its read-back feeds the next step, so no step is computed twice.
    """
    if store is None:
        return airport_performance(tables.fact_flight, tables.dim_flight, tables.dim_airport)
    t1, t2, t3 = step_tables(suffix)
    step1 = store.replace(t1, flight_delays(tables.fact_flight))
    step2 = store.replace(t2, delays_with_airports(step1, tables.dim_flight, tables.dim_airport))
    return store.replace(t3, airport_metrics(step2))


def frame_refresh(spark: SparkSession, tables: StarTables, store: TableStore, suffix: str = "_frames") -> DataFrame:
    """Wide step 1, the airport join, then means per non-NULL airport name; all stored."""
    return staged_refresh(spark, tables, store, suffix, wide=True, drop_null_name=True)


def named_refresh(spark: SparkSession, namespace: str = "airline", suffix: str = "_spark",
                  read_options: dict[str, str] | None = None, write_options: dict[str, str] | None = None,
                  table_format: str | None = None) -> DataFrame:
    """Steps 1 to 3 on tables of a catalog namespace, each step a named table there; returns step 3's.

    Inputs may have any format that the session can read by name.  ``table_format`` is that of the
    step tables, by default the session's.  Spark's own table replacement is used, which is atomic
    where the format's catalog makes it so.
    """
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", args={"name": namespace})
    tables = NamedTables(spark, namespace, read_options)

    def stored(name: str, frame: DataFrame) -> DataFrame:
        writer = frame.write.mode("overwrite").options(**(write_options or {}))
        (writer.format(table_format) if table_format else writer).saveAsTable(f"{namespace}.{name}")
        return tables.table(name)

    t1, t2, t3 = step_tables(suffix)
    step1 = stored(t1, flight_delays(tables.fact_flight))
    step2 = stored(t2, delays_with_airports(step1, tables.dim_flight, tables.dim_airport))
    return stored(t3, airport_metrics(step2))


def store_query_result(store: TableStore, destination: str, result: DataFrame) -> DataFrame:
    """Replace ``destination`` with a query's result and return it read back.

    A failed query leaves the old destination readable (see ``TableStore``).
    """
    return store.replace(destination, result)


# ---------------------------------------------------------------- runners over a table folder

def _register_run_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Bind the run's input tables under qualified names of its own (global temporary views)."""
    database = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return register_folder(spark, folder, ["fact_flight", "dim_flight", "dim_airport"], database=database,
                           suffix=f"_{uuid.uuid4().hex[:8]}")


def run_sql_delay_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "sql_delay_refresh"))
    names = _register_run_tables(spark, folder)
    return sql_refresh(spark, store, names["fact_flight"], names["dim_flight"], names["dim_airport"])


def run_staged_delay_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "staged_delay_refresh"))
    return staged_refresh(spark, StarTables(spark, folder), store)


def run_single_step_delay_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Steps 1, 2 and 3 as separate invocations, each in a fresh session."""
    root = fresh_run_root(spark, "single_step_delay_refresh")
    result = None
    for step in STEPS:
        session = spark.newSession()
        result = run_step(step, session, StarTables(session, folder), TableStore(session, root))
    return result


def run_named_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Make a folder's tables known in a namespace of this run's own, then refresh there."""
    namespace = f"airline_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{fresh_run_root(spark, 'named_table_refresh')}'")
    register_folder(spark, folder, ["fact_flight", "dim_flight", "dim_airport"], database=namespace)
    return named_refresh(spark, namespace)


def run_chained_delay_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return chained_refresh(StarTables(spark, folder))


def run_frame_api_delay_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "frame_api_delay_refresh"))
    return frame_refresh(spark, StarTables(spark, folder), store)


def run_airport_performance_sql_text(spark: SparkSession, folder: str) -> DataFrame:
    names = _register_run_tables(spark, folder)
    return airport_performance_sql(spark, names["fact_flight"], names["dim_flight"], names["dim_airport"])


def run_airport_performance_to_table(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "airport_performance_to_table"))
    t = StarTables(spark, folder)
    return store_query_result(store, "airline.airport_performance",
                              airport_performance(t.fact_flight, t.dim_flight, t.dim_airport))


def run_atomic_table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored step-1 table, then replace it again from a query reading it."""
    store = TableStore(spark, fresh_run_root(spark, "atomic_table_replace"))
    name = step_tables("_spark")[0]
    store.replace(name, flight_delays(StarTables(spark, folder).fact_flight))
    return store.replace(name, store.read(name))


# ---------------------------------------------------------------- command line

def main(argv: list[str] | None = None) -> None:
    """``python -m contrail.plans.refresh --tables DIR --warehouse DIR --step N``."""
    parser = argparse.ArgumentParser(description="Run one step of the delay refresh.")
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--warehouse", required=True, help="root folder of the stored step tables")
    parser.add_argument("--step", type=int, required=True)
    parser.add_argument("--suffix", default="_spark")
    args = parser.parse_args(argv)
    if args.step not in STEPS:
        raise ValueError("step must be 1, 2 or 3")
    spark = build_session(f"delay-refresh-step-{args.step}")
    try:
        run_step(args.step, spark, StarTables(spark, args.tables), TableStore(spark, args.warehouse), args.suffix)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
