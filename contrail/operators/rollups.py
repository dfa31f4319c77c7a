"""Per-flight pre-aggregation of operated flights.

Most reports group operated flights by an attribute of their scheduled flight
(airport, route, aircraft).  Summing per ``flight_key`` first shrinks the fact
table to one row per flight before any join: the busiest flight (a tenth of all
rows) becomes one row per map task instead of one hot join key, and the join
moves flight-count rows instead of fact-count rows.  Sums and counts stay exact,
and a repeated dimension key still multiplies the pre-aggregated row exactly as
it would multiply each fact row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.flight import flag_count, is_on_time, total_delay


def flight_rollup(fact: DataFrame, measures: dict[str, Column] | None = None,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL ``flight_key`` (and ``by`` columns) with additive measures.

    Default measures: ``rows``, ``delay_sum`` (sum of total_delay) and ``on_time_rows``.
    """
    if measures is None:
        measures = standard_measures()
    return (
        fact.where(F.col("flight_key").isNotNull())
        .groupBy("flight_key", *by)
        .agg(*[expr.alias(name) for name, expr in measures.items()])
    )


def measures_by_flight(fact: DataFrame, dim_flight: DataFrame, flight_cols: list[str],
                       measures: dict[str, Column] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Additive measures of operated flights per (``flight_cols`` of their scheduled flight, ``by``).

    Inner join on non-NULL ``flight_key``; a repeated flight key multiplies, as
    it would for each fact row.  Two plans give the same sums:

    - scheduled flights provably small: broadcast them, join every fact row
      map-side and aggregate once (a single exchange of partial sums);
    - otherwise: sum per ``flight_key`` first, then join the much smaller
      result to the flights with a shuffle, so no fact row and no hot key
      crosses the network.
    """
    from contrail.operators.joins import broadcast_if_small

    if measures is None:
        measures = standard_measures()
    flights = dim_flight.select(F.col("flight_key").alias("f_flight_key"), *flight_cols)
    small = broadcast_if_small(flights)
    if small is not flights:
        facts = fact.where(F.col("flight_key").isNotNull())
        joined = facts.join(small, facts["flight_key"] == small["f_flight_key"])
        return joined.groupBy(*flight_cols, *by).agg(*[expr.alias(name) for name, expr in measures.items()])
    rolled = flight_rollup(fact, measures, by)
    return rolled.join(flights, rolled["flight_key"] == flights["f_flight_key"]).drop("f_flight_key", "flight_key")


def standard_measures() -> dict[str, Column]:
    return {
        "rows": F.count(F.lit(1)),
        "delay_sum": F.sum(total_delay()).cast("bigint"),
        "on_time_rows": flag_count(is_on_time()),
    }


def merge_rollups(rolled: DataFrame, by: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """Group pre-aggregated rows by ``by``: mean total delay and on-time fraction."""
    aggs = [
        F.sum("rows").cast("bigint").alias("flight_rows"),
        (F.sum("delay_sum") / F.sum("rows")).cast("double").alias("average_total_delay"),
        (F.sum("on_time_rows") / F.sum("rows")).cast("double").alias("on_time_percentage"),
    ]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return rolled.groupBy(*by).agg(*aggs)


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL ``key``: the greatest row comparing columns in order (NULL lowest).

    Unlike ``dropDuplicates``, the choice does not depend on row order, so a task
    recomputed after a lost executor picks the same row.  Aggregates map-side.
    """
    others = [c for c in df.columns if c != key]
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in others])).alias("__best"))
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in others])
