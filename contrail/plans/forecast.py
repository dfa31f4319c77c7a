"""Next month's confirmed tickets per directed route, from the monthly booking history.

Per route, confirmed tickets are summed per calendar month (the booking date's
month, through ``dim_date`` with one row per date key, so a repeated calendar
row cannot double a day's sales).  Each route's months become one short array
ordered by month, with months without sales filled with 0 from the route's
first month to the last month in the data; simple exponential smoothing over
that array gives the forecast for the following month.  Arrays hold one
entry per month, so they are bounded by the history length, not by bookings.

Besides the forecast, each row carries a one-month backtest: the same method
forecasting the last observed month from the months before it, to be read
next to ``last_month_tickets``, what was actually sold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import is_confirmed
from contrail.operators.rollups import one_row_per_key
from contrail.plans.flight_reports import attach
from contrail.sources.tables import StarTables

ALPHA = 0.5
ROUTE = ["departure_airport_key", "arrival_airport_key"]


def monthly_route_tickets(fact_booking: DataFrame, dim_date: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """(route, month_index, tickets) with month_index = year * 12 + month - 1."""
    per_day = fact_booking.where(is_confirmed() & F.col("flight_key").isNotNull()).groupBy(
        "flight_key", "booking_date_key").agg(F.coalesce(F.sum("number_of_tickets"), F.lit(0)).alias("tickets"))
    dates = one_row_per_key(dim_date.where(F.col("date").isNotNull()).select("date_key", "date"), "date_key")
    per_day = attach(per_day, dates, "booking_date_key", "date_key", {"date": "date"})
    per_month = per_day.groupBy("flight_key", (F.year("date") * 12 + F.month("date") - 1).alias("month_index")).agg(
        F.sum("tickets").alias("tickets"))
    routed = attach(per_month, dim_flight, "flight_key", "flight_key",
                    {"departure_airport_key": "departure_airport_key", "arrival_airport_key": "arrival_airport_key"})
    return routed.groupBy(*ROUTE, "month_index").agg(F.sum("tickets").cast("bigint").alias("tickets"))


def _smoothed(values: Column, alpha: float) -> Column:
    """Exponential smoothing of an array, seeded with its first value; NULL for an empty array."""
    return F.when(F.size(values) > 0, F.aggregate(
        F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))),
        values[0].cast("double"),
        lambda acc, x: F.lit(alpha) * x + F.lit(1 - alpha) * acc,
    ))


def _month_text(index: Column) -> Column:
    year = F.floor(index / 12)
    month = index - year * 12 + 1
    return F.format_string("%04d%02d", year.cast("int"), month.cast("int"))


def route_demand_forecast(fact_booking: DataFrame, dim_date: DataFrame, dim_flight: DataFrame,
                          alpha: float = ALPHA) -> DataFrame:
    monthly = monthly_route_tickets(fact_booking, dim_date, dim_flight)
    last_month = monthly.agg(F.max("month_index")).first()[0]
    per_route = monthly.groupBy(*ROUTE).agg(
        F.min("month_index").alias("first_month"),
        F.map_from_entries(F.collect_list(F.struct("month_index", "tickets"))).alias("by_month"),
    ).withColumn("last_month", F.lit(last_month).cast("int"))
    series = F.transform(F.sequence(F.col("first_month"), F.col("last_month")),
                         lambda m: F.coalesce(F.col("by_month")[m], F.lit(0)))
    with_series = per_route.select(*ROUTE, "last_month", series.alias("series"))
    history = F.slice(F.col("series"), 1, F.greatest(F.size("series") - 1, F.lit(0)))
    return with_series.select(
        *ROUTE,
        _month_text(F.col("last_month") + 1).alias("forecast_month"),
        _smoothed(F.col("series"), alpha).alias("forecast_tickets"),
        F.element_at("series", -1).cast("bigint").alias("last_month_tickets"),
        _smoothed(history, alpha).alias("backtest_forecast"),
    )


def run_route_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return route_demand_forecast(t.fact_booking, t.dim_date, t.dim_flight)
