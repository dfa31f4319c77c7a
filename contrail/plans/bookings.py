"""Booking reports: revenue, channels, customers, routes and fare outliers.

A booking is *confirmed* when its status, trimmed and case-folded, reads
'confirmed'.  Repeated rows count each time.  Bookings are summed per join key
(date, customer, flight) before any dimension join, so a busy flight or a
frequent customer is one pre-aggregated row per task rather than a hot key.
Money is summed as ``DECIMAL(38,9)``: exact, NULL fares skipped, NULL when all
are NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.text import canonical_text, is_confirmed
from contrail.operators.joins import broadcast_if_small, skew_safe_join
from contrail.operators.ranks import group_medians
from contrail.plans.flight_reports import attach
from contrail.schema import FACT_BOOKING
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.sources.tables import StarTables

ROUTE = ["departure_airport_key", "arrival_airport_key"]


def confirmed(fact_booking: DataFrame) -> DataFrame:
    return fact_booking.where(is_confirmed())


def _booking_sums(df: DataFrame, by: list[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("b_rows"),
        F.sum("number_of_tickets").alias("b_tickets"),
        F.sum("total_fare").alias("b_fare"),
    )


def _totals(by: list[str]) -> list[Column]:
    return [
        F.sum("b_rows").cast("bigint").alias("bookings"),
        F.coalesce(F.sum("b_tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.sum("b_fare").cast("decimal(38,9)").alias("revenue"),
    ]


# ---------------------------------------------------------------- revenue and mix

def booking_revenue_by_month(fact_booking, dim_date) -> DataFrame:
    sums = _booking_sums(confirmed(fact_booking).withColumn("channel", canonical_text("booking_channel")),
                         ["booking_date_key", "channel"])
    joined = attach(sums, dim_date, "booking_date_key", "date_key", {"year_month": "year_month"})
    return joined.groupBy("year_month", "channel").agg(*_totals([]))


def booking_status_by_channel(fact_booking) -> DataFrame:
    counts = fact_booking.groupBy(
        canonical_text("booking_channel").alias("channel"), canonical_text("booking_status").alias("status")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("bookings"))
    share = F.col("bookings") / F.sum("bookings").over(Window.partitionBy("channel"))
    return counts.withColumn("share", share.cast("double"))


def revenue_by_route(fact_booking, dim_flight) -> DataFrame:
    sums = _booking_sums(confirmed(fact_booking).where(F.col("flight_key").isNotNull()), ["flight_key"])
    joined = attach(sums, dim_flight, "flight_key", "flight_key",
                    {"departure_airport_key": "departure_airport_key", "arrival_airport_key": "arrival_airport_key"})
    return joined.groupBy(*ROUTE).agg(*_totals([]))


def daily_booking_running_total(fact_booking, dim_date) -> DataFrame:
    sums = _booking_sums(confirmed(fact_booking), ["booking_date_key"])
    joined = attach(sums, dim_date, "booking_date_key", "date_key", {"date": "date"})
    daily = joined.groupBy("date").agg(
        F.coalesce(F.sum("b_fare"), F.lit(0)).cast("decimal(38,9)").alias("revenue"))
    year = Window.partitionBy(F.year("date")).orderBy("date").rangeBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    return daily.withColumn("revenue_to_date", F.sum("revenue").over(year).cast("decimal(38,9)"))


# ---------------------------------------------------------------- customers

def _customer_sums(fact_booking) -> DataFrame:
    return confirmed(fact_booking).where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("b_rows"),
        F.sum("number_of_tickets").alias("b_tickets"),
        F.sum("total_fare").alias("b_fare"),
        F.min("booking_date_key").alias("b_first"),
        F.max("booking_date_key").alias("b_last"),
    )


def _with_customer_id(sums: DataFrame, dim_customer: DataFrame) -> DataFrame:
    ids = broadcast_if_small(dim_customer.select(F.col("customer_key").alias("c_key"), "customer_id"))
    return sums.join(ids, sums["customer_key"] == ids["c_key"])


def customer_lifetime_value(fact_booking, dim_customer) -> DataFrame:
    joined = _with_customer_id(_customer_sums(fact_booking), dim_customer)
    return joined.groupBy("customer_id").agg(
        F.sum("b_rows").cast("bigint").alias("bookings"),
        F.coalesce(F.sum("b_tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.sum("b_fare").cast("decimal(38,9)").alias("total_spent"),
        F.min("b_first").alias("first_booking_date_key"),
        F.max("b_last").alias("last_booking_date_key"),
    )


def top_customers_by_fare(fact_booking, dim_customer, k: int = 100) -> DataFrame:
    joined = _with_customer_id(_customer_sums(fact_booking), dim_customer)
    totals = joined.groupBy("customer_id").agg(F.sum("b_fare").cast("decimal(38,9)").alias("total_spent"))
    order = [F.desc("total_spent"), F.asc("customer_id")]
    top = totals.where(F.col("total_spent").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "total_spent")


def _age_years(birth: Column, on: Column) -> Column:
    """Whole years from ``birth`` to ``on``; a birthday on the date counts."""
    not_yet = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return F.year(on) - F.year(birth) - F.when(not_yet, F.lit(1)).otherwise(F.lit(0))


def customer_age_band_revenue(fact_booking, dim_customer, dim_date) -> DataFrame:
    sums = _booking_sums(confirmed(fact_booking).where(F.col("customer_key").isNotNull()),
                         ["customer_key", "booking_date_key"])
    joined = attach(sums, dim_date, "booking_date_key", "date_key", {"date": "booked_on"})
    births = dim_customer.select(F.col("customer_key").alias("c_key"), "date_of_birth")
    joined = joined.join(broadcast_if_small(births), joined["customer_key"] == F.col("c_key"))
    band = (F.floor(_age_years(F.col("date_of_birth"), F.col("booked_on")) / 10) * 10).cast("int")
    return joined.groupBy(band.alias("age_band_start")).agg(
        F.sum("b_rows").cast("bigint").alias("bookings"),
        F.sum("b_fare").cast("decimal(38,9)").alias("revenue"),
    )


def repeat_customer_rate_by_month(fact_booking, dim_date) -> DataFrame:
    per_day = confirmed(fact_booking).where(F.col("customer_key").isNotNull()).groupBy(
        "customer_key", "booking_date_key").agg(F.count(F.lit(1)).alias("b_rows"))
    joined = attach(per_day, dim_date, "booking_date_key", "date_key", {"year_month": "year_month"})
    per_month = joined.groupBy("year_month", "customer_key").agg(F.sum("b_rows").alias("rows"))
    out = per_month.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count(F.when(F.col("rows") >= 2, F.lit(1))).cast("bigint").alias("repeat_customers"),
    )
    return out.withColumn("repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))


def approx_distinct_customers_by_route(fact_booking, dim_flight, sketch_bits: int = 14) -> DataFrame:
    """Exact booking rows and a HyperLogLog estimate of distinct customers per route.

    Each flight's bookings become one sketch before anything is shuffled; a route's sketch is the union of its flights'.
    """
    per_flight = fact_booking.where(F.col("customer_key").isNotNull() & F.col("flight_key").isNotNull()).groupBy(
        "flight_key").agg(F.count(F.lit(1)).alias("b_rows"),
                          F.hll_sketch_agg("customer_key", F.lit(sketch_bits)).alias("b_customers"))
    joined = attach(per_flight, dim_flight, "flight_key", "flight_key",
                    {"departure_airport_key": "departure_airport_key", "arrival_airport_key": "arrival_airport_key"})
    return joined.groupBy(*ROUTE).agg(
        F.sum("b_rows").cast("bigint").alias("booking_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("b_customers")).cast("bigint").alias("customers"),
    )


def passenger_reconciliation(fact_booking, fact_flight) -> DataFrame:
    sold = fact_booking.where(F.col("flight_key").isNotNull()).groupBy("flight_key").agg(
        F.coalesce(F.sum(F.when(is_confirmed(), F.col("number_of_tickets"))), F.lit(0)).alias("tickets_sold"))
    flown = fact_flight.where(F.col("flight_key").isNotNull()).groupBy("flight_key").agg(
        F.coalesce(F.sum("passenger_count"), F.lit(0)).alias("passengers_flown"))
    both = sold.join(flown, "flight_key", "full_outer")
    return both.select(
        "flight_key",
        F.coalesce("tickets_sold", F.lit(0)).cast("bigint").alias("tickets_sold"),
        F.coalesce("passengers_flown", F.lit(0)).cast("bigint").alias("passengers_flown"),
    ).withColumn("difference", (F.col("passengers_flown") - F.col("tickets_sold")).cast("bigint"))


# ---------------------------------------------------------------- outliers and deduplication

def _join_route(df: DataFrame, per_route: DataFrame) -> DataFrame:
    """Attach per-route columns (one row per route, NULL keys included) to ``df``; busy routes are spread over tasks."""
    renamed = per_route.withColumnsRenamed({c: f"__r_{c}" for c in ROUTE})
    joined = skew_safe_join(
        df.withColumn("__route", F.xxhash64(*ROUTE)),
        renamed.withColumn("__r_route", F.xxhash64(*[f"__r_{c}" for c in ROUTE])),
        "__route", "__r_route")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in ROUTE])
    return joined.where(same).drop("__route", "__r_route", *[f"__r_{c}" for c in ROUTE])


def fare_outliers_by_route(fact_booking, dim_flight, threshold: float = 5.0) -> DataFrame:
    """Priced bookings whose fare per ticket is more than ``threshold`` MADs from the route median."""
    priced = fact_booking.where(F.col("total_fare").isNotNull() & (F.col("number_of_tickets") > 0)).select(
        "booking_key", "flight_key",
        (F.col("total_fare").cast("double") / F.col("number_of_tickets")).alias("unit_fare"))
    flights = dim_flight.select(F.col("flight_key").alias("f_flight_key"), *ROUTE)
    rows = skew_safe_join(priced, flights, "flight_key", "f_flight_key").select("booking_key", *ROUTE, "unit_fare")
    # Read for the medians and again for the result, so the bookings are joined once and stored.
    path = fresh_run_root(rows.sparkSession, "route-fares")
    rows.write.parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)

    dist = rows.groupBy(*ROUTE, "unit_fare").agg(F.count(F.lit(1)).alias("w"))
    medians = group_medians(dist, ROUTE, "unit_fare", "w", "route_median")
    with_med = _join_route(dist, medians)
    dev = with_med.groupBy(*ROUTE, F.abs(F.col("unit_fare") - F.col("route_median")).alias("dev")).agg(
        F.sum("w").alias("w"))
    mads = group_medians(dev, ROUTE, "dev", "w", "mad")
    stats = _join_route(medians, mads).where(F.col("mad") > 0)
    flagged = _join_route(rows, stats)
    flagged = flagged.where(F.abs(F.col("unit_fare") - F.col("route_median")) > F.lit(threshold) * F.col("mad"))
    return flagged.select("booking_key", *ROUTE, "unit_fare", "route_median")


def booking_dedup(fact_booking) -> DataFrame:
    """One row per non-NULL booking_key: a cancellation wins, then the greatest row (NULL lowest)."""
    cols = FACT_BOOKING.fieldNames()
    cancelled = F.coalesce(canonical_text("booking_status") == F.lit("cancelled"), F.lit(False))
    best = fact_booking.where(F.col("booking_key").isNotNull()).groupBy("booking_key").agg(
        F.max(F.struct(cancelled.alias("__cancelled"), *[F.col(c) for c in cols])).alias("best"))
    return best.select(*[F.col(f"best.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- runners over a table folder

def run_booking_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return booking_revenue_by_month(t.fact_booking, t.dim_date)


def run_booking_status_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return booking_status_by_channel(StarTables(spark, folder).fact_booking)


def run_revenue_by_route(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return revenue_by_route(t.fact_booking, t.dim_flight)


def run_daily_booking_running_total(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return daily_booking_running_total(t.fact_booking, t.dim_date)


def run_customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return customer_lifetime_value(t.fact_booking, t.dim_customer)


def run_top_customers_by_fare(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return top_customers_by_fare(t.fact_booking, t.dim_customer)


def run_customer_age_band_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return customer_age_band_revenue(t.fact_booking, t.dim_customer, t.dim_date)


def run_repeat_customer_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return repeat_customer_rate_by_month(t.fact_booking, t.dim_date)


def run_approx_distinct_customers_by_route(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return approx_distinct_customers_by_route(t.fact_booking, t.dim_flight)


def run_passenger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return passenger_reconciliation(t.fact_booking, t.fact_flight)


def run_fare_outliers_by_route(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return fare_outliers_by_route(t.fact_booking, t.dim_flight)


def run_booking_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicates, stores the table and returns it read back."""
    store = TableStore(spark, fresh_run_root(spark, "booking_dedup"))
    return store.replace("fact_booking_current", booking_dedup(StarTables(spark, folder).fact_booking))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_CONFIRMED = "lower(trim(b.booking_status)) = 'confirmed'"

BOOKING_REVENUE_BY_MONTH_SQL = f"""
SELECT d.year_month, lower(trim(b.booking_channel)) AS channel, COUNT(*) AS bookings,
       COALESCE(SUM(b.number_of_tickets), 0) AS tickets, SUM(b.total_fare) AS revenue
FROM fact_booking b JOIN dim_date d ON b.booking_date_key = d.date_key
WHERE {_CONFIRMED}
GROUP BY 1, 2
"""

BOOKING_STATUS_BY_CHANNEL_SQL = """
SELECT channel, status, bookings, bookings / SUM(bookings) OVER (PARTITION BY channel) AS share
FROM (SELECT lower(trim(booking_channel)) AS channel, lower(trim(booking_status)) AS status,
             COUNT(*) AS bookings
      FROM fact_booking GROUP BY 1, 2)
"""

REVENUE_BY_ROUTE_SQL = f"""
SELECT d.departure_airport_key, d.arrival_airport_key, COUNT(*) AS bookings,
       COALESCE(SUM(b.number_of_tickets), 0) AS tickets, SUM(b.total_fare) AS revenue
FROM fact_booking b JOIN dim_flight d ON b.flight_key = d.flight_key
WHERE {_CONFIRMED}
GROUP BY 1, 2
"""

DAILY_BOOKING_RUNNING_TOTAL_SQL = f"""
SELECT date, revenue, SUM(revenue) OVER (PARTITION BY year(date) ORDER BY date) AS revenue_to_date
FROM (SELECT d.date, COALESCE(SUM(b.total_fare), 0) AS revenue
      FROM fact_booking b JOIN dim_date d ON b.booking_date_key = d.date_key
      WHERE {_CONFIRMED}
      GROUP BY d.date)
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT c.customer_id, COUNT(*) AS bookings, COALESCE(SUM(b.number_of_tickets), 0) AS tickets,
       SUM(b.total_fare) AS total_spent, MIN(b.booking_date_key) AS first_booking_date_key,
       MAX(b.booking_date_key) AS last_booking_date_key
FROM fact_booking b JOIN dim_customer c ON b.customer_key = c.customer_key
WHERE {_CONFIRMED}
GROUP BY c.customer_id
"""

TOP_CUSTOMERS_BY_FARE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_spent
FROM (SELECT c.customer_id, SUM(b.total_fare) AS total_spent
      FROM fact_booking b JOIN dim_customer c ON b.customer_key = c.customer_key
      WHERE {_CONFIRMED}
      GROUP BY c.customer_id)
WHERE total_spent IS NOT NULL
ORDER BY rank
LIMIT 100
"""

CUSTOMER_AGE_BAND_REVENUE_SQL = f"""
SELECT CAST(floor((year(d.date) - year(c.date_of_birth)
        - CASE WHEN month(d.date) < month(c.date_of_birth)
                 OR (month(d.date) = month(c.date_of_birth) AND day(d.date) < day(c.date_of_birth))
               THEN 1 ELSE 0 END) / 10) * 10 AS INTEGER) AS age_band_start,
       COUNT(*) AS bookings, SUM(b.total_fare) AS revenue
FROM fact_booking b JOIN dim_date d ON b.booking_date_key = d.date_key
JOIN dim_customer c ON b.customer_key = c.customer_key
WHERE {_CONFIRMED}
GROUP BY 1
"""

REPEAT_CUSTOMER_RATE_BY_MONTH_SQL = f"""
SELECT year_month, COUNT(*) AS customers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (COUNT(*) FILTER (WHERE n >= 2)) / COUNT(*) AS repeat_rate
FROM (SELECT d.year_month, b.customer_key, COUNT(*) AS n
      FROM fact_booking b JOIN dim_date d ON b.booking_date_key = d.date_key
      WHERE {_CONFIRMED} AND b.customer_key IS NOT NULL
      GROUP BY 1, 2)
GROUP BY year_month
"""

PASSENGER_RECONCILIATION_SQL = f"""
WITH sold AS (
    SELECT b.flight_key, COALESCE(SUM(CASE WHEN {_CONFIRMED} THEN b.number_of_tickets END), 0) AS tickets_sold
    FROM fact_booking b WHERE b.flight_key IS NOT NULL GROUP BY 1),
flown AS (
    SELECT flight_key, COALESCE(SUM(passenger_count), 0) AS passengers_flown
    FROM fact_flight WHERE flight_key IS NOT NULL GROUP BY 1)
SELECT COALESCE(s.flight_key, f.flight_key) AS flight_key,
       CAST(COALESCE(s.tickets_sold, 0) AS BIGINT) AS tickets_sold,
       CAST(COALESCE(f.passengers_flown, 0) AS BIGINT) AS passengers_flown,
       CAST(COALESCE(f.passengers_flown, 0) - COALESCE(s.tickets_sold, 0) AS BIGINT) AS difference
FROM sold s FULL OUTER JOIN flown f ON s.flight_key = f.flight_key
"""

FARE_OUTLIERS_BY_ROUTE_SQL = """
WITH priced AS (
    SELECT b.booking_key, d.departure_airport_key, d.arrival_airport_key,
           CAST(b.total_fare AS DOUBLE) / b.number_of_tickets AS unit_fare
    FROM fact_booking b JOIN dim_flight d ON b.flight_key = d.flight_key
    WHERE b.total_fare IS NOT NULL AND b.number_of_tickets > 0),
med AS (
    SELECT departure_airport_key, arrival_airport_key, median(unit_fare) AS route_median
    FROM priced GROUP BY 1, 2),
mad AS (
    SELECT p.departure_airport_key, p.arrival_airport_key, m.route_median,
           median(abs(p.unit_fare - m.route_median)) AS mad
    FROM priced p JOIN med m
      ON p.departure_airport_key IS NOT DISTINCT FROM m.departure_airport_key
     AND p.arrival_airport_key IS NOT DISTINCT FROM m.arrival_airport_key
    GROUP BY 1, 2, 3)
SELECT p.booking_key, p.departure_airport_key, p.arrival_airport_key, p.unit_fare, m.route_median
FROM priced p JOIN mad m
  ON p.departure_airport_key IS NOT DISTINCT FROM m.departure_airport_key
 AND p.arrival_airport_key IS NOT DISTINCT FROM m.arrival_airport_key
WHERE m.mad > 0 AND abs(p.unit_fare - m.route_median) > 5 * m.mad
"""

BOOKING_DEDUP_SQL = """
SELECT booking_key, booking_date_key, customer_key, flight_key, booking_channel, booking_status,
       number_of_tickets, total_fare
FROM (SELECT *, ROW_NUMBER() OVER (
          PARTITION BY booking_key
          ORDER BY COALESCE(lower(trim(booking_status)) = 'cancelled', false) DESC,
                   booking_key DESC NULLS LAST, booking_date_key DESC NULLS LAST, customer_key DESC NULLS LAST,
                   flight_key DESC NULLS LAST, booking_channel DESC NULLS LAST, booking_status DESC NULLS LAST,
                   number_of_tickets DESC NULLS LAST, total_fare DESC NULLS LAST) AS rn
      FROM fact_booking WHERE booking_key IS NOT NULL)
WHERE rn = 1
"""


# ---------------------------------------------------------------- cohorts

def booking_cohort_retention(fact_booking: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Share of each monthly cohort of customers that books again in each later month.

    A customer's cohort is the month of their first confirmed booking (by the
    booking date's calendar month, through ``dim_date``); a customer is active in
    a month with at least one confirmed booking.  One row per cohort month and
    months since the cohort with any active customer: ``active_customers``,
    ``cohort_customers`` and ``retention`` = active / cohort size.  Everything is
    aggregated per (customer, month) first, so a frequent customer is one row
    per month.
    """
    per_day = confirmed(fact_booking).where(F.col("customer_key").isNotNull()).groupBy(
        "customer_key", "booking_date_key").agg(F.count(F.lit(1)).alias("n"))
    dated = attach(per_day, dim_date, "booking_date_key", "date_key", {"date": "date"})
    active = dated.where(F.col("date").isNotNull()).select(
        "customer_key", (F.year("date") * 12 + F.month("date") - 1).alias("month_index")).distinct()
    first = active.groupBy("customer_key").agg(F.min("month_index").alias("cohort_index"))
    joined = active.join(first, "customer_key")
    sizes = first.groupBy("cohort_index").agg(F.count(F.lit(1)).alias("cohort_customers"))
    counts = joined.groupBy("cohort_index", (F.col("month_index") - F.col("cohort_index")).alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    out = counts.join(broadcast_if_small(sizes), "cohort_index")
    year = F.floor(F.col("cohort_index") / 12)
    return out.select(
        F.format_string("%04d%02d", year.cast("int"), (F.col("cohort_index") - year * 12 + 1).cast("int"))
        .alias("cohort_month"),
        F.col("months_since").cast("int"),
        F.col("active_customers").cast("bigint"),
        F.col("cohort_customers").cast("bigint"),
        (F.col("active_customers") / F.col("cohort_customers")).cast("double").alias("retention"),
    )


def run_booking_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return booking_cohort_retention(t.fact_booking, t.dim_date)


BOOKING_COHORT_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT b.customer_key, year(d.date) * 12 + month(d.date) - 1 AS m
    FROM fact_booking b JOIN dim_date d ON b.booking_date_key = d.date_key
    WHERE lower(trim(b.booking_status)) = 'confirmed' AND b.customer_key IS NOT NULL AND d.date IS NOT NULL),
first AS (SELECT customer_key, MIN(m) AS c FROM active GROUP BY customer_key),
sizes AS (SELECT c, COUNT(*) AS cohort_customers FROM first GROUP BY c)
SELECT printf('%04d%02d', CAST(floor(a_c / 12) AS INTEGER), CAST(a_c - floor(a_c / 12) * 12 + 1 AS INTEGER))
           AS cohort_month,
       CAST(since AS INTEGER) AS months_since, active_customers, cohort_customers,
       active_customers / cohort_customers AS retention
FROM (SELECT f.c AS a_c, a.m - f.c AS since, COUNT(*) AS active_customers
      FROM active a JOIN first f ON a.customer_key = f.customer_key GROUP BY 1, 2) x
JOIN sizes s ON s.c = x.a_c
"""
