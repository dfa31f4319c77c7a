"""Bookings by date: when they depart, how long before that they were made, and what to do when the flight is cancelled.

A booking departs on the date of its latest change.  A booking is *held* when its status reads 'confirmed' and it
was never cancelled; exact repeats of a booking row are one booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.text import canonical_text, is_confirmed
from contrail.operators.joins import broadcast_if_small, skew_safe_join
from contrail.operators.ranks import group_medians
from contrail.plans.daily import real_date
from contrail.schema import FACT_BOOKING
from contrail.sources.table_store import fresh_run_root
from contrail.sources.tables import StarTables

SESSION_GAP_DAYS = 30


def held_bookings(fact_booking: DataFrame) -> DataFrame:
    keyed = fact_booking.where(F.col("booking_key").isNotNull()).select(*FACT_BOOKING.fieldNames())
    cancelled = keyed.where(canonical_text("booking_status") == "cancelled").select("booking_key").distinct()
    return keyed.where(is_confirmed()).distinct().join(cancelled, "booking_key", "left_anti")


def departure_dates(booking_departure: DataFrame) -> DataFrame:
    """The departure date key of each booking: of its highest change, then the latest date; NULL is lowest."""
    latest = booking_departure.where(F.col("booking_key").isNotNull()).groupBy("booking_key").agg(
        F.max(F.struct("change_no", "departure_date_key")).alias("latest"))
    return latest.select("booking_key", F.col("latest.departure_date_key").alias("departure_date_key"))


def on_calendar(frame: DataFrame, key: str, dim_date: DataFrame, day: str | None = None) -> DataFrame:
    """Rows whose date key is in the calendar; repeated calendar rows change nothing.

    With ``day``, only keys of real dates count, and the date is added as that column.
    """
    days = dim_date.select(F.col("date_key").alias(key)).distinct()
    if day is None:
        return frame.join(broadcast_if_small(days), key, "left_semi")
    real = days.withColumn(day, real_date(key)).where(F.col(day).isNotNull())
    return frame.join(broadcast_if_small(real), key)


# ---------------------------------------------------------------- rebooking

def flown_days(flights: DataFrame, dim_date: DataFrame) -> DataFrame:
    """For each flight and calendar day with an operated row: whether it flew, and the next later day on which it did.

    A flight has one row for each day here, so the window over its days stays small.
    """
    keyed = on_calendar(flights.where(F.col("flight_key").isNotNull()), "flight_date_key", dim_date)
    days = keyed.groupBy("flight_key", "flight_date_key").agg(
        F.bool_or(~F.coalesce("is_cancelled", F.lit(False))).alias("flew"))
    later = Window.partitionBy("flight_key").orderBy(F.desc("flight_date_key")).rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("next_flight_date_key", F.min(F.when(F.col("flew"), F.col("flight_date_key"))).over(later))


def cancelled_flight_rebooking(fact_booking: DataFrame, booking_departure: DataFrame, flights: DataFrame,
                               dim_date: DataFrame) -> DataFrame:
    """Held bookings whose flight was cancelled on their departure day, with the next day on which it flew.

    Few bookings are affected.  They are found by their keys alone and stored, so that only their rows, and not
    those of all bookings, are compared in full to drop repeats and cancelled bookings.
    """
    cancelled = flown_days(flights, dim_date).where(~F.col("flew")).select(
        "flight_key", F.col("flight_date_key").alias("departure_date_key"), "next_flight_date_key")
    confirmed = fact_booking.where(is_confirmed()).select("booking_key", "flight_key").distinct()
    affected = confirmed.join(departure_dates(booking_departure), "booking_key").join(
        cancelled, ["flight_key", "departure_date_key"])
    path = fresh_run_root(affected.sparkSession, "affected-bookings")
    affected.write.parquet(path)
    affected = affected.sparkSession.read.schema(affected.schema).parquet(path)
    held = held_bookings(fact_booking.join(affected, "booking_key", "left_semi"))
    return held.join(affected, ["booking_key", "flight_key"]).select(
        "booking_key", "customer_key", "flight_key", "number_of_tickets", "departure_date_key", "next_flight_date_key")


# ---------------------------------------------------------------- seats

def departure_seat_sales(fact_booking: DataFrame, booking_departure: DataFrame, dim_flight: DataFrame,
                         dim_aircraft: DataFrame) -> DataFrame:
    """Tickets of held bookings on each dated departure, and the seats left on its smallest possible aircraft."""
    sold = held_bookings(fact_booking).join(departure_dates(booking_departure), "booking_key")
    sold = sold.where(F.col("flight_key").isNotNull() & F.col("departure_date_key").isNotNull())
    tickets = sold.groupBy("flight_key", "departure_date_key").agg(
        F.coalesce(F.sum("number_of_tickets"), F.lit(0)).alias("tickets"))
    seats = broadcast_if_small(dim_aircraft.where("capacity > 0").select("aircraft_key", "capacity"))
    capacity = dim_flight.select(F.col("flight_key").alias("f_key"), "aircraft_key").join(seats, "aircraft_key").groupBy(
        "f_key").agg(F.min("capacity").alias("capacity"))
    joined = skew_safe_join(tickets, capacity, "flight_key", "f_key", "left")
    return joined.select("flight_key", "departure_date_key", "tickets", "capacity",
                         (F.col("capacity") - F.col("tickets")).alias("seats_left"))


# ---------------------------------------------------------------- lead time

def booking_lead_time(fact_booking: DataFrame, booking_departure: DataFrame, dim_flight: DataFrame,
                      dim_date: DataFrame) -> DataFrame:
    """Days between booking and departure by directed route and channel: mean and exact median.

    Bookings are counted by flight, channel and lead before they meet the schedule, so a busy flight is a few
    hundred rows there; medians come from counts by lead.  A route and channel has no more leads than the calendar
    has distances between days, so one task ranks all of them.
    """
    booked = on_calendar(fact_booking, "booking_date_key", dim_date, day="booked").select(
        "booking_key", "booked", "flight_key", canonical_text("booking_channel").alias("channel"))
    departs = on_calendar(departure_dates(booking_departure), "departure_date_key", dim_date, day="departs")
    counts = booked.join(departs, "booking_key").groupBy(
        "flight_key", "channel", F.datediff("departs", "booked").alias("lead")).agg(F.count(F.lit(1)).alias("rows"))
    route = ["departure_airport_key", "arrival_airport_key"]
    by = [*route, "channel"]
    joined = counts.join(dim_flight.select("flight_key", *route), "flight_key")
    leads = joined.groupBy(*by, "lead").agg(F.sum("rows").alias("rows"))
    mean = (F.sum(F.col("lead") * F.col("rows")) / F.sum("rows")).cast("double").alias("average_lead_days")
    out = group_medians(leads, by, "lead", "rows", "median_lead_days", (F.sum("rows").alias("bookings"), mean), slices=1)
    return out.select(*by, "bookings", "average_lead_days", "median_lead_days")


# ---------------------------------------------------------------- sessions

def customer_booking_sessions(fact_booking: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each customer's bookings in sessions; more than 30 days without a booking start a new one.

    Bookings are summed by customer and day first, so a session is cut along days, not along rows.
    """
    dated = on_calendar(fact_booking.where(F.col("customer_key").isNotNull()), "booking_date_key", dim_date)
    daily = dated.groupBy("customer_key", real_date("booking_date_key").alias("day")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("number_of_tickets").alias("tickets"), F.sum("total_fare").alias("fare"))
    days = Window.partitionBy("customer_key").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(days))
    cut = daily.where(F.col("day").isNotNull()).withColumn("gap", gap).withColumn(
        "starts", F.col("gap").isNull() | (F.col("gap") > SESSION_GAP_DAYS))
    numbered = cut.withColumn("session_number", F.sum(F.col("starts").cast("long")).over(days))
    return numbered.groupBy("customer_key", "session_number").agg(
        F.min("day").alias("first_booking_date"), F.max("day").alias("last_booking_date"),
        F.sum("bookings").alias("bookings"), F.coalesce(F.sum("tickets"), F.lit(0)).alias("tickets"),
        F.sum("fare").cast("decimal(38,9)").alias("total_fare"),
        F.max(F.when(F.col("starts"), F.col("gap"))).cast("long").alias("days_since_previous"),
    )


# ---------------------------------------------------------------- runners over a table folder

def run_cancelled_flight_rebooking(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return cancelled_flight_rebooking(t.fact_booking, t.table("booking_departure"), t.table("fact_flight_dated"), t.dim_date)


def run_departure_seat_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return departure_seat_sales(t.fact_booking, t.table("booking_departure"), t.dim_flight, t.dim_aircraft)


def run_booking_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return booking_lead_time(t.fact_booking, t.table("booking_departure"), t.dim_flight, t.dim_date)


def run_customer_booking_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return customer_booking_sessions(t.fact_booking, t.dim_date)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_DEPARTURE_SQL = """
WITH departure AS (
    SELECT booking_key, departure_date_key FROM booking_departure WHERE booking_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_key
        ORDER BY change_no DESC NULLS LAST, departure_date_key DESC NULLS LAST) = 1)
"""

_HELD_SQL = _DEPARTURE_SQL + """
, held AS (
    SELECT DISTINCT * FROM fact_booking WHERE lower(trim(booking_status)) = 'confirmed' AND booking_key IS NOT NULL
    AND booking_key NOT IN (SELECT booking_key FROM fact_booking
                            WHERE booking_key IS NOT NULL AND lower(trim(booking_status)) = 'cancelled'))
"""

CANCELLED_FLIGHT_REBOOKING_SQL = _HELD_SQL + """
, days AS (
    SELECT flight_key, flight_date_key, bool_or(NOT COALESCE(is_cancelled, false)) AS flew FROM fact_flight_dated
    WHERE flight_date_key IN (SELECT date_key FROM dim_date) GROUP BY flight_key, flight_date_key)
SELECT booking_key, customer_key, h.flight_key, number_of_tickets, departure_date_key,
       (SELECT MIN(n.flight_date_key) FROM days AS n
        WHERE n.flight_key = h.flight_key AND n.flew AND n.flight_date_key > departure_date_key) AS next_flight_date_key
FROM held AS h JOIN departure USING (booking_key)
JOIN days AS d ON d.flight_key = h.flight_key AND d.flight_date_key = departure_date_key AND NOT d.flew
"""

DEPARTURE_SEAT_SALES_SQL = _HELD_SQL + """
, seats AS (
    SELECT flight_key, MIN(capacity) AS capacity FROM dim_flight JOIN dim_aircraft USING (aircraft_key)
    WHERE capacity > 0 GROUP BY flight_key),
sold AS (
    SELECT flight_key, departure_date_key, COALESCE(SUM(number_of_tickets), 0) AS tickets
    FROM held JOIN departure USING (booking_key)
    WHERE flight_key IS NOT NULL AND departure_date_key IS NOT NULL GROUP BY ALL)
SELECT flight_key, departure_date_key, tickets, capacity, capacity - tickets AS seats_left
FROM sold LEFT JOIN seats USING (flight_key)
"""

BOOKING_LEAD_TIME_SQL = _DEPARTURE_SQL + """
, days AS (SELECT DISTINCT date_key, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM dim_date),
leads AS (
    SELECT departure_airport_key, arrival_airport_key, lower(trim(booking_channel)) AS channel,
           date_diff('day', b.day, d.day) AS lead
    FROM fact_booking JOIN departure USING (booking_key) JOIN dim_flight USING (flight_key)
    JOIN days AS b ON b.date_key = booking_date_key JOIN days AS d ON d.date_key = departure_date_key
    WHERE b.day IS NOT NULL AND d.day IS NOT NULL)
SELECT departure_airport_key, arrival_airport_key, channel, COUNT(*) AS bookings, AVG(lead) AS average_lead_days,
       MEDIAN(lead) AS median_lead_days
FROM leads GROUP BY departure_airport_key, arrival_airport_key, channel
"""

CUSTOMER_BOOKING_SESSIONS_SQL = """
WITH days AS (SELECT DISTINCT date_key, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM dim_date),
dated AS (
    SELECT customer_key, day, number_of_tickets, total_fare FROM fact_booking JOIN days ON date_key = booking_date_key
    WHERE customer_key IS NOT NULL AND day IS NOT NULL),
gaps AS (SELECT *, date_diff('day', LAG(day) OVER (PARTITION BY customer_key ORDER BY day), day) AS gap FROM dated),
numbered AS (
    SELECT *, SUM(CASE WHEN gap IS NULL OR gap > 30 THEN 1 ELSE 0 END)
        OVER (PARTITION BY customer_key ORDER BY day ROWS UNBOUNDED PRECEDING) AS session_number FROM gaps)
SELECT customer_key, session_number, MIN(day) AS first_booking_date, MAX(day) AS last_booking_date, COUNT(*) AS bookings,
       COALESCE(SUM(number_of_tickets), 0) AS tickets, SUM(total_fare) AS total_fare,
       MAX(CASE WHEN gap > 30 THEN gap END) AS days_since_previous
FROM numbered GROUP BY customer_key, session_number
"""
