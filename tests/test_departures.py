"""Bookings by date, against SQL and against rows worked out by hand."""

import datetime
from decimal import Decimal

import pytest

from contrail.plans import departures as dep
from contrail.schema import FACT_BOOKING
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [
    (dep.run_cancelled_flight_rebooking, dep.CANCELLED_FLIGHT_REBOOKING_SQL),
    (dep.run_departure_seat_sales, dep.DEPARTURE_SEAT_SALES_SQL),
    (dep.run_booking_lead_time, dep.BOOKING_LEAD_TIME_SQL),
    (dep.run_customer_booking_sessions, dep.CUSTOMER_BOOKING_SESSIONS_SQL),
], ids=["rebooking", "seats", "lead", "sessions"])
def test_matches_reference_sql(spark, request, which, run, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(run(spark, folder), folder, sql)


def booking(key, day=20240105, customer=1, flight=1, channel="Online", status="Confirmed", tickets=2, fare="10.5"):
    return key, day, customer, flight, channel, status, tickets, None if fare is None else Decimal(fare)


def calendar(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "date_key long")


def bookings_of(spark, *rows):
    return spark.createDataFrame(list(rows), FACT_BOOKING)


def departures_of(spark, *rows):
    return spark.createDataFrame(list(rows), "booking_key long, departure_date_key long, change_no long")


def test_rebooking(spark):
    bookings = bookings_of(
        spark, booking(1), booking(1), booking(2, status=" CONFIRMED"), booking(3), booking(3, status="cancelled "),
        booking(4), booking(None), booking(5, flight=2), booking(6, flight=None), booking(7, status="Pending"))
    leaving = departures_of(
        spark, (1, 20240201, 0), (2, 20240105, 0), (2, 20240203, 1), (3, 20240201, 0), (4, 20240202, 0), (4, None, None),
        (5, 20240201, 0), (6, 20240201, 0), (7, 20240201, 0))
    flights = spark.createDataFrame(
        [(1, 20240201, True), (1, 20240201, True), (1, 20240202, True), (1, 20240202, None), (1, 20240203, True),
         (1, 20249999, False), (2, 20240131, False), (2, 20240201, True)],
        "flight_key long, flight_date_key long, is_cancelled boolean")
    days = calendar(spark, 20240131, 20240201, 20240201, 20240202, 20240203)
    found = dep.cancelled_flight_rebooking(bookings, leaving, flights, days).collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, 1, 2, 20240201, 20240202),  # once, though sent twice
        (2, 1, 1, 2, 20240203, None),  # moved to a day after which nothing flew
        (5, 1, 2, 2, 20240201, None),  # flew before, not later
    ]


def test_rebooking_of_odd_rows(spark):
    bookings = bookings_of(
        spark, booking(1), booking(1), booking(1, fare=None), booking(1, flight=2), booking(1, flight=None), booking(1, status=None),
        booking(2, customer=None, tickets=None), booking(3), booking(3, flight=None, status="Cancelled"), booking(4))
    leaving = departures_of(spark, (1, 20240201, 0), (1, 20240201, 0), (2, 20240201, None), (3, 20240201, 0), (4, None, 0))
    flights = spark.createDataFrame([(1, 20240201, True), (1, 20240202, False), (2, 20240201, False), (None, 20240201, True), (1, None, True)],
                                    "flight_key long, flight_date_key long, is_cancelled boolean")
    found = dep.cancelled_flight_rebooking(bookings, leaving, flights, calendar(spark, None, 20240201, 20240202)).collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, 1, 2, 20240201, 20240202), (1, 1, 1, 2, 20240201, 20240202),  # two fares; the exact repeat counts once
        (2, None, 1, None, 20240201, 20240202)]


def test_rebooking_compares_only_affected_bookings_in_full(spark, odd):
    files = dep.run_cancelled_flight_rebooking(spark, odd).inputFiles()
    tables = {f.split(f"{odd}/")[1].split(".parquet")[0] for f in files if f"{odd}/" in f}
    assert tables == {"fact_booking"} and any("affected-bookings" in f for f in files)


def test_seats(spark):
    bookings = bookings_of(spark, booking(1, tickets=3), booking(2, tickets=None), booking(3, tickets=9, flight=2), booking(4))
    leaving = departures_of(spark, (1, 20240201, 0), (2, 20240201, 0), (3, 20240230, 0), (4, None, 0))
    schedule = spark.createDataFrame([(1, 5), (1, 6), (1, 6), (2, 7)], "flight_key long, aircraft_key long")
    aircraft = spark.createDataFrame([(5, 4), (6, 2), (6, 2), (7, 0), (7, None)], "aircraft_key long, capacity long")
    found = dep.departure_seat_sales(bookings, leaving, schedule, aircraft).collect()
    assert sorted(map(tuple, found)) == [(1, 20240201, 3, 2, -1), (2, 20240230, 9, None, None)]


def test_lead_time(spark):
    bookings = bookings_of(spark, booking(1), booking(2), booking(3, channel=" online"), booking(4), booking(5, day=20240230))
    leaving = departures_of(spark, (1, 20240106, 0), (2, 20240108, 0), (3, 20240103, 0), (4, 20240110, 0), (5, 20240110, 0))
    schedule = spark.createDataFrame([(1, 7, None)], "flight_key long, departure_airport_key long, arrival_airport_key long")
    days = calendar(spark, 20240103, 20240105, 20240105, 20240106, 20240108, 20240110, 20240230)
    found = dep.booking_lead_time(bookings, leaving, schedule, days).collect()
    assert list(map(tuple, found)) == [(7, None, "online", 4, (1 + 3 - 2 + 5) / 4, 2.0)]


def test_lead_time_of_odd_rows(spark):
    bookings = bookings_of(spark, booking(1, channel=None), booking(1, channel=None), booking(None), booking(2, flight=None),
                           booking(3, day=None), booking(4, channel=""), booking(5), booking(6))
    leaving = departures_of(spark, (1, 20240106, 0), (1, 20240108, 1), (1, 20240103, None), (None, 20240106, 0), (2, 20240106, 0),
                            (3, 20240106, 0), (4, 20240105, 0), (5, 20240106, 0), (5, None, 1))
    schedule = spark.createDataFrame([(1, 7, 8), (1, 7, 8), (1, None, 8), (None, 7, 8)],
                                     "flight_key long, departure_airport_key long, arrival_airport_key long")
    days = calendar(spark, None, 20240103, 20240105, 20240106, 20240108)
    found = dep.booking_lead_time(bookings, leaving, schedule, days).collect()
    assert sorted(map(tuple, found), key=str) == [
        (7, 8, "", 2, 0.0, 0.0), (7, 8, None, 4, 3.0, 3.0), (None, 8, "", 1, 0.0, 0.0), (None, 8, None, 2, 3.0, 3.0)]


def test_calendar_gives_the_date_of_real_keys(spark):
    keys = spark.createDataFrame([(20240105,), (20240105,), (20240230,), (20240106,), (None,)], "k long")
    days = calendar(spark, None, 20240105, 20240105, 20240230)
    assert [tuple(r) for r in dep.on_calendar(keys, "k", days, day="d").collect()] == [(20240105, datetime.date(2024, 1, 5))] * 2
    assert sorted(r.k for r in dep.on_calendar(keys, "k", days).collect()) == [20240105, 20240105, 20240230]


def test_lead_time_stores_nothing_on_the_way(spark, odd):
    files = dep.run_booking_lead_time(spark, odd).inputFiles()
    assert files and all(f"{odd}/" in f for f in files)


def test_sessions(spark):
    rows = [booking(1, 20240101), booking(2, 20240131, fare=None), booking(3, 20240302, tickets=None, fare=None), booking(4, 20240101),
            booking(5, 20240101, customer=None), booking(6, 20240230), booking(7, 20231231)]
    days = calendar(spark, 20240101, 20240101, 20240131, 20240302, 20240230)
    found = dep.customer_booking_sessions(bookings_of(spark, *rows), days).collect()
    day = datetime.date
    assert sorted(map(tuple, found)) == [
        (1, 1, day(2024, 1, 1), day(2024, 1, 31), 3, 6, Decimal("21"), None),  # 30 days apart: still one session
        (1, 2, day(2024, 3, 2), day(2024, 3, 2), 1, 0, None, 31),
    ]
