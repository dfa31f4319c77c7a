"""Fixed schemas and declared keys of the airline star schema.

Nothing is ever inferred from files: every base table has one explicit
``StructType``.  Keys are declared, as in the warehouse DDL, but not enforced;
``contrail.plans.quality`` reports where the data breaks them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)


def _struct(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in ddl])


L, S, D, B = T.LongType(), T.StringType(), T.DateType(), T.BooleanType()

DIM_DATE = _struct([
    ("date_key", L), ("date", D), ("day", L), ("month", L), ("year", L),
    ("day_of_week", S), ("day_name", S), ("month_name", S), ("quarter", L),
    ("year_month", S), ("is_weekend", B),
])

# time_of_day is an HH:mm:ss string; the warehouse type TIME has no stable Spark counterpart.
DIM_TIME = _struct([
    ("time_key", L), ("time_of_day", S), ("hour", L), ("minute", L), ("second", L),
    ("time_of_day_24", S),
])

DIM_AIRPORT = _struct([
    ("airport_key", L), ("airport_code", S), ("airport_name", S), ("city", S),
    ("country", S), ("latitude", MONEY), ("longitude", MONEY), ("time_zone", S),
])

DIM_AIRCRAFT = _struct([
    ("aircraft_key", L), ("aircraft_model", S), ("manufacturer", S), ("capacity", L),
])

DIM_CUSTOMER = _struct([
    ("customer_key", L), ("customer_id", S), ("first_name", S), ("last_name", S),
    ("email", S), ("phone", S), ("date_of_birth", D), ("gender", S), ("address", S),
    ("city", S), ("country", S),
])

DIM_FLIGHT = _struct([
    ("flight_key", L), ("flight_number", S), ("departure_airport_key", L),
    ("arrival_airport_key", L), ("scheduled_departure_time_key", L),
    ("scheduled_arrival_time_key", L), ("aircraft_key", L), ("distance", MONEY),
])

FACT_BOOKING = _struct([
    ("booking_key", L), ("booking_date_key", L), ("customer_key", L), ("flight_key", L),
    ("booking_channel", S), ("booking_status", S), ("number_of_tickets", L),
    ("total_fare", MONEY),
])

FACT_FLIGHT = _struct([
    ("flight_key", L), ("actual_departure_time_key", L), ("actual_arrival_time_key", L),
    ("departure_delay", L), ("arrival_delay", L), ("is_cancelled", B), ("is_diverted", B),
    ("fuel_consumption", MONEY), ("passenger_count", L), ("baggage_count", L),
])

# The eight tables in the order the warehouse declares them.
STAR_SCHEMA: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_time": DIM_TIME,
    "dim_airport": DIM_AIRPORT,
    "dim_aircraft": DIM_AIRCRAFT,
    "dim_customer": DIM_CUSTOMER,
    "dim_flight": DIM_FLIGHT,
    "fact_booking": FACT_BOOKING,
    "fact_flight": FACT_FLIGHT,
}

# Declared primary keys; fact_flight has none.
PRIMARY_KEYS: dict[str, str] = {
    "dim_date": "date_key",
    "dim_time": "time_key",
    "dim_airport": "airport_key",
    "dim_aircraft": "aircraft_key",
    "dim_customer": "customer_key",
    "dim_flight": "flight_key",
    "fact_booking": "booking_key",
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("dim_flight", "departure_airport_key", "dim_airport", "airport_key"),
    ("dim_flight", "arrival_airport_key", "dim_airport", "airport_key"),
    ("dim_flight", "scheduled_departure_time_key", "dim_time", "time_key"),
    ("dim_flight", "scheduled_arrival_time_key", "dim_time", "time_key"),
    ("dim_flight", "aircraft_key", "dim_aircraft", "aircraft_key"),
    ("fact_booking", "booking_date_key", "dim_date", "date_key"),
    ("fact_booking", "customer_key", "dim_customer", "customer_key"),
    ("fact_booking", "flight_key", "dim_flight", "flight_key"),
    ("fact_flight", "flight_key", "dim_flight", "flight_key"),
    ("fact_flight", "actual_departure_time_key", "dim_time", "time_key"),
    ("fact_flight", "actual_arrival_time_key", "dim_time", "time_key"),
]

# Columns declared NOT NULL.
REQUIRED_COLUMNS: dict[str, str] = {
    "dim_airport": "airport_code",
    "dim_customer": "customer_id",
    "dim_flight": "flight_number",
}

# Tables that arrive as CSV deliveries.
DELIVERED_TABLES = ("fact_flight", "fact_booking", "dim_customer", "dim_flight")


def schema_of(table: str) -> T.StructType:
    try:
        return STAR_SCHEMA[table]
    except KeyError:
        raise ValueError(f"unknown star-schema table {table!r}") from None
