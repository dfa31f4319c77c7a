"""Laws the reports must satisfy on any input, checked on the odd tables (nulls, repeats, dirty keys)."""

from pyspark.sql import functions as F

from contrail.plans import bookings, customers, delays, flight_reports
from contrail.schema import FACT_FLIGHT
from contrail.sources.tables import StarTables


def test_wide_step_one_gives_the_facts_back(spark, odd):
    t = StarTables(spark, odd)
    wide = delays.flight_delays_wide(t.fact_flight)
    back = wide.drop("total_delay", "on_time_performance")
    assert back.columns == FACT_FLIGHT.fieldNames()
    assert back.exceptAll(t.fact_flight).count() == 0 and t.fact_flight.exceptAll(back).count() == 0
    assert wide.where(F.col("on_time_performance").isNull()).count() == 0


def test_lookup_keeps_every_fact(spark, odd):
    t = StarTables(spark, odd)
    assert delays.departure_airport_lookup(t.fact_flight, t.dim_flight, t.dim_airport).count() >= t.fact_flight.count()


def test_named_performance_is_performance_without_null(spark, odd):
    t = StarTables(spark, odd)
    full = delays.airport_performance(t.fact_flight, t.dim_flight, t.dim_airport)
    named = delays.airport_performance(t.fact_flight, t.dim_flight, t.dim_airport, drop_null_name=True)
    rest = full.where(F.col("airport_name").isNotNull())
    assert named.exceptAll(rest).count() == 0 and rest.exceptAll(named).count() == 0


def test_channel_shares_sum_to_one(spark, odd):
    mix = bookings.booking_status_by_channel(StarTables(spark, odd).fact_booking)
    sums = mix.groupBy("channel").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums)


def test_distinct_customers_never_exceed_rows(spark, odd):
    t = StarTables(spark, odd)
    out = bookings.approx_distinct_customers_by_route(t.fact_booking, t.dim_flight)
    assert out.where(F.col("customers") > F.col("booking_rows") * 1.05).count() == 0


def test_quantiles_are_ordered(spark, odd):
    t = StarTables(spark, odd)
    q = flight_reports.approx_delay_quantiles_by_airport(t.fact_flight, t.dim_flight, t.dim_airport)
    assert q.where((F.col("p50") > F.col("p90")) | (F.col("p90") > F.col("p99"))).count() == 0


def test_equal_emails_hash_equally(spark):
    from contrail.schema import DIM_CUSTOMER

    # Made-up customers whose emails differ only in case and padding.
    rows = [(1, "C1", None, None, " Ann@Mail.test", "+1 (555) 010-9999", None, None, None, None, None),
            (2, "C2", None, None, "ann@mail.test  ", "12", None, None, None, None, None),
            (3, "C3", None, None, "   ", None, None, None, None, None, None)]
    masked = {r.customer_key: r for r in customers.customer_pii_masked(spark.createDataFrame(rows, DIM_CUSTOMER))
              .collect()}
    assert masked[1].email_hash == masked[2].email_hash and masked[3].email_hash is None
    assert masked[1].phone_last4 == "9999" and masked[2].phone_last4 is None
