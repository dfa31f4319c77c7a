"""Bookings, tickets and fare per booking date over bookings read as a stream.

Late bookings (up to 30 days after later dates) must still land on their own
date, so no watermark drops rows: the state holds one small row per date key,
which grows with the calendar, not with the bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schema import FACT_BOOKING
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.streaming.common import batch_tag, run_to_completion, stream_parquet, upsert_by_key

PER_DAY = "bookings_per_day_stream"


def bookings_per_day_stream(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("booking_date_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        F.coalesce(F.sum("number_of_tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.sum("total_fare").cast("decimal(38,9)").alias("fare"),
    )


def start(spark: SparkSession, bookings_path: str, store: TableStore, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    bookings = stream_parquet(spark, bookings_path, FACT_BOOKING, max_files_per_trigger)
    writer = bookings_per_day_stream(bookings).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: upsert_by_key(store, PER_DAY, batch, ["booking_date_key"],
                                              batch_tag(checkpoint, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_streaming_bookings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_run_root(spark, "streaming_bookings_per_day")
    store = TableStore(spark, root)
    run_to_completion(start(spark, f"{folder.rstrip('/')}/fact_booking.parquet", store, f"{root}/_checkpoint"))
    return store.read(PER_DAY)


BOOKINGS_PER_DAY_SQL = """
SELECT booking_date_key, COUNT(*) AS bookings, COALESCE(SUM(number_of_tickets), 0) AS tickets,
       SUM(total_fare) AS fare
FROM fact_booking GROUP BY booking_date_key
"""
