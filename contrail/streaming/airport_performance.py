"""Per-airport delay metrics maintained over operated flights read as a stream.

Each micro-batch is summed per departure airport name, as in the batch report, and
folded into a stored table of flight rows, delay sums and on-time rows.  The table is
written once per micro-batch under a tag naming the checkpoint and batch, so a restart
from the checkpoint never double counts.  The stream itself keeps no state, so it restarts
whatever the dimensions' sizes have become since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.loads import add_totals, airport_sums
from contrail.schema import FACT_FLIGHT
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.sources.tables import StarTables
from contrail.streaming.common import batch_tag, run_to_completion, stream_parquet

SUMS = "airport_delay_sums_stream"


def fold_batch(store: TableStore, batch: DataFrame, tables: StarTables, tag: str) -> None:
    """Add one micro-batch of operated flights to the stored sums, once per tag."""
    if store.has_tag(SUMS, tag):
        return
    sums = airport_sums(batch, tables.dim_flight, tables.dim_airport)
    if store.exists(SUMS):
        sums = add_totals(store.read(SUMS), sums)
    store.replace(SUMS, sums, tag=tag)


def start(spark: SparkSession, facts_path: str, tables: StarTables, store: TableStore, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the query; with ``available_now`` it stops after the data present at start."""
    facts = stream_parquet(spark, facts_path, FACT_FLIGHT, max_files_per_trigger)
    writer = facts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: fold_batch(store, batch, tables, batch_tag(checkpoint, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_metrics(store: TableStore) -> DataFrame:
    sums = store.read(SUMS)
    return sums.select(
        "airport_name",
        (F.col("delay_sum") / F.col("flight_rows")).cast("double").alias("average_total_delay"),
        (F.col("on_time_rows") / F.col("flight_rows")).cast("double").alias("on_time_percentage"),
    )


def run_streaming_airport_performance(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_run_root(spark, "streaming_airport_performance")
    store = TableStore(spark, root)
    query = start(spark, f"{folder.rstrip('/')}/fact_flight.parquet", StarTables(spark, folder), store,
                  f"{root}/_checkpoint")
    run_to_completion(query)
    return current_metrics(store)
