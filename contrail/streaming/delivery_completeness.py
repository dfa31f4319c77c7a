"""Tell for each CSV delivery, as its lines stream in, whether all announced lines have arrived.

The sender announces how many lines a delivery has.  Spark's stream keeps one running count for each
delivery, and every micro-batch reports the deliveries whose count has changed.  So a delivery is reported
complete with its last announced line; nothing waits for a later delivery.  Counts never expire: lines
that come after the report are counted too and turn it into 'over'.

Each batch's reports are one tagged write, so a batch replayed after a stop adds none twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.sources.deliveries import DELIVERY, as_timestamp
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.sources.tables import LANDING_CSV
from contrail.streaming.common import batch_tag, run_to_completion, stream_parquet

REPORTS = "deliveries.completeness_reports"
MANIFEST = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("expected_lines", T.LongType()),
])


def delivery_state(expected: Column, received: Column) -> Column:
    return (
        F.when(expected.isNull(), "unannounced").when(received == expected, "complete")
        .when(received < expected, "short").otherwise("over")
    )


def announced(manifest: DataFrame) -> DataFrame:
    """One row per announced delivery; its rows are copies of each other."""
    return manifest.groupBy(*DELIVERY).agg(F.max("expected_lines").alias("expected_lines"))


def start(spark: SparkSession, landing_path: str, manifest_path: str, store: TableStore, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Report deliveries to the stored table ``REPORTS`` while their lines arrive.

    The manifest is read anew for each batch, so it may be announced late or grow.
    """
    counts = stream_parquet(spark, landing_path, LANDING_CSV, max_files_per_trigger).groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("received_lines"))

    def report(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(checkpoint, batch_id)
        expected = announced(batch.sparkSession.read.schema(MANIFEST).parquet(manifest_path))
        rows = batch.join(expected, DELIVERY, "left").select(
            *DELIVERY, "expected_lines", "received_lines",
            delivery_state(F.col("expected_lines"), F.col("received_lines")).alias("status"))
        if store.exists(REPORTS):
            store.append(REPORTS, rows, tag=tag)
        else:
            store.replace(REPORTS, rows, tag=tag)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(report)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def delivery_completeness(reports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Where each delivery stands now, also those announced but not yet begun.

    Counts only grow, so the largest reported one is the latest.
    """
    received = reports.groupBy(*DELIVERY).agg(F.max("received_lines").alias("received_lines"))
    both = received.join(announced(manifest), DELIVERY, "full").withColumn(
        "received_lines", F.coalesce("received_lines", F.lit(0)).cast("long"))
    return both.select("file_name", as_timestamp("arrived_at"), "expected_lines", "received_lines",
                       delivery_state(F.col("expected_lines"), F.col("received_lines")).alias("status"))


def run_delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    root, folder = fresh_run_root(spark, "delivery_completeness"), folder.rstrip("/")
    store, manifest = TableStore(spark, root), f"{folder}/landing_manifest.parquet"
    run_to_completion(start(spark, f"{folder}/landing_csv.parquet", manifest, store, f"{root}/_checkpoint"))
    nothing = spark.createDataFrame([], "file_name string, arrived_at timestamp_ntz, received_lines long")
    reports = store.read(REPORTS) if store.exists(REPORTS) else nothing
    return delivery_completeness(reports, spark.read.schema(MANIFEST).parquet(manifest))


DELIVERY_COMPLETENESS_SQL = """
WITH received AS (SELECT file_name, arrived_at, COUNT(*) AS n FROM landing_csv GROUP BY ALL),
expected AS (SELECT file_name, arrived_at, MAX(expected_lines) AS n FROM landing_manifest GROUP BY ALL)
SELECT file_name, arrived_at, e.n AS expected_lines, COALESCE(r.n, 0) AS received_lines,
       CASE WHEN e.n IS NULL THEN 'unannounced' WHEN COALESCE(r.n, 0) = e.n THEN 'complete'
            WHEN COALESCE(r.n, 0) < e.n THEN 'short' ELSE 'over' END AS status
FROM received AS r FULL JOIN expected AS e USING (file_name, arrived_at)
"""
