"""Continuous ingestion of CSV deliveries, each delivery loaded exactly once.

Lines arrive in ``arrived_at`` order but a delivery may be split across
micro-batches.  Each batch is added to a stored table of pending lines; a
delivery is judged only once it is complete, i.e. lines with a later
``arrived_at`` have been seen, and then loaded through the batch loader, whose
load log makes every delivery affect the tables once.  When a bounded run ends,
the remaining pending deliveries are complete and are loaded too.

Lines that arrive after their delivery was judged cannot change it any more.  They are kept
in a table of late lines, so that every line is either loaded, rejected with its delivery,
pending or late.

Restart safety: the pending table is replaced under the batch id, so a batch
replayed after a stop finds its tag and is skipped, and a stop between loading
and recording the pending lines is repaired by the load log on replay.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.loads import LOAD_LOG, link_tables, load_deliveries
from contrail.schema import DELIVERED_TABLES
from contrail.sources.deliveries import DELIVERY, as_timestamp
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.sources.tables import LANDING_CSV
from contrail.streaming.common import batch_tag, run_to_completion, stream_parquet

PENDING = "ingest.pending_lines"
LATE = "ingest.late_lines"
# Arrival times cross to the driver as zone-less text, so no time zone can shift them.
_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_PY_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def _pending(store: TableStore, spark: SparkSession) -> DataFrame:
    if store.exists(PENDING):
        return store.read(PENDING)
    return spark.createDataFrame([], LANDING_CSV)


def _without_late(store: TableStore, batch: DataFrame, tag: str) -> DataFrame:
    """Store the batch's lines whose delivery was judged before, and return the others.

    They are stored before the batch loads anything, so a replay finds the same ones.
    """
    if not store.exists(LATE):
        store.replace(LATE, batch.limit(0).withColumn("batch", F.lit(tag)), tag="initial")
    if not store.has_tag(LATE, tag):
        judged = store.read(LOAD_LOG).select(*DELIVERY) if store.exists(LOAD_LOG) else batch.select(*DELIVERY).limit(0)
        late = batch.join(judged, DELIVERY, "left_semi")
        store.append(LATE, late.select(*batch.columns, F.lit(tag).alias("batch")), tag=tag)
    late = store.read(LATE).where(F.col("batch") == tag).select(*DELIVERY).distinct()
    return batch.join(late, DELIVERY, "left_anti").select(*batch.columns)


def ingest_batch(store: TableStore, batch: DataFrame, tag: str, lateness: timedelta = timedelta(0)) -> None:
    """Add a micro-batch of lines (named by ``tag``), load every delivery that is now complete.

    A delivery counts as complete once a line that arrived more than ``lateness``
    after it has been seen; raise it when the source may hand over files out of
    arrival order.
    """
    if store.has_tag(PENDING, tag):
        return
    batch = _without_late(store, batch.select(*LANDING_CSV.fieldNames()), tag)
    lines = _pending(store, batch.sparkSession).unionByName(batch)
    newest = lines.agg(F.date_format(F.max("arrived_at"), _TEXT_FORMAT)).first()[0]
    if newest is not None:
        edge = datetime.strptime(newest, _PY_FORMAT) - lateness
        cutoff = F.to_timestamp_ntz(F.lit(edge.strftime(_PY_FORMAT)), F.lit(_TEXT_FORMAT))
        load_deliveries(store, lines.where(F.col("arrived_at") < cutoff))
        remainder = lines.where(F.col("arrived_at") >= cutoff)
    else:
        remainder = lines
    store.replace(PENDING, remainder, tag=tag)


def flush(store: TableStore, spark: SparkSession) -> None:
    """Load all pending deliveries; call when the input is known to be complete."""
    pending = _pending(store, spark)
    load_deliveries(store, pending)
    store.replace(PENDING, spark.createDataFrame([], LANDING_CSV), tag="flushed-" + str(store.read(LOAD_LOG).count()))


def start(spark: SparkSession, landing_path: str, store: TableStore, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True,
          lateness: timedelta = timedelta(0)):
    lines = stream_parquet(spark, landing_path, LANDING_CSV, max_files_per_trigger)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: ingest_batch(store, batch, batch_tag(checkpoint, batch_id), lateness))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def delivery_log(store: TableStore) -> DataFrame:
    return store.read(LOAD_LOG).select("file_name", as_timestamp("arrived_at"), "table_name", "status",
                                       "data_rows", "bad_lines")


def run_streaming_delivery_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_run_root(spark, "streaming_delivery_ingest")
    store = TableStore(spark, root)
    link_tables(store, folder, DELIVERED_TABLES)
    run_to_completion(start(spark, f"{folder.rstrip('/')}/landing_csv.parquet", store, f"{root}/_checkpoint"))
    flush(store, spark)
    return delivery_log(store)
