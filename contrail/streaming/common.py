"""Stream sources and the idempotent keyed sink shared by the streaming jobs."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.operators.joins import broadcast_if_small
from contrail.sources.table_store import TableStore


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, or a single file, oldest file first."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A file source watches folders; a one-file glob watches just this file.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_tag(checkpoint: str, batch_id: int) -> str:
    """Names one micro-batch of one query: its checkpoint (hashed) and batch id."""
    return f"cp{hashlib.sha1(checkpoint.encode('utf-8')).hexdigest()[:12]}-batch-{batch_id}"


def upsert_by_key(store: TableStore, table: str, updates: DataFrame, keys: list[str], tag: str) -> None:
    """Replace the rows of ``table`` whose keys appear in ``updates`` (NULL-safe), once per tag."""
    if store.has_tag(table, tag):
        return
    if not store.exists(table):
        store.replace(table, updates, tag=tag)
        return
    old = store.read(table)
    changed = broadcast_if_small(updates.select(*[updates[k].alias(f"__u_{k}") for k in keys]))
    cond = reduce(lambda a, b: a & b, [old[k].eqNullSafe(changed[f"__u_{k}"]) for k in keys])
    kept = old.join(changed, cond, "left_anti")
    store.replace(table, kept.unionByName(updates), tag=tag)


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
