"""Intermediate tables in the cluster's shared folder.

A stored table is computed once, survives lost executors and cuts the plan behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.table_store import fresh_run_root


#: Documents that Python workers get at a time.  They may be long, and each copy of a batch takes memory.
DOCUMENTS_AT_ONCE = 1000


def small_batches(spark: SparkSession) -> None:
    """Hand no more than ``DOCUMENTS_AT_ONCE`` rows at a time to Python, for jobs that also carry whole texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting, "0")) <= DOCUMENTS_AT_ONCE:
        spark.conf.set(setting, DOCUMENTS_AT_ONCE)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, or a longer one if the frame has such a column already."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a new folder of its own and read it back."""
    path = fresh_run_root(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
