"""Merge customers who registered more than once, and point their bookings to the surviving key.

Records of one person share an email or a phone number, directly or through others (see
``customers.identity_clusters``); the smallest key survives.  Three tables come out and must agree:
the merged customers, the mapping from old to surviving keys, and the bookings.  Each run writes them under
a name of its own, and one atomic write then makes that name the current one.  So readers always see three tables
of the same run, wherever a later run stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.joins import skew_safe_join
from contrail.plans.customers import identity_clusters
from contrail.schema import FACT_BOOKING, STAR_SCHEMA
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.sources.tables import StarTables

CURRENT = "customer_merge.current"
TABLES = ("customers", "key_mapping", "bookings")


def merged_customers(dim_customer: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per surviving key; each value is that of the person's smallest key that has one.

    If that key has several rows with different values, the smallest value is taken.  Rows without a key belong to nobody.
    """
    columns = [c for c in STAR_SCHEMA["dim_customer"].fieldNames() if c != "customer_key"]
    rows = dim_customer.join(mapping, "customer_key")
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("customer_key", c)))[c].alias(c) for c in columns]
    return rows.groupBy("surviving_key").agg(*first).select(F.col("surviving_key").alias("customer_key"), *columns)


def repointed_bookings(fact_booking: DataFrame, mapping: DataFrame) -> DataFrame:
    """All booking rows with surviving customer keys; unknown and missing keys stay."""
    moved = mapping.where("customer_key <> surviving_key").withColumnRenamed("customer_key", "old_key")
    joined = skew_safe_join(fact_booking, moved, "customer_key", "old_key", "left")
    return joined.withColumn("customer_key", F.coalesce("surviving_key", "customer_key")).select(*FACT_BOOKING.fieldNames())


def merge_customers(store: TableStore, dim_customer: DataFrame, fact_booking: DataFrame) -> dict[str, DataFrame]:
    """Write all three tables and make them current together; returns them read back."""
    run = f"run_{uuid.uuid4().hex[:12]}"
    clusters = identity_clusters(store, dim_customer)
    mapping = store.replace(f"customer_merge.{run}.key_mapping", clusters.select(
        "customer_key", F.col("cluster_id").alias("surviving_key")))
    store.replace(f"customer_merge.{run}.customers", merged_customers(dim_customer, mapping))
    store.replace(f"customer_merge.{run}.bookings", repointed_bookings(fact_booking, mapping))
    store.replace(CURRENT, store.spark.range(1).select(F.lit(run).alias("run")))
    return merged_tables(store)


def merged_tables(store: TableStore) -> dict[str, DataFrame]:
    """The three tables of the last run that ended."""
    run = store.read(CURRENT).first()["run"]
    return {table: store.read(f"customer_merge.{run}.{table}") for table in TABLES}


def run_customer_merge(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    store = TableStore(spark, fresh_run_root(spark, "customer_merge"))
    return merge_customers(store, t.dim_customer, t.fact_booking)["bookings"]
