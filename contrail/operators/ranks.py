"""Exact positions of values within groups, without placing a whole group in one task.

A window ``PARTITION BY group ORDER BY value`` sends every row of a group to one
task, so one hot group (a third of all rows) becomes one huge sort.  Here the
rows are range-partitioned on (group, value) instead; each task ranks only its
own slice, and a small table of per-slice totals turns local positions into
positions within the whole group.

The slices are stored once and read twice.  Cutting the data twice could cut it at
other places, and the totals would then belong to other slices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small
from contrail.sources.table_store import fresh_run_root


def value_positions(dist: DataFrame, group_cols: list[str], value_col: str, weight_col: str,
                    slices: int | None = None) -> DataFrame:
    """Adds ``first_pos``, ``last_pos`` (1-based, weights as repeat counts) and ``n`` per group.

    ``dist`` holds one row per (group, value) with a positive integer weight; a
    value covers positions ``first_pos`` to ``last_pos`` of its group's sorted
    order.  Slice count defaults to ``spark.sql.shuffle.partitions``.  With one slice
    no group is cut: use it where every group has few distinct values at any size of the data.
    """
    if slices == 1:
        ordered = Window.partitionBy(*group_cols).orderBy(value_col)
        last = F.sum(weight_col).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        n = F.sum(weight_col).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        return dist.select(*dist.columns, (last - F.col(weight_col) + 1).alias("first_pos"), last.alias("last_pos"), n.alias("n"))
    spark = dist.sparkSession
    if slices is None:
        slices = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = dist.repartitionByRange(slices, *group_cols, value_col).withColumn("__slice", F.spark_partition_id())
    path = fresh_run_root(spark, "ranks")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    local = Window.partitionBy("__slice", *group_cols).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("__local_last", F.sum(weight_col).over(local))
    pieces = ranged.groupBy(*group_cols, "__slice").agg(F.sum(weight_col).alias("__piece"))
    before = Window.partitionBy(*group_cols).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        *[F.col(c).alias(f"__g_{c}") for c in group_cols],
        F.col("__slice").alias("__p_slice"),
        F.coalesce(F.sum("__piece").over(before), F.lit(0)).alias("__offset"),
        F.sum("__piece").over(Window.partitionBy(*group_cols)).alias("n"),
    )
    pieces = broadcast_if_small(pieces)
    cond = reduce(lambda a, b: a & b,
                  [ranged[c].eqNullSafe(pieces[f"__g_{c}"]) for c in group_cols],
                  ranged["__slice"] == pieces["__p_slice"])
    joined = ranged.join(pieces, cond)
    return joined.select(
        *dist.columns,
        (F.col("__offset") + F.col("__local_last") - F.col(weight_col) + 1).alias("first_pos"),
        (F.col("__offset") + F.col("__local_last")).alias("last_pos"),
        "n",
    )


def group_medians(dist: DataFrame, group_cols: list[str], value_col: str, weight_col: str,
                  out: str = "median", also: tuple[Column, ...] = (), slices: int | None = None) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    ``also`` are further aggregates over the rows of ``dist`` and the group's total weight ``n``.
    ``slices`` is that of ``value_positions``.
    """
    pos = value_positions(dist, group_cols, value_col, weight_col, slices)
    lower = F.floor((F.col("n") + 1) / 2)
    upper = F.floor(F.col("n") / 2) + 1

    def at(p: Column) -> Column:
        return F.max(F.when((F.col("first_pos") <= p) & (F.col("last_pos") >= p), F.col(value_col)))

    return pos.groupBy(*group_cols).agg(((at(lower) + at(upper)) / 2).cast("double").alias(out), *also)
