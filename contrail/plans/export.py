"""Export the star schema as CSV folders and prove the round trip."""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.schema import STAR_SCHEMA
from contrail.sources.csv_files import read_csv_folder, write_csv_folder
from contrail.sources.table_store import fresh_run_root
from contrail.sources.tables import StarTables


def row_totals(columns: StructType) -> list[Column]:
    """Aggregates that are equal for equal multisets of rows: the number of rows and two sums of 64-bit row hashes.

    They don't depend on the order of rows, count repeated rows and need no shuffle of rows.  Different rows give
    the same sums by chance once in about 2**128 cases.  Hashing skips NULLs, so it also gets each column's NULL flag.
    """
    values = [F.col(f.name).cast(f.dataType) for f in columns]
    parts = [part for value in values for part in (value.isNull(), value)]
    sums = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)")) for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("rows"),
            *[F.coalesce(total, F.lit(0).cast("decimal(38,0)")).alias(f"hashes_{k}") for k, total in enumerate(sums)]]


def round_trip_summary(table: str, written: dict[str, Any], read_back: DataFrame, columns: StructType) -> DataFrame:
    """One row: rows written, rows read back, and whether both are equal as multisets.

    ``written`` holds the ``row_totals`` of the rows that were written.
    """
    same = reduce(lambda a, b: a & b, [F.col(name) == F.lit(total) for name, total in written.items()])
    return read_back.agg(*row_totals(columns)).select(
        F.lit(table).alias("table_name"), F.lit(written["rows"]).cast("bigint").alias("rows_written"),
        F.col("rows").alias("rows_read_back"), same.alias("same_rows"))


def export_star_schema(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each table to ``<out_root>/<table>`` and check it reads back unchanged.

    The totals of the written rows are taken while they are written, so each table is read once.
    """
    summaries = []
    for name, schema in STAR_SCHEMA.items():
        path = f"{out_root.rstrip('/')}/{name}"
        # A table may have narrower types than the schema; both sides are compared in the wider ones.
        columns = tables[name].unionByName(spark.createDataFrame([], schema)).schema
        written = Observation()
        write_csv_folder(tables[name].observe(written, *row_totals(columns)), path)
        summaries.append(round_trip_summary(name, written.get, read_csv_folder(spark, path, schema), columns))
    return reduce(lambda a, b: a.unionByName(b), summaries)


def run_star_schema_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    out = fresh_run_root(spark, "star_schema_csv_export")
    return export_star_schema(spark, {n: t.table(n) for n in STAR_SCHEMA}, out)
