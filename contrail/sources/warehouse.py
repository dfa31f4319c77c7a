"""Setting up and loading the star schema from CSV files.

- ``create_namespace``: a SQL database for views over stored tables, created if absent;
- ``create_star_schema``: the eight tables, empty and typed (an existing table is reset);
- ``load_csv``: append CSV files to a table with its fixed schema.

A load reads every column with ``FAILFAST`` and writes all of them, so any
malformed field fails the whole load (a count alone would parse only the
columns it needs).  A NULL in a required column fails it too, and so does a
``time_of_day`` that is not a valid HH:mm:ss.  Either way the
append never commits and the table keeps its previous contents.  Header names
are ignored: fields map to columns by position.  An empty unquoted field is
NULL; a quoted empty field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.quality import TIME_OF_DAY, enforce_required
from contrail.schema import STAR_SCHEMA, schema_of
from contrail.sources.csv_files import read_csv_folder
from contrail.sources.table_store import TableStore


def create_namespace(spark: SparkSession, name: str) -> None:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"invalid namespace {name!r}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def create_star_schema(store: TableStore, namespace: str | None = None) -> dict[str, DataFrame]:
    """Create (or reset to empty) the eight typed tables; returns them read back."""
    out = {}
    for table, schema in STAR_SCHEMA.items():
        name = f"{namespace}.{table}" if namespace else table
        out[table] = store.replace(name, store.spark.createDataFrame([], schema))
    return out


def enforce_time_of_day(df: DataFrame) -> DataFrame:
    """Fail on a ``time_of_day`` that is not a valid HH:mm:ss (the warehouse type is TIME)."""
    if "time_of_day" not in df.columns:
        return df
    c = F.col("time_of_day")
    checked = F.when(c.isNotNull() & ~c.rlike(TIME_OF_DAY),
                     F.raise_error(F.concat(F.lit("invalid time_of_day: "), c))).otherwise(c)
    return df.withColumn("time_of_day", checked.cast("string"))


def read_delivered_csv(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """The rows of CSV files for ``table``, typed, with required columns and times enforced."""
    rows = read_csv_folder(spark, paths, schema_of(table))
    return enforce_time_of_day(enforce_required(rows, table))


def load_csv(store: TableStore, table: str, paths: list[str], namespace: str | None = None) -> int:
    """Append the rows of CSV ``paths`` to the stored table; returns the table's new row count."""
    name = f"{namespace}.{table}" if namespace else table
    rows = read_delivered_csv(store.spark, table, paths)
    store.append(name, rows)
    return store.read(name).agg(F.count(F.lit(1))).first()[0]
