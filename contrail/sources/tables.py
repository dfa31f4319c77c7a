"""Star-schema tables stored as Parquet, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.schema import STAR_SCHEMA

LANDING_CSV = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])
"""Raw delivery lines.  ``arrived_at`` is a wall-clock UTC time without zone
(``TIMESTAMP_NTZ``), so every computation on it is independent of the session
time zone; reports convert it to ``TIMESTAMP`` only on output."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; star-schema tables are read with their fixed schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = STAR_SCHEMA.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The raw CSV delivery lines of ``<folder>/landing_csv.parquet``."""
    return spark.read.schema(LANDING_CSV).parquet(f"{folder.rstrip('/')}/landing_csv.parquet")


class StarTables:
    """Lazy accessors for the tables of one folder; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def fact_flight(self) -> DataFrame:
        return self.table("fact_flight")

    @cached_property
    def fact_booking(self) -> DataFrame:
        return self.table("fact_booking")

    @cached_property
    def dim_flight(self) -> DataFrame:
        return self.table("dim_flight")

    @cached_property
    def dim_airport(self) -> DataFrame:
        return self.table("dim_airport")

    @cached_property
    def dim_aircraft(self) -> DataFrame:
        return self.table("dim_aircraft")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.table("dim_customer")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @cached_property
    def dim_time(self) -> DataFrame:
        return self.table("dim_time")

    @cached_property
    def landing_csv(self) -> DataFrame:
        return read_landing(self.spark, self.folder)


class NamedTables(StarTables):
    """The same accessors over catalog tables, read by qualified name in whatever format they have.

    Every report that takes the tables of a ``StarTables`` also works on these.  ``options`` go
    to the reader of each table.
    """

    def __init__(self, spark: SparkSession, namespace: str, options: dict[str, str] | None = None):
        super().__init__(spark, namespace)
        self.options = options or {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.options(**self.options).table(f"{self.folder}.{name}")
