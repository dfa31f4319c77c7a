"""CSV folders with a header, written and read with a fixed schema.

Format: one header of column names, commas, RFC 4180 quoting with doubled
quotes, NULL as an empty field and the empty string as ``""``, dates
``yyyy-MM-dd``, lower-case booleans, decimals in plain notation.  Leading and
trailing spaces are kept.  Reading never infers types, and ``FAILFAST`` makes
any malformed row fail the read.  Quoted fields may hold line breaks, so one
task reads a whole file; files are as large as the tasks that wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_folder(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder; decimals go out as plain digits (never ``1E-9``)."""
    plain = df.select(*[
        F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ])
    plain.write.mode(mode).options(**_COMMON).option("emptyValue", '""').csv(path)


def read_csv_folder(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read CSV files written in this format with an explicit schema."""
    # With no NULL marker set, only an unquoted empty field reads as NULL, while
    # a quoted empty field reads as the empty string.
    return (
        spark.read.schema(schema).options(**_COMMON)
        .option("mode", "FAILFAST").option("nullValue", None).option("emptyValue", "")
        .option("multiLine", "true")
        .csv(path)
    )
