"""CSV deliveries: raw lines of delivered files, parsed and checked against the fixed schemas.

A *delivery* is the set of lines sharing ``file_name`` and ``arrived_at``; its
``table_name`` names the target star-schema table.  Line 1 is a header and is
skipped whatever its names: fields map by position.  One trailing carriage
return is ignored.  Fields follow RFC 4180: a field is either unquoted (no
double quote inside) or wrapped in double quotes with inner quotes doubled.
An empty unquoted field is NULL; a quoted empty field is the empty string.

A data line is *bad* when, in this order:

- ``field_count``: its field count differs from the table's width (a line
  whose quotes do not pair up cannot be split into fields and counts here too);
- ``type``: a field does not parse as its column's type (BIGINT: optional minus
  and digits; DECIMAL: plain decimal; BOOLEAN: ``true`` or ``false``; DATE: a
  real ``yyyy-MM-dd`` date), naming the first such column in schema order;
- ``required``: a required column (``customer_id``, ``flight_number``) is NULL.

A delivery is accepted only when none of its data lines is bad; otherwise it
is rejected whole.  Parsing uses built-in string functions only, so it runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.joins import broadcast_if_small
from contrail.schema import DELIVERED_TABLES, REQUIRED_COLUMNS, STAR_SCHEMA

DELIVERY = ["file_name", "arrived_at"]

_BIGINT = r"^-?[0-9]+$"
_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def split_fields(line: Column) -> Column:
    """array<string> of unquoted fields, or NULL when the quoting is malformed.

    Every second piece between double quotes lies outside quotes, and only commas there end a
    field.  They become newlines, which no line holds, so the time taken is linear in the line.
    """
    text = F.regexp_replace(line, r"\r$", "")
    pieces = F.split(text, '"', -1)
    outside = F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\n")).otherwise(p))
    raw = F.split(F.array_join(outside, '"'), "\n", -1)
    quote, pair = F.lit('"'), F.lit('""')

    def inner(f: Column) -> Column:
        return f.substr(F.lit(2), F.length(f) - 2)

    well_formed = F.forall(raw, lambda f: ~f.contains('"') | (
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1) & ~F.replace(inner(f), pair, F.lit("")).contains('"')))
    fields = F.transform(
        raw,
        lambda f: F.when(f == "", F.lit(None).cast("string"))
        .when(f.startswith('"'), F.replace(inner(f), pair, quote))
        .otherwise(f),
    )
    return F.when(well_formed, fields)


def parses_as(value: Column, dtype: T.DataType) -> Column:
    """True when a non-NULL field's text is a valid literal of ``dtype``."""
    if isinstance(dtype, T.LongType):
        return value.rlike(_BIGINT) & value.try_cast("bigint").isNotNull()
    if isinstance(dtype, T.DecimalType):
        return value.rlike(_DECIMAL) & value.try_cast(dtype).isNotNull()
    if isinstance(dtype, T.BooleanType):
        return value.isin("true", "false")
    if isinstance(dtype, T.DateType):
        return value.rlike(_DATE) & value.try_cast("date").isNotNull()
    return F.lit(True)


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def _checks_for(table: str, fields: Column) -> tuple[Column, Column]:
    """(reason, column_name) of the first failing check of one table's line, NULLs when good."""
    schema = STAR_SCHEMA[table]
    width = len(schema.fields)
    values = [fields[i] for i in range(width)]
    type_error = F.coalesce(*[
        F.when(v.isNotNull() & ~parses_as(v, f.dataType), F.lit(f.name))
        for v, f in zip(values, schema.fields)
    ], F.lit(None).cast("string"))
    required = REQUIRED_COLUMNS.get(table)
    required_error = F.lit(None).cast("string")
    if required is not None:
        idx = schema.fieldNames().index(required)
        required_error = F.when(values[idx].isNull(), F.lit(required))
    count_ok = fields.isNotNull() & (F.size(fields) == width)
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(type_error.isNotNull(), F.lit("type"))
        .when(required_error.isNotNull(), F.lit("required"))
    )
    column = F.when(~count_ok, F.lit(None).cast("string")).when(type_error.isNotNull(), type_error).otherwise(
        required_error)
    return reason, column


def checked_lines(landing: DataFrame, keep_line: bool = False) -> DataFrame:
    """Data lines (after the header) with ``fields``, ``reason`` and ``column_name``.

    Columns: file_name, arrived_at, table_name, line_no, fields, reason, column_name, and
    with ``keep_line`` the raw ``line``.
    Lines of a table outside the delivered star-schema tables are all ``field_count``.
    """
    # Split each line once: ``fields`` comes out of a one-element explode, so later
    # conditions on it cannot be pushed below and re-run the split per reference.
    data = landing.where(F.col("line_no") > 1).select(
        "*", F.explode(F.array(split_fields(F.col("line")))).alias("fields"))
    reason = F.lit("field_count")
    column = F.lit(None).cast("string")
    for table in reversed(DELIVERED_TABLES):
        r, c = _checks_for(table, F.col("fields"))
        reason = F.when(F.col("table_name") == table, r).otherwise(reason)
        column = F.when(F.col("table_name") == table, c).otherwise(column)
    return data.select("file_name", "arrived_at", "table_name", "line_no", "fields",
                       reason.alias("reason"), column.alias("column_name"), *(["line"] if keep_line else []))


def delivery_status(landing: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """One row per delivery: table_name, status ('loaded' or 'rejected'), data_rows, bad_lines."""
    if checked is None:
        checked = checked_lines(landing)
    per_delivery = landing.groupBy(*DELIVERY).agg(F.min("table_name").alias("table_name"))
    counts = checked.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count(F.col("reason")).alias("bad_lines"),
    )
    joined = per_delivery.join(counts, DELIVERY, "left")
    return joined.select(
        *DELIVERY, "table_name",
        F.when(F.coalesce(F.col("bad_lines"), F.lit(0)) > 0, F.lit("rejected")).otherwise(F.lit("loaded"))
        .alias("status"),
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
    )


def accepted_rows(checked: DataFrame, status: DataFrame, table: str) -> DataFrame:
    """Typed rows of accepted deliveries of ``table``: file_name, arrived_at, line_no, then its columns."""
    schema = STAR_SCHEMA[table]
    loaded = status.where((F.col("status") == "loaded") & (F.col("table_name") == table)).select(
        *[F.col(c).alias(f"s_{c}") for c in DELIVERY])
    lines = checked.where(F.col("table_name") == table)
    loaded = broadcast_if_small(loaded)
    cond = reduce(lambda a, b: a & b, [lines[c] == loaded[f"s_{c}"] for c in DELIVERY])
    kept = lines.join(loaded, cond, "left_semi")
    return kept.select(
        *DELIVERY, "line_no",
        *[_typed(F.col("fields")[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
    )


def as_timestamp(col: str = "arrived_at") -> Column:
    """A zone-less delivery time as ``TIMESTAMP`` showing the same wall-clock time."""
    return F.col(col).cast("timestamp").alias(col)
