"""Loading CSV deliveries into the star schema, and the jobs that build on it.

- ``load_deliveries``: append accepted deliveries to their tables, exactly once;
- ``quarantine_lines``: the bad lines with their reason, for repair;
- ``upsert_deliveries``: merge dimension deliveries, the latest version winning;
- ``merge_customer_history``: versioned (type 2) customer history;
- ``fold_deliveries``: per-airport running totals updated one delivery at a time;
- ``repeated_deliveries`` and ``late_deliveries``: delivery-level reports.

Every write goes through a ``TableStore``, so a failed run leaves the previous
tables readable, and each job records what it applied so that a rerun on the
same deliveries changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small
from contrail.plans.delays import departure_measures
from contrail.schema import DELIVERED_TABLES, STAR_SCHEMA
from contrail.sources.deliveries import (
    DELIVERY,
    accepted_rows,
    as_timestamp,
    checked_lines,
    delivery_status,
)
from contrail.sources.table_store import TableStore, fresh_run_root
from contrail.sources.tables import StarTables, read_landing

LOAD_LOG = "deliveries.load_log"


def _delivery_cond(left: DataFrame, right: DataFrame, prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[c] == right[f"{prefix}{c}"] for c in DELIVERY])


def _fingerprint(deliveries: DataFrame) -> str:
    """Deterministic name for a set of deliveries (order-independent hash and count)."""
    row = deliveries.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*DELIVERY).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}-{str(row['h'] or 0).replace('-', 'm')}"


def _unapplied(landing: DataFrame, store: TableStore, log: str) -> DataFrame:
    """Lines of deliveries not yet recorded in ``log``."""
    if not store.exists(log):
        return landing
    done = broadcast_if_small(store.read(log).select(*[F.col(c).alias(f"l_{c}") for c in DELIVERY]))
    return landing.join(done, _delivery_cond(landing, done, "l_"), "left_anti")


def _record(store: TableStore, log: str, applied: DataFrame, tag: str) -> DataFrame:
    if store.exists(log):
        store.append(log, applied, tag=tag)
    else:
        store.replace(log, applied, tag=tag)
    return applied


def _apply_new(store: TableStore, landing: DataFrame, log: str, job: str,
               write: Callable[[DataFrame, DataFrame, str], None],
               is_written: Callable[[str], Column]) -> list[DataFrame]:
    """Apply every delivery that ``log`` lacks, once, also after a stop at any point; returns what was logged.

    An attempt stores its deliveries under a new name before ``write`` adds any data.  Each write is
    atomic and carries that name, so after a stop ``is_written`` tells which of those deliveries are
    already in their tables.  They are logged first.  The others changed nothing, so they count as new,
    whichever of them the next run is given.
    """
    attempt, logged = f"deliveries.attempt_{job}", []
    last = store.read(attempt) if store.exists(attempt) else None
    name = last.first()["attempt"] if last is not None else None
    if name and not (store.exists(log) and store.has_tag(log, name)):
        logged.append(_record(store, log, last.where(is_written(name)).drop("attempt"), name))
    new = _unapplied(landing, store, log)
    if new.isEmpty():
        return logged
    name = f"{job}-{uuid.uuid4().hex[:12]}"
    checked = store.replace(f"deliveries.checked_{job}", checked_lines(new))
    status = store.replace(attempt, delivery_status(new, checked).withColumn("attempt", F.lit(name))).drop("attempt")
    write(checked, status, name)
    return [*logged, _record(store, log, status, name)]


# ---------------------------------------------------------------- append loads

def load_deliveries(store: TableStore, landing: DataFrame,
                    tables: tuple[str, ...] = DELIVERED_TABLES) -> DataFrame:
    """Append accepted deliveries of ``tables`` to their stored tables; returns per-delivery status.

    Deliveries already in the load log are skipped, so each delivery affects the
    tables once.  A rejected delivery adds nothing.  Each table receives one
    append with the accepted rows of all new deliveries, in the order in which they arrived.
    """
    def write(checked: DataFrame, status: DataFrame, name: str) -> None:
        for table in tables:
            rows = accepted_rows(checked, status, table).orderBy("arrived_at", "file_name", "line_no")
            store.append(table, rows.drop(*DELIVERY, "line_no"), tag=name)

    def is_written(name: str) -> Column:
        return F.col("table_name").isin([t for t in DELIVERED_TABLES if store.has_tag(t, name)])

    loaded = _apply_new(store, landing.where(F.col("table_name").isin(*tables)), LOAD_LOG, "load", write, is_written)
    if loaded:
        return reduce(DataFrame.unionByName, loaded)
    nothing = delivery_status(landing.limit(0))
    if not store.exists(LOAD_LOG):
        store.replace(LOAD_LOG, nothing)
    return nothing


def link_tables(store: TableStore, folder: str, tables: tuple[str, ...]) -> None:
    """Start stored tables from existing ``<folder>/<table>.parquet`` files, without copying."""
    for table in tables:
        store.link(table, [f"{folder.rstrip('/')}/{table}.parquet"], tag="initial")


def quarantine_lines(landing: DataFrame) -> DataFrame:
    """Every bad data line with the first failing check and its text, for repair."""
    bad = checked_lines(landing, keep_line=True).where(F.col("reason").isNotNull())
    return bad.select("file_name", "arrived_at", "line_no", "reason", "column_name", "line")


def scan_accepted(landing: DataFrame, table: str) -> DataFrame:
    """Typed rows of accepted deliveries of one table, with their file, arrival and line number."""
    lines = landing.where(F.col("table_name") == table)
    checked = checked_lines(lines)
    return accepted_rows(checked, delivery_status(lines, checked), table)


# ---------------------------------------------------------------- dimension upserts

def _latest_per_key(candidates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """For each non-NULL key, the candidate with the latest arrival, then the highest line number.

    The file name (then the values) only break ties between deliveries that arrived at the same time.
    """
    best = candidates.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct("arrived_at", "line_no", "file_name", *[F.col(c).alias(f"v_{c}") for c in columns]))
        .alias("b"))
    return best.select(*[F.col(f"b.v_{c}").alias(c) for c in columns])


def upsert_deliveries(store: TableStore, landing: DataFrame, table: str, key: str) -> DataFrame:
    """Merge accepted deliveries of ``table`` into it: per key, the latest delivered row replaces all rows.

    Candidates with a NULL key are appended; other stored rows stay as they are.
    Deliveries already merged (recorded in the table's merge log) are skipped.
    """
    def write(checked: DataFrame, status: DataFrame, name: str) -> None:
        candidates = store.replace(f"deliveries.candidates_{table}", accepted_rows(checked, status, table))
        columns = STAR_SCHEMA[table].fieldNames()
        winners = _latest_per_key(candidates, key, columns)
        keys = broadcast_if_small(winners.select(F.col(key).alias("w_key")))
        existing = store.read(table)
        kept = existing.join(keys, existing[key] == keys["w_key"], "left_anti")
        merged = kept.unionByName(winners).unionByName(candidates.where(F.col(key).isNull()).select(*columns))
        store.replace(table, merged, tag=name)

    _apply_new(store, landing.where(F.col("table_name") == table), f"deliveries.merged_{table}", f"merge_{table}",
               write, lambda name: F.lit(store.has_tag(table, name)))
    return store.read(table)


# ---------------------------------------------------------------- customer history (type 2)

HISTORY_COLUMNS = STAR_SCHEMA["dim_customer"].fieldNames()


def customer_versions(rows: DataFrame) -> DataFrame:
    """Versions from rows ordered per key by (arrived_at, line_no, file_name); a row equal to the previous one is no version.

    The file name only breaks ties between deliveries that arrived at the same time, so the
    order, and with it the versions, never depends on how rows happen to be partitioned.
    """
    order = Window.partitionBy("customer_key").orderBy("arrived_at", "line_no", "file_name")
    same_as_prev = reduce(lambda a, b: a & b, [
        F.col(c).eqNullSafe(F.lag(c).over(order)) for c in HISTORY_COLUMNS
    ])
    first = F.row_number().over(order) == 1
    versions = rows.where(F.col("customer_key").isNotNull()).withColumn(
        "is_version", first | ~same_as_prev).where("is_version")
    nxt = Window.partitionBy("customer_key").orderBy("arrived_at", "line_no", "file_name")
    return versions.select(
        *HISTORY_COLUMNS,
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(nxt).alias("valid_to"),
        "line_no", "file_name",
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_customer_history(store: TableStore, landing: DataFrame, history: str = "dim_customer_history") -> DataFrame:
    """Merge new accepted customer deliveries into the stored history; returns it read back.

    Only keys with new rows are recomputed: their stored versions (as rows at
    their ``valid_from``) and the new rows are ordered again, which closes the
    previous current version when a change arrives.
    """
    landing = landing.where(F.col("table_name") == "dim_customer")
    _apply_new(store, landing, "deliveries.merged_dim_customer_history", "merge_history",
               lambda checked, status, name: _merge_history(store, checked, status, name, history),
               lambda name: F.lit(store.has_tag(history, name)))
    if not store.exists(history):
        nothing = landing.limit(0)
        _merge_history(store, checked_lines(nothing), delivery_status(nothing), "empty", history)
    return store.read(history)


def _merge_history(store: TableStore, checked: DataFrame, status: DataFrame, name: str, history: str) -> None:
    new_rows = accepted_rows(checked, status, "dim_customer").where(F.col("customer_key").isNotNull()).select(
        *HISTORY_COLUMNS, "arrived_at", "line_no", "file_name")
    if store.exists(history):
        old = store.read(history)
        touched = broadcast_if_small(new_rows.select(F.col("customer_key").alias("t_key")).distinct())
        affected = old.join(touched, old["customer_key"] == touched["t_key"], "left_semi")
        untouched = old.join(touched, old["customer_key"] == touched["t_key"], "left_anti")
        replay = affected.select(*HISTORY_COLUMNS, F.col("valid_from").alias("arrived_at"),
                                 "line_no", "file_name")
        merged = untouched.unionByName(customer_versions(replay.unionByName(new_rows)))
    else:
        merged = customer_versions(new_rows)
    store.replace(history, merged, tag=name)


# ---------------------------------------------------------------- running totals

TOTALS = "airport_delay_totals"


def airport_sums(facts: DataFrame, dim_flight: DataFrame, dim_airport: DataFrame) -> DataFrame:
    joined = departure_measures(facts, dim_flight, dim_airport)
    return joined.groupBy("airport_name").agg(
        F.sum("rows").cast("bigint").alias("flight_rows"),
        F.sum("delay_sum").cast("bigint").alias("delay_sum"),
        F.sum("on_time_rows").cast("bigint").alias("on_time_rows"),
    )


def add_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    a, b = old.alias("a"), new.alias("b")
    both = a.join(b, F.col("a.airport_name").eqNullSafe(F.col("b.airport_name")), "full_outer")
    return both.select(
        F.coalesce(F.col("a.airport_name"), F.col("b.airport_name")).alias("airport_name"),
        *[(F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).cast("bigint").alias(c)
          for c in ("flight_rows", "delay_sum", "on_time_rows")],
    )


def _totals_rows(sums: DataFrame) -> DataFrame:
    return sums.select(F.lit("total").alias("kind"), "airport_name", "flight_rows", "delay_sum", "on_time_rows",
                       F.lit(None).cast("string").alias("file_name"),
                       F.lit(None).cast("timestamp_ntz").alias("arrived_at"))


def _applied_rows(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(F.lit("applied").alias("kind"), F.lit(None).cast("string").alias("airport_name"),
                             *[F.lit(None).cast("bigint").alias(c) for c in ("flight_rows", "delay_sum", "on_time_rows")],
                             "file_name", "arrived_at")


def fold_deliveries(store: TableStore, tables: StarTables, landing: DataFrame,
                    deliveries_per_fold: int | None = None) -> DataFrame:
    """Keep per-airport-name sums current by folding accepted fact_flight deliveries into them.

    The stored table holds the running sums and the list of deliveries already
    folded, so one atomic replace updates both: a stopped run resumes without
    double counting and a rerun on the same deliveries changes nothing.  The
    first run sums the stored facts.  Pending deliveries are folded in
    ``arrived_at`` order, ``deliveries_per_fold`` at a time (all at once by
    default; 1 folds them one by one).  Only their lines are parsed; rejected ones
    add nothing and are listed too.  Returns the means.
    """
    if not store.exists(TOTALS):
        initial = airport_sums(tables.fact_flight, tables.dim_flight, tables.dim_airport)
        store.replace(TOTALS, _totals_rows(initial).unionByName(_applied_rows(
            landing.select(*DELIVERY).limit(0))), tag="initial")

    def not_applied(frame: DataFrame) -> DataFrame:
        applied = store.read(TOTALS).where(F.col("kind") == "applied").select(*[F.col(c).alias(f"a_{c}") for c in DELIVERY])
        return frame.join(broadcast_if_small(applied), _delivery_cond(frame, applied, "a_"), "left_anti")

    lines = not_applied(landing.where(F.col("table_name") == "fact_flight"))
    waiting = store.replace("deliveries.fold_waiting", lines.select(*DELIVERY).distinct())
    rows = store.replace("deliveries.fact_flight_accepted", scan_accepted(lines, "fact_flight"))
    while True:
        current = store.read(TOTALS)
        order = not_applied(waiting).orderBy("arrived_at", "file_name")
        chunk = order.limit(deliveries_per_fold) if deliveries_per_fold else order
        chunk = store.replace("deliveries.fold_chunk", chunk)
        if chunk.isEmpty():
            break
        chosen = broadcast_if_small(chunk.select(*[F.col(c).alias(f"c_{c}") for c in DELIVERY]))
        picked = rows.join(chosen, _delivery_cond(rows, chosen, "c_"), "left_semi")
        old_sums = current.where(F.col("kind") == "total").drop("kind", *DELIVERY)
        new_sums = add_totals(old_sums, airport_sums(picked.drop(*DELIVERY, "line_no"), tables.dim_flight,
                                                       tables.dim_airport))
        store.replace(TOTALS, _totals_rows(new_sums).unionByName(
            current.where(F.col("kind") == "applied")).unionByName(_applied_rows(chunk)),
            tag=f"fold-{_fingerprint(chunk)}")
    totals = store.read(TOTALS).where(F.col("kind") == "total")
    return totals.select(
        "airport_name",
        (F.col("delay_sum") / F.col("flight_rows")).cast("double").alias("average_total_delay"),
        (F.col("on_time_rows") / F.col("flight_rows")).cast("double").alias("on_time_percentage"),
    )


# ---------------------------------------------------------------- delivery reports

def _content_fingerprints(landing: DataFrame) -> DataFrame:
    """Per delivery: line count and two independent order-sensitive hash sums of its lines."""
    return landing.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("line", "line_no").cast("decimal(38,0)")).alias("h2"),
    )


def repeated_deliveries(landing: DataFrame) -> DataFrame:
    """Deliveries whose lines equal those of an earlier delivery, with the earliest such delivery.

    Candidates are found by content fingerprint, then confirmed line by line, so
    the comparison is exact.
    """
    fp = _content_fingerprints(landing)
    first_w = Window.partitionBy("lines", "h1", "h2")
    ranked = fp.withColumn("first", F.min(F.struct("arrived_at", "file_name")).over(first_w))
    cand = ranked.where(F.col("arrived_at") > F.col("first.arrived_at")).select(
        *DELIVERY, F.col("first.file_name").alias("first_file_name"),
        F.col("first.arrived_at").alias("first_arrived_at"), "lines")
    a = landing.select(*DELIVERY, "line_no", "line")
    b = landing.select(F.col("file_name").alias("first_file_name"), F.col("arrived_at").alias("first_arrived_at"),
                       "line_no", F.col("line").alias("b_line"))
    pairs = cand.join(a, DELIVERY).join(b, ["first_file_name", "first_arrived_at", "line_no"])
    same = pairs.groupBy(*DELIVERY, "first_file_name", "first_arrived_at", "lines").agg(
        F.count(F.when(F.col("line") == F.col("b_line"), F.lit(1))).alias("equal_lines"))
    confirmed = same.where(F.col("equal_lines") == F.col("lines"))
    return confirmed.select(
        "file_name", as_timestamp("arrived_at"), "first_file_name", as_timestamp("first_arrived_at"),
        (F.col("file_name") == F.col("first_file_name")).alias("same_name"),
    )


def late_deliveries(landing: DataFrame) -> DataFrame:
    """Per delivery: the date in its file name, the days until it arrived, and whether that is late."""
    per = landing.groupBy(*DELIVERY).agg(F.min("table_name").alias("table_name"),
                                         F.count(F.lit(1)).cast("bigint").alias("lines"))
    file_date = F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    per = per.withColumn("file_date", F.when(file_date != "", file_date).try_cast("date"))
    per = per.withColumn("lag_days", F.datediff(F.to_date("arrived_at"), F.col("file_date")).cast("int"))
    return per.select("file_name", as_timestamp("arrived_at"), "table_name", "file_date", "lag_days", "lines",
                      (F.col("lag_days") > 1).alias("is_late"))


# ---------------------------------------------------------------- runners over a table folder

def _status_out(status: DataFrame) -> DataFrame:
    return status.select("file_name", as_timestamp("arrived_at"), "table_name", "status", "data_rows", "bad_lines")


def run_star_schema_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "star_schema_csv_load"))
    link_tables(store, folder, DELIVERED_TABLES)
    load_deliveries(store, read_landing(spark, folder))
    return _status_out(store.read(LOAD_LOG))


def run_csv_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "csv_line_quarantine"))
    stored = store.replace("deliveries.quarantine", quarantine_lines(read_landing(spark, folder)))
    return stored.select("file_name", as_timestamp("arrived_at"), "line_no", "reason", "column_name")


def run_fact_flight_delivery_scan(spark: SparkSession, folder: str) -> DataFrame:
    rows = scan_accepted(read_landing(spark, folder), "fact_flight")
    return rows.select("file_name", as_timestamp("arrived_at"), *rows.columns[2:])


def run_fact_flight_append(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "fact_flight_append"))
    link_tables(store, folder, ("fact_flight",))
    load_deliveries(store, read_landing(spark, folder), tables=("fact_flight",))
    return store.read("fact_flight")


def run_dim_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "dim_customer_upsert"))
    link_tables(store, folder, ("dim_customer",))
    return upsert_deliveries(store, read_landing(spark, folder), "dim_customer", "customer_key")


def run_dim_flight_upsert(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "dim_flight_upsert"))
    link_tables(store, folder, ("dim_flight",))
    return upsert_deliveries(store, read_landing(spark, folder), "dim_flight", "flight_key")


def run_customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "customer_history_scd2"))
    history = merge_customer_history(store, read_landing(spark, folder))
    return history.select(*HISTORY_COLUMNS, as_timestamp("valid_from"), as_timestamp("valid_to"), "is_current")


def run_incremental_airport_performance(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, fresh_run_root(spark, "incremental_airport_performance"))
    return fold_deliveries(store, StarTables(spark, folder), read_landing(spark, folder))


def run_repeated_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_deliveries(read_landing(spark, folder))


def run_late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_deliveries(read_landing(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

LATE_DELIVERY_REPORT_SQL = """
SELECT file_name, arrived_at, table_name, file_date,
       CAST(date_diff('day', file_date, CAST(arrived_at AS DATE)) AS INTEGER) AS lag_days, lines,
       date_diff('day', file_date, CAST(arrived_at AS DATE)) > 1 AS is_late
FROM (SELECT file_name, arrived_at, min(table_name) AS table_name, COUNT(*) AS lines,
             TRY_CAST(NULLIF(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)
                 AS file_date
      FROM landing_csv GROUP BY file_name, arrived_at)
"""

REPEATED_DELIVERY_REPORT_SQL = """
WITH content AS (
    SELECT file_name, arrived_at, string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no)
               AS body
    FROM landing_csv GROUP BY file_name, arrived_at),
ranked AS (
    SELECT *, arg_min(file_name, (arrived_at, file_name)) OVER (PARTITION BY body) AS first_file_name,
           min(arrived_at) OVER (PARTITION BY body) AS first_arrived_at
    FROM content)
SELECT file_name, arrived_at, first_file_name, first_arrived_at, file_name = first_file_name AS same_name
FROM ranked
WHERE arrived_at > first_arrived_at
"""
