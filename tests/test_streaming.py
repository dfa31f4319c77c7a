import os

import pyarrow.parquet as pq
import pytest

from contrail.plans.delays import airport_performance
from contrail.plans.loads import link_tables, load_deliveries, run_star_schema_csv_load
from contrail.schema import DELIVERED_TABLES
from contrail.sources.table_store import TableStore
from contrail.sources.tables import StarTables, read_landing
from contrail.streaming import airport_performance as sap
from contrail.streaming import bookings_per_day as sbd
from contrail.streaming import delivery_ingest as sdi
from contrail.streaming.common import run_to_completion
from tests.oracle import assert_matches_sql, assert_same_rows


def _split(src: str, out_dir: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files in arrival order; returns the file paths."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by([(sort_by, "ascending")])
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # A file source takes files oldest first; give each file its own second.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _move_in(paths, live_dir):
    os.makedirs(live_dir, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(live_dir, os.path.basename(p)))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_streaming_airport_performance_with_restart(spark, request, which, scratch_dir):
    folder = request.getfixturevalue(which)
    files = _split(f"{folder}/fact_flight.parquet", f"{scratch_dir}/all", 6)
    live = f"{scratch_dir}/live"
    tables = StarTables(spark, folder)
    store = TableStore(spark, f"{scratch_dir}/store")
    _move_in(files[:3], live)
    run_to_completion(sap.start(spark, live, tables, store, f"{scratch_dir}/cp", max_files_per_trigger=1))
    _move_in(files[3:], live)
    run_to_completion(sap.start(spark, live, tables, store, f"{scratch_dir}/cp", max_files_per_trigger=2))
    want = airport_performance(tables.fact_flight, tables.dim_flight, tables.dim_airport)
    assert_same_rows(sap.current_metrics(store), want.toPandas())


def test_streaming_airport_performance_runner(spark, sf001):
    from contrail.plans.delays import AIRPORT_PERFORMANCE_SQL

    assert_matches_sql(sap.run_streaming_airport_performance(spark, sf001), sf001, AIRPORT_PERFORMANCE_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_streaming_bookings_per_day_with_restart(spark, request, which, scratch_dir):
    folder = request.getfixturevalue(which)
    files = _split(f"{folder}/fact_booking.parquet", f"{scratch_dir}/all", 5)
    live = f"{scratch_dir}/live"
    store = TableStore(spark, f"{scratch_dir}/store")
    _move_in(files[:2], live)
    run_to_completion(sbd.start(spark, live, store, f"{scratch_dir}/cp", max_files_per_trigger=1))
    _move_in(files[2:], live)
    run_to_completion(sbd.start(spark, live, store, f"{scratch_dir}/cp", max_files_per_trigger=1))
    assert_matches_sql(store.read(sbd.PER_DAY), folder, sbd.BOOKINGS_PER_DAY_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_streaming_ingest_equals_batch_load(spark, request, which, scratch_dir):
    folder = request.getfixturevalue(which)
    # Small files split deliveries across micro-batches.
    files = _split(f"{folder}/landing_csv.parquet", f"{scratch_dir}/all", 12, sort_by="arrived_at")
    live = f"{scratch_dir}/live"
    store = TableStore(spark, f"{scratch_dir}/store")
    link_tables(store, folder, DELIVERED_TABLES)
    _move_in(files[:5], live)
    run_to_completion(sdi.start(spark, live, store, f"{scratch_dir}/cp", max_files_per_trigger=1))
    _move_in(files[5:], live)
    run_to_completion(sdi.start(spark, live, store, f"{scratch_dir}/cp", max_files_per_trigger=1))
    sdi.flush(store, spark)
    got = sdi.delivery_log(store)
    want = run_star_schema_csv_load(spark, folder)
    assert_same_rows(got, want.toPandas())
    batch_store = TableStore(spark, f"{scratch_dir}/batch")
    link_tables(batch_store, folder, DELIVERED_TABLES)
    load_deliveries(batch_store, read_landing(spark, folder))
    for table in DELIVERED_TABLES:
        a, b = store.read(table), batch_store.read(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_streaming_restarts_after_the_broadcast_limit_changes(spark, request, which, scratch_dir):
    """The flight dimension is broadcast before the restart and too large for it afterwards."""
    folder = request.getfixturevalue(which)
    files = _split(f"{folder}/fact_flight.parquet", f"{scratch_dir}/all", 5)
    live = f"{scratch_dir}/live"
    tables = StarTables(spark, folder)
    store = TableStore(spark, f"{scratch_dir}/store")
    _move_in(files[:2], live)
    run_to_completion(sap.start(spark, live, tables, store, f"{scratch_dir}/cp", max_files_per_trigger=1))
    _move_in(files[2:], live)
    spark.conf.set("contrail.broadcast.maxBytes", "1")
    try:
        run_to_completion(sap.start(spark, live, tables, store, f"{scratch_dir}/cp", max_files_per_trigger=1))
    finally:
        spark.conf.unset("contrail.broadcast.maxBytes")
    want = airport_performance(tables.fact_flight, tables.dim_flight, tables.dim_airport)
    assert_same_rows(sap.current_metrics(store), want.toPandas())


def test_streaming_ingest_tolerates_out_of_order_files_with_lateness(spark, sf001, scratch_dir):
    from datetime import timedelta

    files = _split(f"{sf001}/landing_csv.parquet", f"{scratch_dir}/all", 8, sort_by="arrived_at")
    # Hand the files over pairwise swapped, so later lines arrive before earlier ones.
    for i, path in enumerate(files):
        j = i + 1 if i % 2 == 0 else i - 1
        os.utime(path, (1_700_000_000 + j, 1_700_000_000 + j))
    live = f"{scratch_dir}/live"
    store = TableStore(spark, f"{scratch_dir}/store")
    link_tables(store, sf001, DELIVERED_TABLES)
    _move_in(files, live)
    run_to_completion(sdi.start(spark, live, store, f"{scratch_dir}/cp", max_files_per_trigger=1,
                                lateness=timedelta(days=400)))
    sdi.flush(store, spark)
    assert_same_rows(sdi.delivery_log(store), run_star_schema_csv_load(spark, sf001).toPandas())


def test_streaming_ingest_accounts_for_late_lines(spark, sf001, scratch_dir):
    """Files in another order bring lines of deliveries that were judged already."""
    files = _split(f"{sf001}/landing_csv.parquet", f"{scratch_dir}/all", 4, sort_by="arrived_at")
    for i, path in enumerate(files):
        os.utime(path, (1_700_000_000 + (i ^ 1), 1_700_000_000 + (i ^ 1)))
    store = TableStore(spark, f"{scratch_dir}/store")
    link_tables(store, sf001, DELIVERED_TABLES)
    _move_in(files, f"{scratch_dir}/live")
    run_to_completion(sdi.start(spark, f"{scratch_dir}/live", store, f"{scratch_dir}/cp", max_files_per_trigger=1))
    sdi.flush(store, spark)
    judged = sdi.delivery_log(store).agg({"data_rows": "sum"}).first()[0]
    late = store.read(sdi.LATE).where("line_no > 1").count()
    assert late > 0
    assert judged + late == read_landing(spark, sf001).where("line_no > 1").count()
