import pandas as pd
import pytest
from pyspark.sql import functions as F

from contrail.plans import loads
from contrail.sources.table_store import TableStore
from contrail.sources.tables import StarTables, read_landing
from tests import csv_reference as ref
from tests.oracle import _norm, assert_matches_sql

FOLDERS = ["sf001", "odd"]


def _landing(folder):
    return pd.read_parquet(f"{folder}/landing_csv.parquet")


def _ts(v):
    return v.replace(tzinfo=None) if hasattr(v, "replace") else v


@pytest.mark.parametrize("which", FOLDERS)
def test_load_status_matches_python_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {k: ("rejected" if d["bad"] else "loaded", len(d["lines"]), len(d["bad"]), d["table"])
            for k, d in ref.deliveries(_landing(folder)).items()}
    got = {(r.file_name, _ts(r.arrived_at)): (r.status, r.data_rows, r.bad_lines, r.table_name)
           for r in loads.run_star_schema_csv_load(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_quarantine_matches_python_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    want = sorted((k[0], k[1], no, reason, col) for k, d in ref.deliveries(_landing(folder)).items()
                  for no, reason, col in d["bad"])
    got = sorted((r.file_name, _ts(r.arrived_at), r.line_no, r.reason, r.column_name)
                 for r in loads.run_csv_line_quarantine(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_fact_flight_scan_and_append(spark, request, which):
    folder = request.getfixturevalue(which)
    accepted = [(k, no, line) for k, d in ref.deliveries(_landing(folder)).items()
                if d["table"] == "fact_flight" and not d["bad"] for no, line in d["lines"]]
    want = sorted(tuple(_norm(v) for v in (k[0], k[1], no) + ref.typed("fact_flight", line))
                  for k, no, line in accepted)
    got = sorted(tuple(_norm(v) for v in (r[0], _ts(r[1])) + tuple(r[2:]))
                 for r in loads.run_fact_flight_delivery_scan(spark, folder).collect())
    assert got == want
    appended = loads.run_fact_flight_append(spark, folder)
    assert appended.count() == StarTables(spark, folder).fact_flight.count() + len(accepted)


def test_loading_twice_applies_each_delivery_once(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    loads.link_tables(store, sf001, ("fact_flight",))
    landing = read_landing(spark, sf001)
    loads.load_deliveries(store, landing, tables=("fact_flight",))
    once = store.read("fact_flight").count()
    loads.load_deliveries(store, landing, tables=("fact_flight",))
    assert store.read("fact_flight").count() == once


def _expected_upsert(folder, table, key):
    base = pd.read_parquet(f"{folder}/{table}.parquet")
    cands = []
    for k, d in ref.deliveries(_landing(folder)).items():
        if d["table"] == table and not d["bad"]:
            for no, line in d["lines"]:
                cands.append((k[1], no, ref.typed(table, line)))
    cols = list(base.columns)
    ki = cols.index(key)
    latest = {}
    for arrived, no, row in cands:
        if row[ki] is not None and (row[ki] not in latest or (arrived, no) > latest[row[ki]][0]):
            latest[row[ki]] = ((arrived, no), row)
    kept = [tuple(_norm(v) for v in r) for r in base.astype(object).itertuples(index=False, name=None)
            if _norm(r[ki]) is None or _norm(r[ki]) not in latest]
    rows = kept + [tuple(_norm(v) for v in r) for _, r in latest.values()]
    rows += [tuple(_norm(v) for v in r) for _, _, r in cands if r[ki] is None]
    return rows


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("which", FOLDERS)
@pytest.mark.parametrize("table,key,run", [
    ("dim_customer", "customer_key", loads.run_dim_customer_upsert),
    ("dim_flight", "flight_key", loads.run_dim_flight_upsert),
])
def test_upserts(spark, request, which, table, key, run):
    folder = request.getfixturevalue(which)
    want = sorted(_expected_upsert(folder, table, key), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in run(spark, folder).collect()), key=_key)
    assert got == want


def test_upsert_rerun_changes_nothing(spark, odd, scratch_dir):
    store = TableStore(spark, scratch_dir)
    loads.link_tables(store, odd, ("dim_customer",))
    landing = read_landing(spark, odd)
    first = loads.upsert_deliveries(store, landing, "dim_customer", "customer_key")
    n = first.count()
    second = loads.upsert_deliveries(store, landing, "dim_customer", "customer_key")
    assert second.count() == n and second.exceptAll(first).count() == 0


@pytest.mark.parametrize("which", FOLDERS)
def test_customer_history(spark, request, which):
    folder = request.getfixturevalue(which)
    per_key = {}
    for k, d in sorted(ref.deliveries(_landing(folder)).items(), key=lambda kv: kv[0][1]):
        if d["table"] == "dim_customer" and not d["bad"]:
            for no, line in d["lines"]:
                row = ref.typed("dim_customer", line)
                if row[0] is not None:
                    per_key.setdefault(row[0], []).append((k[1], no, row))
    want = []
    for key, rows in per_key.items():
        rows.sort(key=lambda r: (r[0], r[1]))
        versions = []
        for arrived, _, row in rows:
            if not versions or versions[-1][1] != row:
                versions.append((arrived, row))
        for i, (arrived, row) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            want.append(tuple(_norm(v) for v in row) + (arrived, nxt, nxt is None))
    got = [tuple(_norm(v) for v in r[:11]) + (_ts(r[11]), _ts(r[12]) if r[12] else None, r[13])
           for r in loads.run_customer_history_scd2(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_history_merge_in_two_batches_equals_one(spark, odd, scratch_dir):
    landing = read_landing(spark, odd).where(F.col("table_name") == "dim_customer")
    times = sorted({r.arrived_at for r in landing.select("arrived_at").distinct().collect()})
    cut = times[len(times) // 2]
    two = TableStore(spark, scratch_dir + "/two")
    loads.merge_customer_history(two, landing.where(F.col("arrived_at") < cut))
    merged = loads.merge_customer_history(two, landing)
    one = loads.merge_customer_history(TableStore(spark, scratch_dir + "/one"), landing)
    assert merged.exceptAll(one).count() == 0 and one.exceptAll(merged).count() == 0


@pytest.mark.parametrize("which", FOLDERS)
def test_incremental_equals_full_recompute(spark, request, which):
    from contrail.plans.delays import airport_performance

    folder = request.getfixturevalue(which)
    t = StarTables(spark, folder)
    got = loads.run_incremental_airport_performance(spark, folder)
    scanned = loads.scan_accepted(read_landing(spark, folder), "fact_flight").drop("file_name", "arrived_at", "line_no")
    full = airport_performance(t.fact_flight.unionByName(scanned), t.dim_flight, t.dim_airport)
    from tests.oracle import assert_same_rows

    assert_same_rows(got, full.toPandas())


@pytest.mark.parametrize("which", FOLDERS)
def test_late_and_repeated_reports(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(loads.run_late_delivery_report(spark, folder), folder, loads.LATE_DELIVERY_REPORT_SQL)
    assert_matches_sql(loads.run_repeated_delivery_report(spark, folder), folder,
                       loads.REPEATED_DELIVERY_REPORT_SQL)


def test_folding_in_steps_and_again_changes_nothing(spark, odd, scratch_dir):
    from contrail.plans.delays import airport_performance
    from tests.oracle import assert_same_rows

    t = StarTables(spark, odd)
    landing = read_landing(spark, odd)
    times = sorted({r.arrived_at for r in landing.where(F.col("table_name") == "fact_flight")
                    .select("arrived_at").distinct().collect()})
    store = TableStore(spark, scratch_dir)
    loads.fold_deliveries(store, t, landing.where(F.col("arrived_at") < times[len(times) // 2]),
                          deliveries_per_fold=1)
    loads.fold_deliveries(store, t, landing, deliveries_per_fold=2)
    again = loads.fold_deliveries(store, t, landing)
    scanned = loads.scan_accepted(landing, "fact_flight").drop("file_name", "arrived_at", "line_no")
    full = airport_performance(t.fact_flight.unionByName(scanned), t.dim_flight, t.dim_airport)
    assert_same_rows(again, full.toPandas())


def test_a_second_fold_parses_only_new_deliveries(spark, odd, scratch_dir, monkeypatch):
    t = StarTables(spark, odd)
    landing = read_landing(spark, odd).where(F.col("table_name") == "fact_flight")
    newest = landing.agg(F.max("arrived_at")).first()[0]
    parsed = []
    plain = loads.scan_accepted
    monkeypatch.setattr(loads, "scan_accepted", lambda lines, table: parsed.append(lines.count()) or plain(lines, table))
    store = TableStore(spark, scratch_dir)
    loads.fold_deliveries(store, t, landing.where(F.col("arrived_at") < newest))
    loads.fold_deliveries(store, t, landing)
    loads.fold_deliveries(store, t, landing)
    new = landing.where(F.col("arrived_at") == newest).count()
    assert parsed == [landing.count() - new, new, 0]
