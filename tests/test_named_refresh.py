"""The delay refresh on catalog tables with qualified names."""

import uuid

import pytest
from pyspark.sql.readwriter import DataFrameReader

from contrail.plans import delays, refresh
from contrail.plans.flight_reports import route_performance
from contrail.sources.tables import NamedTables, StarTables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(refresh.run_named_table_refresh(spark, folder), folder, delays.AIRPORT_PERFORMANCE_SQL)


def test_tables_of_several_formats_and_a_second_run(spark, odd, monkeypatch):
    namespace, folder = f"named_{uuid.uuid4().hex[:8]}", StarTables(spark, odd)
    spark.sql(f"CREATE NAMESPACE {namespace}")
    for name, kind in (("fact_flight", "orc"), ("dim_flight", "json"), ("dim_airport", "parquet")):
        folder.table(name).write.format(kind).saveAsTable(f"{namespace}.{name}")
    given = []
    options = DataFrameReader.options
    monkeypatch.setattr(DataFrameReader, "options", lambda self, **kw: given.append(kw) or options(self, **kw))

    def run() -> dict:
        result = refresh.named_refresh(spark, namespace, "_test", {"mergeSchema": "false"}, {"compression": "zlib"}, "orc")
        assert_matches_sql(result, odd, delays.AIRPORT_PERFORMANCE_SQL)
        return {t: spark.table(f"{namespace}.{t}").collect() for t in refresh.step_tables("_test")}

    first, second = run(), run()
    assert {t: sorted(map(repr, rows)) for t, rows in first.items()} == {t: sorted(map(repr, rows)) for t, rows in second.items()}
    assert given and all(kw == {"mergeSchema": "false"} for kw in given)
    for table in refresh.step_tables("_test"):
        assert any(".zlib.orc" in path for path in spark.table(f"{namespace}.{table}").inputFiles())


def test_any_report_reads_named_tables(spark, sf0001):
    namespace = f"named_{uuid.uuid4().hex[:8]}"
    refresh.register_folder(spark, sf0001, ["fact_flight", "dim_flight"], database=namespace)
    named, folder = NamedTables(spark, namespace), StarTables(spark, sf0001)
    a, b = (route_performance(t.fact_flight, t.dim_flight) for t in (named, folder))
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
