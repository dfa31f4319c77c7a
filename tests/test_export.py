import pytest

from contrail.plans import export
from contrail.schema import STAR_SCHEMA


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_table_round_trips(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = export.run_star_schema_csv_export(spark, folder).collect()
    assert len(rows) == 8
    for r in rows:
        assert r.same_rows, r
        assert r.rows_written == r.rows_read_back


def test_check_reads_only_the_exported_files(spark, odd):
    files = export.run_star_schema_csv_export(spark, odd).inputFiles()
    assert files and all(f.endswith(".csv") for f in files)


def test_empty_tables_and_narrower_types_round_trip(spark, scratch_dir):
    tables = {name: spark.createDataFrame([], schema) for name, schema in STAR_SCHEMA.items()}
    tables["dim_aircraft"] = spark.createDataFrame(
        [(1, "A", None, 3), (None, "", "B", None)], "aircraft_key int, aircraft_model string, manufacturer string, capacity int")
    found = {r.table_name: tuple(r)[1:] for r in export.export_star_schema(spark, tables, scratch_dir).collect()}
    assert found == {name: (0, 0, True) for name in STAR_SCHEMA} | {"dim_aircraft": (2, 2, True)}


@pytest.mark.parametrize("back,same", [
    ([(2, None, "x"), (1, "a", None), (1, "a", None)], True),
    ([(1, "a", None), (2, None, "x"), (2, None, "x")], False),  # another row repeated
    ([(1, "a", None), (1, "a", None), (2, "x", None)], False),  # NULL in another column
    ([(1, "a", None), (1, "a", ""), (2, None, "x")], False),
    ([(1, "a", None), (2, None, "x")], False),
], ids=["order", "repeats", "null-moved", "empty-string", "row-lost"])
def test_summary_tells_whether_rows_are_the_same(spark, back, same):
    written = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, None, "x")], "k long, s string, t string")
    totals = written.agg(*export.row_totals(written.schema)).first().asDict()
    read_back = spark.createDataFrame(back, written.schema)
    found = export.round_trip_summary("made_up", totals, read_back, written.schema).collect()
    assert list(map(tuple, found)) == [("made_up", 3, len(back), same)]


def test_empty_string_null_and_tricky_text_survive(spark, scratch_dir):
    import decimal

    from contrail.schema import DIM_AIRPORT
    from contrail.sources.csv_files import read_csv_folder, write_csv_folder

    # Made-up airport rows with padding, quotes, commas, an empty code and tiny coordinates.
    rows = [
        (1, "", ' Quote "Q", Intl ', None, "Ünïcödé", decimal.Decimal("0.000000001"), None, "+01:00"),
        (2, " abc", None, "", "", decimal.Decimal("-84.5"), decimal.Decimal("12.25"), None),
    ]
    df = spark.createDataFrame(rows, DIM_AIRPORT)
    write_csv_folder(df, scratch_dir + "/a")
    back = read_csv_folder(spark, scratch_dir + "/a", DIM_AIRPORT)
    assert sorted(back.collect()) == sorted(df.collect())


def test_line_breaks_inside_text_survive(spark, scratch_dir):
    from contrail.schema import DIM_AIRPORT
    from contrail.sources.csv_files import read_csv_folder, write_csv_folder

    # Made-up airport rows whose text holds line breaks.
    rows = [(1, "AAA", "Two\nlines", "a\n\n", 'quoted "\n" break', None, None, None),
            (2, "BBB", "one line", "\n", "\r\n", None, None, None)]
    df = spark.createDataFrame(rows, DIM_AIRPORT)
    write_csv_folder(df.repartition(1), scratch_dir + "/a")
    assert sorted(read_csv_folder(spark, scratch_dir + "/a", DIM_AIRPORT).collect()) == sorted(df.collect())
