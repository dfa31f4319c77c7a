import os

import pytest

from contrail.sources import warehouse as wh
from contrail.sources.table_store import TableStore


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


# Made-up airport rows; header names deliberately differ from the schema.
AIRPORTS = (
    "key,code,name,city,country,lat,lon,tz\n"
    '1,JFK,"Kennedy, Intl",New York,USA,40.640000000,-73.780000000,UTC-05:00\n'
    '2,LHR,Heathrow "LHR",London,UK,51.470000000,-0.450000000,UTC+00:00\n'
)


def test_create_and_load(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/wh")
    wh.create_namespace(spark, "airline_test")
    tables = wh.create_star_schema(store, "airline")
    assert all(df.count() == 0 for df in tables.values())
    path = _write(os.path.join(scratch_dir, "a.csv"), AIRPORTS)
    assert wh.load_csv(store, "dim_airport", [path], "airline") == 2
    assert wh.load_csv(store, "dim_airport", [path], "airline") == 4
    names = sorted(r.airport_name for r in store.read("airline.dim_airport").collect())
    assert names == ['Heathrow "LHR"', 'Heathrow "LHR"', "Kennedy, Intl", "Kennedy, Intl"]


# Deliberately broken made-up lines: text in a decimal, a short line, text in a key, an empty required code.
@pytest.mark.parametrize("bad", [
    "1,JFK,x,y,z,notanumber,1,UTC\n",
    "1,JFK,x,y,z,1\n",
    "oops,JFK,x,y,z,1,1,UTC\n",
    "1,,x,y,z,1,1,UTC\n",
])
def test_bad_load_leaves_table_unchanged(spark, scratch_dir, bad):
    store = TableStore(spark, scratch_dir + "/wh")
    wh.create_star_schema(store)
    good = _write(os.path.join(scratch_dir, "good.csv"), AIRPORTS)
    wh.load_csv(store, "dim_airport", [good])
    before = sorted(store.read("dim_airport").collect())
    broken = _write(os.path.join(scratch_dir, "bad.csv"), "h1,h2,h3,h4,h5,h6,h7,h8\n" + bad)
    with pytest.raises(Exception):
        wh.load_csv(store, "dim_airport", [broken])
    assert sorted(store.read("dim_airport").collect()) == before


def test_invalid_time_of_day_fails_the_load(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/wh")
    wh.create_star_schema(store)
    good = _write(os.path.join(scratch_dir, "t0.csv"), "k,t,h,m,s,t24\n2,00:15:00,0,15,0,00:15\n")
    assert wh.load_csv(store, "dim_time", [good]) == 1
    bad = _write(os.path.join(scratch_dir, "t1.csv"), "k,t,h,m,s,t24\n1,25:00:00,25,0,0,25:00\n")
    with pytest.raises(Exception):
        wh.load_csv(store, "dim_time", [bad])
    assert [r.time_key for r in store.read("dim_time").collect()] == [2]


def test_header_only_file_loads_nothing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/wh")
    wh.create_star_schema(store)
    path = _write(os.path.join(scratch_dir, "h.csv"), "a,b,c,d\n")
    assert wh.load_csv(store, "dim_aircraft", [path]) == 0


def test_failed_replace_keeps_old_contents(spark, scratch_dir):
    from pyspark.sql import functions as F

    store = TableStore(spark, scratch_dir + "/wh")
    old = store.replace("t", spark.range(5).withColumnRenamed("id", "x"))
    failing = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom")))
                                    .otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert sorted(r.x for r in store.read("t").collect()) == sorted(r.x for r in old.collect())
    again = store.replace("t", store.read("t").withColumn("y", F.col("x") * 2))
    assert again.columns == ["x", "y"] and again.count() == 5
