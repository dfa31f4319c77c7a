import os

import pytest
from pyspark.sql import functions as F

from contrail.sources.table_store import TableStore


def test_replace_append_and_tags(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert not store.exists("ns.t")
    store.replace("ns.t", spark.range(3))
    assert store.append("ns.t", spark.range(10, 12), tag="batch-1")
    assert not store.append("ns.t", spark.range(10, 12), tag="batch-1")
    assert sorted(r.id for r in store.read("ns.t").collect()) == [0, 1, 2, 10, 11]
    store.replace("ns.t", store.read("ns.t").where("id > 1"))
    assert sorted(r.id for r in store.read("ns.t").collect()) == [2, 10, 11]
    with pytest.raises(ValueError):
        store.append("ns.t", spark.range(1).withColumnRenamed("id", "other"))
    with pytest.raises(ValueError):
        store.location("bad name")


def test_uncommitted_write_is_invisible(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("t", spark.range(2))
    # A folder without the commit marker, as a writer killed midway would leave it.
    os.makedirs(os.path.join(scratch_dir, "t", "000000000009-base-crashed"))
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1]
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5


def test_reader_keeps_old_snapshot_during_replace(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    old = store.replace("t", spark.range(4))
    store.replace("t", spark.range(100).where(F.col("id") >= 50))
    assert old.count() == 4
    assert store.read("t").count() == 50


def test_link_reads_existing_files_without_copying(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    path = f"{sf0001}/dim_aircraft.parquet"
    linked = store.link("dim_aircraft", [path], tag="initial")
    assert linked.count() == spark.read.parquet(path).count()
    store.append("dim_aircraft", linked.limit(1))
    assert store.read("dim_aircraft").count() == linked.count() + 1
    assert not any(p.endswith("dim_aircraft.parquet") and "link" in p for p in os.listdir(scratch_dir))


def test_compact_keeps_rows_and_folds_segments(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("t", spark.range(10))
    for i in range(3):
        store.append("t", spark.range(100 + i, 101 + i))
    assert len(store.live_segments("t")) == 4
    compacted = store.compact("t", files=1)
    assert len(store.live_segments("t")) == 1
    assert sorted(r.id for r in compacted.collect()) == list(range(10)) + [100, 101, 102]


def test_a_local_session_without_a_shared_folder_gets_one(spark):
    from contrail.sources.table_store import LOCAL_CONF, shared_dir

    class Settings(dict):
        set = dict.__setitem__

    class Session:
        sparkContext, conf = spark.sparkContext, Settings()

    first = shared_dir(Session)
    assert first and shared_dir(Session) == first == Session.conf[LOCAL_CONF]
