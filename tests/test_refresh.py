import os
import subprocess
import sys

import pytest

from contrail.plans import delays, refresh
from contrail.sources.table_store import TableStore
from contrail.sources.tables import StarTables
from tests.oracle import assert_matches_sql


def test_staged_twice_gives_same_tables(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    t = StarTables(spark, sf001)
    first = refresh.staged_refresh(spark, t, store)
    again = refresh.staged_refresh(spark, t, store)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    assert_matches_sql(again, sf001, delays.AIRPORT_PERFORMANCE_SQL)


def test_variants_agree_and_keep_their_own_tables(spark, odd, scratch_dir):
    store = TableStore(spark, scratch_dir)
    t = StarTables(spark, odd)
    staged = refresh.staged_refresh(spark, t, store)
    chained = refresh.chained_refresh(t, store, suffix="_chain")
    frames = refresh.frame_refresh(spark, t, store)
    assert chained.exceptAll(staged).count() == 0 and staged.exceptAll(chained).count() == 0
    assert frames.count() == staged.where("airport_name is not null").count()
    assert store.read("etl_step_1_delays_frames").columns[-2:] == ["total_delay", "on_time_performance"]
    assert len(store.read("etl_step_1_delays_frames").columns) == 12
    assert store.exists("etl_step_3_airport_performance_spark")


def test_sql_text_binds_qualified_names(spark, odd):
    assert_matches_sql(refresh.run_airport_performance_sql_text(spark, odd), odd, delays.AIRPORT_PERFORMANCE_SQL)


def test_invalid_step_writes_nothing(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    with pytest.raises(ValueError):
        refresh.run_step(4, spark, StarTables(spark, sf001), store)
    assert not store.exists("etl_step_1_delays_spark")


def _run_command_line_steps(sf0001, scratch_dir):
    """Each step runs in its own Spark application and reads what the step before stored."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root,
           "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=8 pyspark-shell"}
    for step in (1, 2, 3):
        done = subprocess.run([sys.executable, "-m", "contrail.plans.refresh", "--tables", sf0001,
                               "--warehouse", scratch_dir, "--step", str(step)], env=env, capture_output=True,
                              timeout=600)
        assert done.returncode == 0, done.stderr[-2000:]
    bad = subprocess.run([sys.executable, "-m", "contrail.plans.refresh", "--tables", sf0001,
                          "--warehouse", scratch_dir, "--step", "7"], env=env, capture_output=True, timeout=600)
    assert bad.returncode != 0 and b"step must be 1, 2 or 3" in bad.stderr


def test_command_line_steps_in_fresh_processes(spark, sf0001, scratch_dir):
    _run_command_line_steps(sf0001, scratch_dir)
    result = TableStore(spark, scratch_dir).read("etl_step_3_airport_performance_spark")
    assert_matches_sql(result, sf0001, delays.AIRPORT_PERFORMANCE_SQL)


def test_ranking_sql_over_temp_views(spark, odd):
    from contrail.sources.catalog import register_frame

    t = StarTables(spark, odd)
    for name in ("fact_flight", "dim_flight", "dim_airport"):
        register_frame(f"v_{name}", t.table(name))
    ranked = refresh.departure_delay_ranking_sql(spark, "v_fact_flight", "v_dim_flight", "v_dim_airport")
    assert_matches_sql(ranked, odd, delays.DEPARTURE_DELAY_RANKING_SQL, ordered=True)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sql_refresh_spreads_busy_flights(spark, request, which):
    """The same table where nothing is broadcast, so that rows meet their flight in shuffles."""
    folder = request.getfixturevalue(which)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_matches_sql(refresh.run_sql_delay_refresh(spark, folder), folder, delays.AIRPORT_PERFORMANCE_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sql_refresh_with_small_and_large_flight_keys(spark, scratch_dir):
    """Busy flights may have keys on both sides of the 32-bit range; without any flight the table is empty."""
    large = 5_000_000_000
    spark.createDataFrame([(1, "North"), (2, "South")], "airport_key long, airport_name string") \
        .createOrReplaceTempView("keys_airport")
    spark.createDataFrame([(7, 1), (large, 2)], "flight_key long, departure_airport_key long") \
        .createOrReplaceTempView("keys_flight")
    facts = spark.createDataFrame([(7, 10, None), (7, -4, 0), (large, 3, 5), (None, 1, 1)],
                                  "flight_key long, departure_delay long, arrival_delay long")
    store = TableStore(spark, scratch_dir)
    for frame, expected in ((facts, [("North", 3.0, 0.5), ("South", 8.0, 0.0)]), (facts.limit(0), [])):
        frame.createOrReplaceTempView("keys_fact")
        result = refresh.sql_refresh(spark, store, "keys_fact", "keys_flight", "keys_airport")
        assert sorted(map(tuple, result.collect())) == expected
