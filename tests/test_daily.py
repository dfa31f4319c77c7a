"""Reports and stored tables by flight day."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from contrail.plans import daily
from contrail.sources.table_store import TableStore
from contrail.sources.tables import StarTables
from tests.oracle import assert_matches_sql

FLIGHTS = "flight_key long, departure_delay long, arrival_delay long, flight_date_key long, loaded_at timestamp_ntz"
SCHEDULE = "flight_key long, departure_airport_key long"
AIRPORTS = "airport_key long, airport_name string"


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [
    (daily.run_daily_partition_refresh, daily.DAILY_PARTITION_REFRESH_SQL),
    (daily.run_airport_disruption_days, daily.AIRPORT_DISRUPTION_DAYS_SQL),
    (daily.run_delay_by_flight_date, daily.DELAY_BY_FLIGHT_DATE_SQL),
], ids=["refresh", "disruption", "dates"])
def test_matches_reference_sql(spark, request, which, run, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(run(spark, folder), folder, sql)


def files(root: str) -> dict[str, float]:
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(root) for n in names}


def test_a_late_row_changes_only_its_own_day(spark, scratch_dir):
    night = [datetime.datetime(2024, 5, d, 3) for d in range(2, 6)]
    loads = [
        [(1, 10, None, 20240501, night[0]), (1, 20, 10, 20240501, night[0]), (2, -5, 0, None, night[0])],
        [(1, 0, 0, 20240502, night[1]), (2, 4, 0, 20240502, night[1])],
        [(1, -40, -40, 20240501, night[2]), (9, 1, 1, 20240503, night[2])],  # a late one, and an unknown flight
    ]
    schedule = spark.createDataFrame([(1, 7), (2, 8)], SCHEDULE)
    airports = spark.createDataFrame([(7, "North"), (8, None)], AIRPORTS)

    def apply(count: int) -> dict:
        rows = spark.createDataFrame([row for load in loads[:count] for row in load], FLIGHTS)
        daily.refresh_days(spark, scratch_dir, rows, schedule, airports)
        found = daily.stored_performance(spark, scratch_dir).collect()
        assert len(found) == len({r[:2] for r in found})
        return {tuple(r[:2]): tuple(r[2:]) for r in found}

    assert apply(1) == {(20240501, "North"): (2, 20.0, 0.0), (None, None): (1, -5.0, 1.0)}
    apply(2)
    before = files(scratch_dir)
    last = apply(3)
    assert last == {
        (20240501, "North"): (3, -40 / 3, 1 / 3), (None, None): (1, -5.0, 1.0),
        (20240502, "North"): (1, 0.0, 1.0), (20240502, None): (1, 4.0, 0.0),
    }
    after = files(scratch_dir)
    assert before.items() <= after.items()
    assert not any("20240502" in path for path in after.keys() - before.keys())
    one_day = daily.stored_flights(spark, scratch_dir).where("flight_date_key = 20240501")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert one_day.count() == 3 and "(flight_date_key" in plan.split("PartitionFilters")[1].split("]")[0]
    assert apply(3) == last


@pytest.mark.parametrize("stop", ["results", "log"])
def test_a_stopped_run_is_applied_again(spark, sf0001, scratch_dir, monkeypatch, stop):
    t = StarTables(spark, sf0001)
    flights = t.table("fact_flight_dated")
    half = flights.where(F.col("loaded_at") < F.lit(datetime.datetime(2024, 7, 1)))
    daily.refresh_days(spark, scratch_dir, half, t.dim_flight, t.dim_airport)

    def stopped(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(*((daily, "merge_rollups") if stop == "results" else (TableStore, "append")), stopped)
        with pytest.raises(InterruptedError):
            daily.refresh_days(spark, scratch_dir, flights, t.dim_flight, t.dim_airport)
    daily.refresh_days(spark, scratch_dir, flights, t.dim_flight, t.dim_airport, loads_at_once=150)
    assert_matches_sql(daily.stored_performance(spark, scratch_dir), sf0001, daily.DAILY_PARTITION_REFRESH_SQL)
    assert daily.stored_flights(spark, scratch_dir).count() == flights.count()


def test_usual_delay_covers_calendar_days(spark):
    def on(day: int, delay: int) -> tuple:
        return 1, delay, 0, day, datetime.datetime(2024, 12, 31)

    # 1 March is 28 days after 2 February and 29 after 1 February.
    rows = [on(20240201, 900), on(20240202, 10), on(20240202, 20), on(20240229, 0), on(20240301, 41), on(20240230, 5),
            on(20240329, 71), on(20240330, 71), on(20240510, 500)]
    found = daily.airport_disruption_days(spark.createDataFrame(rows, FLIGHTS), spark.createDataFrame([(1, 7)], SCHEDULE),
                                          spark.createDataFrame([(7, "North")], AIRPORTS)).collect()
    result = {r.flight_date.strftime("%m%d"): (r.flights, r.average_total_delay, r.usual_total_delay, r.is_disrupted) for r in found}
    assert result == {
        "0201": (1, 900.0, None, False), "0202": (2, 15.0, 900.0, False), "0229": (1, 0.0, 310.0, False),
        "0301": (1, 41.0, 10.0, True), "0329": (1, 71.0, 41.0, False), "0330": (1, 71.0, 71.0, False),
        "0510": (1, 500.0, None, False),
    }
