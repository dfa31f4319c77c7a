"""Deliveries are reported complete with their last announced line, also across restarts."""

import datetime

import pytest

from contrail.sources.table_store import TableStore
from contrail.sources.tables import LANDING_CSV
from contrail.streaming import delivery_completeness as completeness
from contrail.streaming.common import run_to_completion
from tests.oracle import assert_matches_sql

NOON = datetime.datetime(2024, 3, 1, 12, 0, 0, 123456)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(completeness.run_delivery_completeness(spark, folder), folder, completeness.DELIVERY_COMPLETENESS_SQL)


def test_reports_at_once_and_resumes(spark, scratch_dir):
    landing, manifest = f"{scratch_dir}/landing", f"{scratch_dir}/manifest"
    announced = [("a.csv", NOON, 3), ("a.csv", NOON, 3), ("b.csv", NOON, 2), ("never.csv", NOON, 5), ("unknown.csv", NOON, None)]
    spark.createDataFrame(announced, completeness.MANIFEST).write.parquet(manifest)
    store = TableStore(spark, f"{scratch_dir}/store")

    def arrive(*lines: tuple[str, int]) -> None:
        """Made-up lines arrive, and the job is started anew each time."""
        rows = [(file, "fact_flight", number, "text", NOON) for file, number in lines]
        spark.createDataFrame(rows, LANDING_CSV).coalesce(1).write.mode("append").parquet(landing)
        run_to_completion(completeness.start(spark, landing, manifest, store, f"{scratch_dir}/checkpoint"))

    def reported() -> list[tuple]:
        return sorted((r.file_name, r.received_lines, r.status) for r in store.read(completeness.REPORTS).collect())

    arrive(("a.csv", 1), ("b.csv", 2), ("a.csv", 3))
    first = [("a.csv", 2, "short"), ("b.csv", 1, "short")]
    assert reported() == first
    arrive(("a.csv", 2), ("new.csv", 1))  # the last announced line, and nothing later
    second = [("a.csv", 3, "complete"), ("new.csv", 1, "unannounced")]
    assert reported() == sorted(first + second)
    run_to_completion(completeness.start(spark, landing, manifest, store, f"{scratch_dir}/checkpoint"))
    assert reported() == sorted(first + second)  # nothing came, nothing is said again
    arrive(("a.csv", 4), ("b.csv", 1), ("unknown.csv", 1))
    final = completeness.delivery_completeness(
        store.read(completeness.REPORTS), spark.read.schema(completeness.MANIFEST).parquet(manifest)).collect()
    assert {(r.file_name, r.expected_lines, r.received_lines, r.status) for r in final} == {
        ("a.csv", 3, 4, "over"), ("b.csv", 2, 2, "complete"), ("new.csv", None, 1, "unannounced"),
        ("never.csv", 5, 0, "short"), ("unknown.csv", None, 1, "unannounced"),
    }
    assert len(final) == 5


def test_a_stop_before_the_report_is_stored(spark, scratch_dir, monkeypatch):
    landing, manifest = f"{scratch_dir}/landing", f"{scratch_dir}/manifest"
    spark.createDataFrame([("a.csv", NOON, 2)], completeness.MANIFEST).write.parquet(manifest)
    spark.createDataFrame([("a.csv", "t", n, "text", NOON) for n in (1, 2)], LANDING_CSV).write.parquet(landing)
    store = TableStore(spark, f"{scratch_dir}/store")

    def stopped(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "replace", stopped)
        with pytest.raises(Exception):
            run_to_completion(completeness.start(spark, landing, manifest, store, f"{scratch_dir}/checkpoint"))
    run_to_completion(completeness.start(spark, landing, manifest, store, f"{scratch_dir}/checkpoint"))
    assert [(r.received_lines, r.status) for r in store.read(completeness.REPORTS).collect()] == [(2, "complete")]
