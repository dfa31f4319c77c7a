import pytest

from contrail.plans import models as m
from contrail.sources.table_store import TableStore
from contrail.sources.tables import StarTables
from tests.oracle import duckdb_result

JOINED = """
SELECT SUM(CASE WHEN f.flight_key % 5 <> 0 THEN 1 ELSE 0 END) AS train_rows,
       SUM(CASE WHEN f.flight_key % 5 = 0 THEN 1 ELSE 0 END) AS test_rows,
       SUM(CASE WHEN f.flight_key % 5 = 0 AND f.is_cancelled THEN 1 ELSE 0 END) AS test_cancelled
FROM fact_flight f JOIN dim_flight d ON f.flight_key = d.flight_key
"""


def _brute_auc(rows):
    """AUC over (score, label, weight) rows, ties counted half."""
    pos = [(s, w) for s, y, w in rows if y == 1]
    neg = [(s, w) for s, y, w in rows if y == 0]
    total = sum(w for _, w in pos) * sum(w for _, w in neg)
    acc = 0.0
    for sp, wp in pos:
        for sn, wn in neg:
            acc += wp * wn * (1.0 if sp > sn else 0.5 if sp == sn else 0.0)
    return acc / total


def test_on_time_classifier_counts_and_auc(spark, sf001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    out = m.on_time_classifier(store, scratch_dir + "/models", StarTables(spark, sf001)).first()
    want = duckdb_result(sf001, JOINED).iloc[0]
    assert (out.train_rows, out.test_rows) == (int(want.train_rows), int(want.test_rows))
    scores = [(r.score, r.label, r.weight) for r in store.read("models.on_time_test_scores").collect()]
    assert abs(out.auc - _brute_auc(scores)) < 1e-9
    assert out.auc >= 0.75


def test_cancellation_model_counts(spark, sf001, scratch_dir):
    out = m.cancellation_risk_model(TableStore(spark, scratch_dir), scratch_dir + "/models",
                                    StarTables(spark, sf001)).first()
    want = duckdb_result(sf001, JOINED).iloc[0]
    assert (out.train_rows, out.test_rows, out.test_cancelled) == (
        int(want.train_rows), int(want.test_rows), int(want.test_cancelled))
    assert 0.0 <= out.auc <= 1.0


def test_regression_beats_mean(spark, sf001, scratch_dir):
    out = m.departure_delay_regression(TableStore(spark, scratch_dir), scratch_dir + "/models",
                                       StarTables(spark, sf001)).first()
    want = duckdb_result(sf001, """
        SELECT SUM(CASE WHEN f.flight_key % 5 <> 0 THEN 1 ELSE 0 END) AS train_rows,
               SUM(CASE WHEN f.flight_key % 5 = 0 THEN 1 ELSE 0 END) AS test_rows
        FROM fact_flight f JOIN dim_flight d ON f.flight_key = d.flight_key
        WHERE f.departure_delay IS NOT NULL""").iloc[0]
    assert (out.train_rows, out.test_rows) == (int(want.train_rows), int(want.test_rows))
    assert out.rmse <= 0.9 * out.baseline_rmse
    baseline = duckdb_result(sf001, """
        WITH j AS (SELECT f.flight_key, f.departure_delay FROM fact_flight f
                   JOIN dim_flight d ON f.flight_key = d.flight_key WHERE f.departure_delay IS NOT NULL),
             mu AS (SELECT AVG(departure_delay) AS m FROM j WHERE flight_key % 5 <> 0)
        SELECT sqrt(AVG((departure_delay - m) * (departure_delay - m))) AS r FROM j, mu
        WHERE flight_key % 5 = 0""").iloc[0].r
    assert abs(out.baseline_rmse - baseline) < 1e-6


@pytest.mark.parametrize("run", [m.run_on_time_classifier])
def test_runner_returns_one_row(spark, sf0001, run):
    assert run(spark, sf0001).count() == 1
