import random
import statistics

import pytest

from contrail.operators.ranks import group_medians, value_positions


@pytest.mark.parametrize("slices", [7, 1])
def test_positions_when_one_group_spans_all_slices(spark, slices):
    rng = random.Random(5)
    # Made-up weighted values: one hot group, a few small ones and a NULL group.
    rows = [("hot", float(v), rng.randint(1, 4)) for v in rng.sample(range(100_000), 2000)]
    rows += [(g, float(v), 1) for g in ("a", "b") for v in range(5)]
    rows += [(None, 3.0, 2), (None, 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {(r.g, r.v): (r.first_pos, r.last_pos, r.n) for r in value_positions(df, ["g"], "v", "w", slices).collect()}
    for g in {r[0] for r in rows}:
        items = sorted((v, w) for gg, v, w in rows if gg == g)
        n = sum(w for _, w in items)
        pos = 0
        for v, w in items:
            assert got[(g, v)] == (pos + 1, pos + w, n)
            pos += w


def test_medians_match_statistics(spark):
    rng = random.Random(9)
    rows = [(k, float(rng.randint(-50, 50)), 1) for k in range(3) for _ in range(rng.randint(1, 400))]
    df = spark.createDataFrame(rows, "g long, v double, w long").groupBy("g", "v").sum("w").withColumnRenamed(
        "sum(w)", "w")
    got = {r.g: r.median for r in group_medians(df, ["g"], "v", "w").collect()}
    for k in range(3):
        assert got[k] == statistics.median([v for g, v, _ in rows if g == k])
