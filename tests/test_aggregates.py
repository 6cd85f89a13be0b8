"""Ranking, quantiles, top-k and evaluation measures against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from crisisflow.operators.quantiles import quantiles
from crisisflow.operators.ranking import global_row_number, prefix_sum
from crisisflow.operators.topk import top_k_per_group


def test_prefix_sum_matches_python(spark):
    rows = [(i, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(5)
    got = {r.k: r.before for r in prefix_sum(df, ["k"], "v", "before", buckets=4).collect()}
    run, exp = 0, {}
    for k, v in rows:
        exp[k] = run
        run += v
    assert got == exp


def test_global_row_number_desc(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(100)], "k bigint, g bigint")
    got = [r.k for r in global_row_number(df, [F.desc("g"), F.asc("k")], "rn", buckets=3)
           .orderBy("rn").collect()]
    assert got == sorted(range(100), key=lambda k: (-(k % 5), k))


@pytest.mark.parametrize("values", [[3, 4, 5, 10], [7], [1, 1, 1, 2, 9, 9, 30, 4, 4, 4, 4]])
def test_linear_quantiles(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n int")
    got = {r.q: r.value for r in quantiles(df, "n", [0.25, 0.5, 0.75]).collect()}
    for q in (0.25, 0.5, 0.75):
        assert got[q] == pytest.approx(float(np.quantile(values, q)))


def test_grouped_quantiles_and_nearest(spark):
    rng = np.random.default_rng(1)
    rows = [(int(g), float(x)) for g, x in zip(rng.integers(0, 4, 300), rng.normal(size=300))]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {(r.g, r.q): r.value for r in quantiles(df, "x", [0.5, 0.9], ["g"]).collect()}
    near = {(r.g, r.q): r.value for r in quantiles(df, "x", [0.5], ["g"], method="nearest").collect()}
    for g in range(4):
        xs = sorted(x for gg, x in rows if gg == g)
        assert got[(g, 0.5)] == pytest.approx(float(np.quantile(xs, 0.5)))
        assert got[(g, 0.9)] == pytest.approx(float(np.quantile(xs, 0.9)))
        assert near[(g, 0.5)] == xs[int(np.ceil(0.5 * len(xs))) - 1]


def test_top_k_per_group(spark):
    rows = [(t, f"w{i}", (i * 13) % 17) for t in (0, 1) for i in range(60)]
    df = spark.createDataFrame(rows, "target int, token string, n bigint")
    got = top_k_per_group(df, ["target"], [F.desc("n"), F.asc("token")], 5, "token", salt=8)
    for t in (0, 1):
        exp = sorted([r for r in rows if r[0] == t], key=lambda r: (-r[2], r[1]))[:5]
        res = sorted((r for r in got.collect() if r.target == t), key=lambda r: r["rank"])
        assert [(r.token, r.n) for r in res] == [(e[1], e[2]) for e in exp]


def _preds(spark, tp, fp, fn, tn):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return spark.createDataFrame(rows, "target int, prediction int")


def test_prefix_sum_beyond_range_sample(spark):
    # Far more rows than the range partitioner samples, so boundaries come
    # from a random sample; running sums and totals must still agree.
    n = 60_000
    df = spark.range(n).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v")).repartition(6)
    got = prefix_sum(df, ["k"], "v", "before", buckets=8)
    bad = got.where(F.col("before") != F.expr("3 * (k - k % 7) + (k % 7) * ((k % 7) - 1) / 2"))
    assert bad.count() == 0
    assert got.count() == n
