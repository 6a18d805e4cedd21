"""Two-level running sums and the rank operators built on them, against
brute force on small made-up data (with ties and repeated values)."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from solvency.operators import ranking as R


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["a", "b", "c"]), round(rnd.random(), 2), rnd.random() < 0.3)
            for _ in range(600)]
    rows += [("a", 0.5, True)] * 40  # a heavily repeated value
    return rows, spark.createDataFrame(rows, "g string, v double, y boolean").withColumn(
        "label", F.col("y").cast("int"))


@pytest.mark.parametrize("descending", [False, True])
def test_running_sum_grouped(spark, data, descending):
    rows, df = data
    distinct = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    out = R.running_sum(distinct, ["g"], ["v"], {"cum": F.col("c")}, descending=descending, buckets=5)
    got = {(r.g, r.v): r.cum for r in out.collect()}
    for (g, v), cum in got.items():
        expected = sum(1 for gg, vv, _ in rows if gg == g and (vv >= v if descending else vv <= v))
        assert cum == expected


def test_positions_are_a_permutation_in_order(spark, data):
    _, df = data
    keyed = df.withColumn("id", F.monotonically_increasing_id())
    pos = R.row_positions(keyed, ["v", "id"], buckets=7).orderBy("v", "id").collect()
    assert [r.position for r in pos] == list(range(len(pos)))


def test_auc_and_roc_match_pairs(spark, data):
    rows, df = data
    auc = {r.g: r.auc for r in R.auc_by_group(df, ["g"], "v", "label", buckets=5).collect()}
    for g in "abc":
        pos = [v for gg, v, y in rows if gg == g and y]
        neg = [v for gg, v, y in rows if gg == g and not y]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
        assert math.isclose(auc[g], wins / (len(pos) * len(neg)), rel_tol=1e-12)
    roc = {r.threshold: r for r in R.roc_points(df, "v", "label", buckets=5).collect()}
    P = sum(1 for *_, y in rows if y)
    for t, r in roc.items():
        assert r.tp == sum(1 for _, v, y in rows if y and v >= t)
        assert math.isclose(r.tpr, r.tp / P)


def test_exact_quantiles_match_numpy(spark, data):
    rows, df = data
    q = {r.g: r for r in R.exact_quantiles(df, "g", "v", [0.1, 0.5, 0.9], buckets=4).collect()}
    for g in "abc":
        vals = np.array([v for gg, v, _ in rows if gg == g])
        e = np.quantile(vals, [0.1, 0.5, 0.9])
        assert q[g]["count"] == len(vals)
        assert np.allclose([q[g].q0, q[g].q1, q[g].q2], e, rtol=1e-12)


def test_ranges_grow_with_the_data(spark):
    """More shuffle partitions give more ranges, and a group may lie in many of them."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(20_000).withColumn("g", F.when(F.col("id") % 100 == 0, "small").otherwise("large"))
        out = R.running_sum(rows, ["g"], ["id"], {"n": F.lit(1)}).withColumn("part", F.spark_partition_id())
        wrong = out.where("n != if(g = 'small', id div 100 + 1, id - id div 100)").count()
        assert wrong == 0 and out.select("part").distinct().count() > 64
        assert R.running_sum(rows.where("id < 0"), [], ["id"], {"n": F.lit(1)}).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
