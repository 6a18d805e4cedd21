"""Distance to default at publication: as-of join against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from solvency.operators.windows import trailing_deviation
from solvency.plans import signals as SG


def _d(s):
    return dt.date.fromisoformat(s)


def test_as_of_picks_last_day_and_largest_equity(spark):
    stm = spark.createDataFrame(
        [(1, _d("2019-12-31"), _d("2020-03-31")), (2, _d("2019-12-31"), _d("2020-03-31")),
         (3, _d("2019-12-31"), _d("2020-03-31"))],
        "firm_id long, period_end date, publication_date date")
    dd = spark.createDataFrame(
        [(1, 10, _d("2020-03-30"), 5.0, 1.0, 0.1), (1, 11, _d("2020-03-30"), 9.0, 2.0, 0.2),
         (1, 10, _d("2020-03-20"), 7.0, 3.0, 0.3), (1, 10, _d("2020-04-01"), 7.0, 4.0, 0.4),
         (2, 20, _d("2020-02-01"), 1.0, 5.0, 0.5), (3, 30, _d("2020-03-31"), None, 6.0, 0.6)],
        "firm_id long, security_id long, date date, E double, DD double, pd double")
    got = {r.firm_id: (r.dd_date, r.security_id, r.DD)
           for r in SG.market_at_publication(stm, dd).collect()}
    assert got == {1: (_d("2020-03-30"), 11, 2.0), 2: (None, None, None),
                   3: (_d("2020-03-31"), 30, 6.0)}


def test_trailing_deviation_matches_each_window(spark):
    draw = random.Random(2)
    values = {k: [None if draw.random() < 0.2 else draw.gauss(0.001, 0.03) for _ in range(90)] for k in (1, 2)}
    df = spark.createDataFrame([(k, i, v) for k, own in values.items() for i, v in enumerate(own)], "k int, i int, v double")
    for r in trailing_deviation(df, "v", ["k"], ["i"], rows=20, least=15, name="dev").collect():
        window = [v for v in values[r.k][max(0, r.i - 19):r.i + 1] if v is not None]
        assert (r.dev is None) == (len(window) < 15)
        assert r.dev is None or math.isclose(r.dev, statistics.pstdev(window), rel_tol=1e-9)


def test_later_prices_change_no_distance(spark, mid_dir, tmp_path):
    """All prices from a day on are replaced by made-up ones; statements published before keep their distance."""
    cut = "2012-06-30"
    later = F.col("date") > F.lit(cut).cast("date")
    for name in ("fundamentals", "links", "rates", "prices"):
        df = spark.read.parquet(f"{mid_dir}/{name}.parquet")
        if name == "prices":
            df = df.withColumns({"price": F.when(later, 999.0).otherwise(F.col("price")), "ret": F.when(later, 0.5).otherwise(F.col("ret"))})
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    before, after = (SG.distance_at_publication(spark, d).where(F.col("publication_date") <= F.lit(cut).cast("date"))
                     for d in (mid_dir, str(tmp_path)))
    known = {(r.firm_id, r.period_end): r.DD for r in before.collect()}
    changed = {(r.firm_id, r.period_end): r.DD for r in after.collect()}
    assert sum(v is not None for v in known.values()) > 10
    assert known == changed


def test_distance_jobs_run(spark, mid_dir):
    rows = SG.distance_at_publication(spark, mid_dir).collect()
    assert len(rows) > 0
    auc = {r.score: r for r in SG.distance_default_auc(spark, mid_dir).collect()}
    assert set(auc) <= {"pd", "TLTA"}
