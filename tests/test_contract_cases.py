"""Small hand-made cases of the modelling and profiling jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from solvency.operators.cleaning import complete_cases
from solvency.plans import modelling, panel, profiling


def test_selection_keeps_firms_that_never_filed(spark, small_dir):
    rows = modelling.selection_rows(panel.panel(spark, small_dir))
    filled = modelling.fill_both_ways(panel.panel(spark, small_dir))
    needed = ["publication_date", "horizon_end", *modelling.FEATURES]
    expected = sum(all(r[c] is not None for c in needed) for r in filled.collect())
    assert rows.count() == expected
    assert filled.where("filed_date is null").count() > 0


def test_complete_cases_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None), (None, 2.0)], "a int, b double")
    assert [tuple(r) for r in complete_cases(df).collect()] == [(1, 1.0)]
    assert complete_cases(df, required=["a"]).count() == 3


def test_a_feature_without_values_has_a_row(spark):
    df = spark.createDataFrame([(1, 0.5, None), (0, 0.1, None)], "defaulted int, x double, y double")
    rows = {r["score"]: r for r in modelling.feature_auc_frame(df, ["x", "y"]).collect()}
    assert (rows["x"]["n"], rows["x"]["auc"]) == (2, 1.0)
    assert (rows["y"]["n"], rows["y"]["auc"]) == (0, None)


def test_correlation_with_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (4.0, 3.0)], "x double, y double")
    rows = {(r[0], r[1]): r["corr"] for r in profiling.correlation_frame(df, ["x", "y"]).collect()}
    assert abs(rows["x", "x"] - 1) < 1e-12
    assert rows["x", "y"] is None and rows["y", "y"] is None


def test_a_value_just_below_a_class_edge_stays_below(spark, monkeypatch):
    df = spark.createDataFrame([(0.28999999998, 1), (0.29, 0)], "TLTA double, defaulted int")
    monkeypatch.setattr(profiling, "panel", lambda *_: df)
    bins = {r["bin"]: r["n"] for r in profiling.default_rate_by_bin(spark, "").select("bin", F.col("n")).collect()}
    assert bins == {28: 1, 29: 1}
