"""Default models put to use: compared, refitted on selected variables, and turned into a watchlist.

All models learn from statements whose horizon was over on the split date, and are
judged on those whose horizon still ran.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvency.models import lasso
from solvency.models.logistic import linear_predictor, probability
from solvency.operators.cleaning import complete_cases
from solvency.operators.ranking import auc_by_group, running_sum, shared_ranks
from solvency.plans import modelling as md
from solvency.plans.panel import panel
from solvency.session import materialize
from solvency.sources.schemas import CORE_RATIOS, FEATURES

METRICS = ["train_log_loss", "log_loss", "auc", "accuracy", "precision", "recall", "f1"]


def counts_by_split(rows: DataFrame) -> dict[str, tuple[int, int]]:
    """Rows and defaults of each split."""
    found = {r["split"]: (r["n"], r["d"]) for r in rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum("defaulted").alias("d")).collect()}
    return {split: found.get(split, (0, 0)) for split in ("train", "test")}


def compare_models(rows: DataFrame) -> DataFrame:
    """Metrics of the logistic model and of boosted trees on the same train and test rows.

    ``rows`` holds the panel's columns and ``split``, and every core ratio; other
    features may be missing.  Metrics are missing where the train rows lack a class.
    """
    spark, rows = rows.sparkSession, materialize(rows)
    (n_train, train_defaults), (n_test, test_defaults) = counts_by_split(rows).values()
    sizes = (int(n_train), int(n_test), int(test_defaults))
    metrics = dict.fromkeys(("logistic", "boosted_trees"), (None,) * len(METRICS))
    if 0 < train_defaults < n_train:
        b0, b = md.fit_default_model(rows.where("split = 'train'"))
        logistic = rows.withColumn("p", probability(linear_predictor(CORE_RATIOS, b0, b)))
        for name, scored in (("logistic", logistic), ("boosted_trees", md.score_with_trees(rows))):
            scored = materialize(scored.select("split", "defaulted", "p"))
            test = scored.where("split = 'test'")
            areas = auc_by_group(test, [], "p", "defaulted").first()
            found = md.classification_metrics_frame(test).first()
            metrics[name] = (md.log_loss_frame(scored.where("split = 'train'")).first()["log_loss"],
                             md.log_loss_frame(test).first()["log_loss"], areas and areas["auc"],
                             *(found[m] for m in METRICS[3:]))
    return spark.createDataFrame([(name, *sizes, *values) for name, values in metrics.items()],
                                 "model string, n_train long, n_test long, test_defaults long, "
                                 + ", ".join(f"{m} double" for m in METRICS))


def boosted_trees_evaluation(spark: SparkSession, tables_dir: str, split_date: str = md.SPLIT_DATE) -> DataFrame:
    """Are boosted trees on all 50 features better than the logistic model on five ratios?"""
    rows = complete_cases(panel(spark, tables_dir), required=["publication_date", "horizon_end", *CORE_RATIOS])
    return compare_models(md.split_frame(rows, split_date))


def selected_variables_frame(panel_df: DataFrame, split_date: str = md.SPLIT_DATE, selection_years: int = 3) -> DataFrame:
    """Select predictors on the years before the split date, fit the model on them, and judge it.

    Only statements public on the split date take part in the selection, also where gaps
    are filled from a firm's other statements, so later ones change no coefficient.
    """
    spark = panel_df.sparkSession
    panel_df = materialize(panel_df)
    known = panel_df.where(F.col("publication_date") <= F.lit(split_date).cast("date"))
    rows = md.selection_rows(known, full_sample=False, split_date=split_date, years=selection_years)
    _, alpha, moments = md.tune_lasso(rows)
    _, beta = lasso.fit_standardized(moments, alpha)
    # The fit is on standardised features; ``beta`` is per unit of each feature.
    spread = [math.sqrt(max(moments.cross[i, i], 0.0) / moments.n) for i in range(len(FEATURES))]
    selected = [f for f, b in zip(FEATURES, beta) if b != 0]

    sets = materialize(md.modelling_frame(panel_df, split_date, predictors=selected))
    (n_train, train_defaults), (n_test, test_defaults) = counts_by_split(sets).values()
    slopes, log_loss, auc = {}, None, None
    if 0 < train_defaults < n_train:
        b0, b, _ = md.fit_logistic(sets.where("split = 'train'"), selected, "defaulted")
        slopes = dict(zip(selected, map(float, b)))
        if 0 < test_defaults < n_test:
            scored = md.score_frame(sets.where("split = 'test'"), selected, b0, b)
            log_loss = md.log_loss_frame(scored).first()["log_loss"]
            auc = auc_by_group(scored, [], "p", "defaulted").first()["auc"]
    common = (float(alpha), int(moments.n), int(n_train), int(n_test), int(test_defaults), log_loss, auc)
    return spark.createDataFrame(
        [(f, float(b * s), bool(b != 0), slopes.get(f), *common) for f, b, s in zip(FEATURES, beta, spread)],
        "feature string, lasso_coefficient double, selected boolean, logit_coefficient double, alpha double, "
        "n_selection long, n_train long, n_test long, test_defaults long, log_loss double, auc double")


def selected_variables_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selected_variables_frame(panel(spark, tables_dir))


def watchlist_frame(panel_df: DataFrame, split_date: str = md.SPLIT_DATE) -> DataFrame:
    """Firms that had not filed by the split date, ranked by their probability of default.

    A firm counts with its latest published accounts that have all core ratios.  Equal
    probabilities share a rank.  Both are missing where the train rows lack a class.
    """
    rows = complete_cases(panel_df, required=["publication_date", "horizon_end", *CORE_RATIOS])
    rows = materialize(md.split_frame(rows, split_date, live=True).select(
        "firm_id", "firm_name", "period_end", "publication_date", "split", "defaulted", *CORE_RATIOS))
    latest = rows.where("split = 'test'").groupBy("firm_id").agg(F.max_by(
        F.struct("firm_name", "period_end", "publication_date", *CORE_RATIOS), F.struct("publication_date", "period_end")).alias("s"))
    latest = latest.select("firm_id", "s.*")
    n_train, train_defaults = counts_by_split(rows)["train"]
    p = F.lit(None).cast("double")
    if 0 < train_defaults < n_train:
        p = probability(linear_predictor(CORE_RATIOS, *md.fit_default_model(rows.where("split = 'train'"))))
    # Saved, so that the ranks and the list see the same numbers.
    listed = materialize(latest.select("firm_id", "firm_name", "period_end", "publication_date", p.alias("p")))
    return shared_ranks(listed, "p").select("rank", "firm_id", "firm_name", "period_end", "publication_date", "p")


def bankruptcy_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist_frame(panel(spark, tables_dir))


def calibration_frame(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Mean predicted and actual default rate by group of risk, from the safest statements to the riskiest.

    ``scored`` has ``p`` and ``defaulted``.  Groups hold equal shares of the statements, but
    equal probabilities are never parted.
    """
    scored = materialize(scored.select((-F.col("p")).alias("safety"), "p", "defaulted"))
    n = scored.count()
    # The rank by safety counts the statements with a lower probability.
    group = F.expr(f"cast({groups} * (rank - 1) div {max(n, 1)} + 1 as int)")
    return shared_ranks(scored, "safety").groupBy(group.alias("risk_group")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.sum("defaulted").cast("long").alias("defaults"),
        F.avg("defaulted").alias("default_rate"))


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do as many firms fail as the backtested models predict?"""
    rows = materialize(md.backtest_frame(panel(spark, tables_dir)))
    return calibration_frame(md.score_backtest(rows).where("split = 'test'"))


#: Shares of the known defaults, in percent, that a cut-off has to catch.
RECALL_TARGETS = (50, 60, 70, 80, 90, 100)


def recall_cutoffs_frame(scored: DataFrame, targets: tuple[int, ...] = RECALL_TARGETS) -> DataFrame:
    """What catching each share of the defaults costs in false alarms, over all splits.

    ``scored`` has ``split_date``, ``split``, ``p`` and ``defaulted``.  A split's cut-off is the
    greatest probability that at least the target share of its train defaults reach; its test
    statements are flagged from there on.
    """
    spark, scored = scored.sparkSession, materialize(scored.select("split_date", "split", "p", "defaulted"))
    known = scored.where("split = 'train' and defaulted = 1").groupBy("split_date", "p").agg(F.count(F.lit(1)).alias("n"))
    reached = running_sum(known, ["split_date"], ["p"], {"caught": F.col("n")}, descending=True)
    total = known.groupBy("split_date").agg(F.sum("n").alias("total"))
    # One row for each split, as many as there are split dates.
    cutoffs = reached.join(total, "split_date").groupBy("split_date").agg(F.array(*(
        F.struct(F.lit(t).alias("target_pct"), F.max(F.when(100 * F.col("caught") >= t * F.col("total"), F.col("p"))).alias("cutoff"))
        for t in targets)).alias("cutoffs"))
    tested = scored.where("split = 'test'").join(F.broadcast(cutoffs), "split_date").select("p", "defaulted", F.inline("cutoffs"))
    flagged, failed = F.col("p") >= F.col("cutoff"), F.col("defaulted") == 1
    counts = tested.groupBy("target_pct").agg(
        F.count_if(flagged & failed).alias("tp"), F.count_if(flagged & ~failed).alias("fp"),
        F.count_if(~flagged & ~failed).alias("tn"), F.count_if(~flagged & failed).alias("fn"))
    every = spark.createDataFrame([(t,) for t in targets], "target_pct int").join(counts, "target_pct", "left").fillna(0)
    rates = every.selectExpr(
        "target_pct", "tp + fp + tn + fn as n_test", "tp + fn as test_defaults", "tp", "fp", "tn", "fn",
        "try_divide(tp, tp + fn) as recall", "try_divide(tp, tp + fp) as precision")
    return rates.withColumn("f1", F.expr("try_divide(2 * precision * recall, precision + recall)"))


def recall_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many false alarms does it take to catch half to all of the bankruptcies?"""
    return recall_cutoffs_frame(md.score_backtest(materialize(md.backtest_frame(panel(spark, tables_dir)))))
