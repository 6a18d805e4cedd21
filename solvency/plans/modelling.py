"""Time splits, variable selection, default models and their evaluation.

Splits are point in time: a statement trains a model only when its whole
default horizon is over by the split date, and tests it when it was public
at the split date and its horizon was still running.  Fits read the data
through Spark aggregations; only coefficients and small moment matrices
reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solvency.models import lasso
from solvency.models.logistic import fit_logistic, fit_logistic_groups, linear_predictor, probability
from solvency.models.moments import group_moments, merge_all
from solvency.operators.cleaning import complete_cases
from solvency.operators.ranking import auc_by_group, roc_points, row_positions
from solvency.operators.reshape import unpivot
from solvency.plans import market as mk
from solvency.operators.windows import forward_fill
from solvency.plans.panel import PANEL_ORDER, fill_both_ways, panel
from solvency.session import materialize
from solvency.sources.schemas import CORE_RATIOS, FEATURES

SPLIT_DATE = "2020-12-31"
TRAIN_YEARS = 5
EPS = 1e-15


# ---------------------------------------------------------------- splits

def split_label(split_date: str, years: int = TRAIN_YEARS):
    """'train' when S - N years <= horizon_end <= S; 'test' when
    publication_date <= S < horizon_end; else NULL.  S - N years keeps month
    and day, 29 February becoming 28 February."""
    s = F.lit(split_date).cast("date")
    start = F.add_months(s, -12 * years)
    train = (F.col("horizon_end") >= start) & (F.col("horizon_end") <= s)
    test = (F.col("publication_date") <= s) & (s < F.col("horizon_end"))
    return F.when(train, F.lit("train")).when(test, F.lit("test"))


def split_frame(panel_df: DataFrame, split_date: str = SPLIT_DATE, years: int = TRAIN_YEARS,
                live: bool = False) -> DataFrame:
    out = panel_df.withColumn("split", split_label(split_date, years)).where(F.col("split").isNotNull())
    if live:
        s = F.lit(split_date).cast("date")
        drop = (F.col("split") == "test") & F.col("filed_date").isNotNull() & (F.col("filed_date") < s)
        out = out.where(~drop)
    return out


def split_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_frame(panel(spark, tables_dir)).select("firm_id", "period_end", "split")


def split_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_frame(panel(spark, tables_dir), live=True).select("firm_id", "period_end", "split")


def split_by_year_frame(panel_df: DataFrame, train=(2000, 2010), test=(2011, 2013)) -> DataFrame:
    y = F.year("publication_date")
    label = (F.when(y.between(*train), F.lit("train")).when(y.between(*test), F.lit("test")))
    return panel_df.withColumn("year", y).withColumn("split", label).where(F.col("split").isNotNull())


def split_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_by_year_frame(panel(spark, tables_dir)).select("firm_id", "period_end", "year", "split")


def modelling_frame(panel_df: DataFrame, split_date: str = SPLIT_DATE, years: int = TRAIN_YEARS,
                    predictors: Sequence[str] = CORE_RATIOS, live: bool = False) -> DataFrame:
    """Complete-case training and test rows around one split date."""
    keep = ["firm_id", "period_end", "publication_date", "horizon_end", "filed_date",
            "defaulted", *predictors]
    rows = complete_cases(panel_df, keep,
                          required=["publication_date", "horizon_end", *predictors])
    out = split_frame(rows, split_date, years, live)
    return out.select("firm_id", "period_end", "split", "publication_date", "horizon_end",
                      "filed_date", "defaulted", *predictors)


def modelling_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modelling_frame(panel(spark, tables_dir))


# ---------------------------------------------------------------- scaling

def standardize_frame(rows: DataFrame, cols: Sequence[str] = CORE_RATIOS) -> DataFrame:
    """z = (x - mean) / population std, both learned on train rows only;
    a constant column gives 0."""
    stats = rows.where(F.col("split") == "train").agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    z = {}
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None:
            z[f"z_{c}"] = F.lit(None).cast("double")
        elif s == 0:
            z[f"z_{c}"] = F.lit(0.0)
        else:
            z[f"z_{c}"] = (F.col(c) - F.lit(m)) / F.lit(s)
    return rows.select("firm_id", "period_end", "split", *[v.alias(k) for k, v in z.items()])


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize_frame(modelling_sets(spark, tables_dir))


# ---------------------------------------------------------------- logistic default model

def coefficient_frame(spark, features, intercept, coefs) -> DataFrame:
    rows = [("intercept", float(intercept))] + [(f, float(b)) for f, b in zip(features, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_default_model(train: DataFrame, features: Sequence[str] = CORE_RATIOS):
    b0, b, _ = fit_logistic(train, features, "defaulted", C=1.0)
    return b0, b


def fit_logistic_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = modelling_sets(spark, tables_dir)
    b0, b = fit_default_model(rows.where(F.col("split") == "train"))
    return coefficient_frame(spark, CORE_RATIOS, b0, b)


def score_frame(rows: DataFrame, features, intercept, coefs) -> DataFrame:
    z = linear_predictor(features, intercept, coefs)
    return rows.select("firm_id", "period_end", "defaulted", probability(z).alias("p"))


def score_default_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = materialize(modelling_sets(spark, tables_dir))
    b0, b = fit_default_model(rows.where(F.col("split") == "train"))
    return score_frame(rows.where(F.col("split") == "test"), CORE_RATIOS, b0, b)


def clipped_log_loss(y="defaulted", p="p"):
    pc = F.least(F.greatest(F.col(p), F.lit(EPS)), F.lit(1.0 - EPS))
    return -F.avg(F.col(y) * F.log(pc) + (F.lit(1.0) - F.col(y)) * F.log(F.lit(1.0) - pc))


def log_loss_frame(scored: DataFrame) -> DataFrame:
    """n and the mean log loss, probabilities clipped to [1e-15, 1 - 1e-15]."""
    return scored.agg(F.count(F.lit(1)).alias("n"), clipped_log_loss().alias("log_loss"))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_loss_frame(score_default_probability(spark, tables_dir))


def classification_metrics_frame(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    pred = F.col("p") > F.lit(threshold)
    y1 = F.col("defaulted") == 1
    c = scored.agg(F.count_if(pred & y1).alias("tp"), F.count_if(pred & ~y1).alias("fp"),
                   F.count_if(~pred & ~y1).alias("tn"), F.count_if(~pred & y1).alias("fn"))

    def ratio(num, den):
        return F.when(den != 0, num / den)

    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        F.lit(float(threshold)).alias("threshold"), "tp", "fp", "tn", "fn",
        ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
        .alias("accuracy"),
        prec.alias("precision"), rec.alias("recall"),
        ratio(F.lit(2.0) * prec * rec, prec + rec).alias("f1"))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_metrics_frame(score_default_probability(spark, tables_dir))


# ---------------------------------------------------------------- ROC

def roc_curve(spark: SparkSession, tables_dir: str, score: str = "TLTA") -> DataFrame:
    return roc_points(panel(spark, tables_dir), score, "defaulted")


def feature_auc_frame(panel_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """AUC of every feature as a default score: features are unpivoted to
    (score, value, label) and ranked per score name in parallel.  A feature
    without values has n = 0 and no area."""
    long = unpivot(panel_df, features, "score", "value", keep=["defaulted"])
    areas = auc_by_group(long, ["score"], "value", "defaulted").select("score", "n", "positives", "auc")
    names = panel_df.sparkSession.createDataFrame([(f,) for f in features], "score string")
    return names.join(areas, "score", "left").na.fill(0, ["n", "positives"])


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_auc_frame(panel(spark, tables_dir))


# ---------------------------------------------------------------- year split model

def logit_train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on 2000-2010 publications, report log loss on 2011-2013."""
    rows = split_by_year_frame(complete_cases(panel(spark, tables_dir), required=CORE_RATIOS))
    rows = rows.select("firm_id", "period_end", "split", "defaulted", *CORE_RATIOS).persist(
        StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                       F.sum("defaulted").alias("d")).collect()
    c = {r["split"]: (r["n"], r["d"] or 0) for r in counts}
    n_train, d_train = c.get("train", (0, 0))
    n_test, d_test = c.get("test", (0, 0))
    ll = None
    if n_train > 0 and n_test > 0 and 0 < d_train < n_train:
        b0, b = fit_default_model(train)
        ll = log_loss_frame(score_frame(test, CORE_RATIOS, b0, b)).first()["log_loss"]
    rows.unpersist()
    return spark.createDataFrame(
        [(int(n_train), int(n_test), int(d_train), int(d_test), ll)],
        "n_train long, n_test long, train_defaults long, test_defaults long, log_loss double")


# ---------------------------------------------------------------- backtest

def backtest_frame(panel_df: DataFrame, first_year: int = 2005, last_year: int = 2020,
                   years: int = TRAIN_YEARS) -> DataFrame:
    """Train and test rows around each year end: a row for each split a statement belongs to."""
    base = complete_cases(panel_df, required=["publication_date", "horizon_end", *CORE_RATIOS])
    splits = F.array(*[F.lit(dt.date(y, 12, 31)) for y in range(first_year, last_year + 1)])
    own = F.filter(splits, lambda s: (F.add_months(s, -12 * years) <= F.col("horizon_end")) & (F.col("publication_date") <= s))
    return base.select("firm_id", "period_end", "publication_date", "horizon_end", "defaulted", *CORE_RATIOS,
                       F.explode(own).alias("split_date")).withColumn(
        "split", F.when(F.col("horizon_end") <= F.col("split_date"), "train").otherwise("test"))


def score_backtest(rows: DataFrame) -> DataFrame:
    """Rows of a backtest with ``p``, each from the model of its own split.

    All models are fitted together by grouped Newton passes.  Splits whose train rows
    lack a class have no model and are left out.
    """
    classes = rows.where("split = 'train'").groupBy("split_date").agg(
        F.min("defaulted").alias("low"), F.max("defaulted").alias("high")).where("low < high")
    dates = [r["split_date"] for r in classes.collect()]
    train = rows.where((F.col("split") == "train") & F.col("split_date").isin(dates))
    models = fit_logistic_groups(train, CORE_RATIOS, "defaulted", "split_date") if dates else {}
    coefs = rows.sparkSession.createDataFrame(
        [(d, float(m[0]), *map(float, m[1])) for d, m in models.items()],
        "split_date date, _b0 double, " + ", ".join(f"_b_{c} double" for c in CORE_RATIOS))
    z = F.col("_b0")
    for c in CORE_RATIOS:
        z = z + F.col(f"_b_{c}") * F.col(c)
    # One coefficient row per split date: bounded by the parameters.
    return rows.join(F.broadcast(coefs), "split_date").select(*rows.columns, probability(z).alias("p"))


def rolling_backtest(spark: SparkSession, tables_dir: str, first_year: int = 2005,
                     last_year: int = 2020, years: int = TRAIN_YEARS) -> DataFrame:
    """Walk-forward evaluation at each year end: sizes of both sets, log loss and AUC per split."""
    rows = materialize(backtest_frame(panel(spark, tables_dir), first_year, last_year, years))
    counts = {(r["split_date"], r["split"]): (r["n"], r["d"]) for r in rows.groupBy(
        "split_date", "split").agg(F.count(F.lit(1)).alias("n"),
                                   F.sum("defaulted").alias("d")).collect()}
    scored = score_backtest(rows).where("split = 'test'")
    ll = {r["split_date"]: r["log_loss"] for r in
          scored.groupBy("split_date").agg(clipped_log_loss().alias("log_loss")).collect()}
    auc = {r["split_date"]: r["auc"] for r in
           auc_by_group(scored, ["split_date"], "p", "defaulted").collect()}
    out = []
    for d in (dt.date(y, 12, 31) for y in range(first_year, last_year + 1)):
        n_tr = counts.get((d, "train"), (0, 0))[0]
        n_te, d_te = counts.get((d, "test"), (0, 0))
        both_classes = 0 < d_te < n_te
        out.append((d, int(n_tr), int(n_te), int(d_te), *((ll.get(d), auc.get(d)) if both_classes else (None, None))))
    return spark.createDataFrame(out, "split_date date, n_train long, n_test long, "
                                      "test_defaults long, log_loss double, auc double")


# ---------------------------------------------------------------- variable selection

def selection_rows(panel_df: DataFrame, backfill: bool = True, full_sample: bool = True,
                   split_date: str = SPLIT_DATE, years: int = TRAIN_YEARS) -> DataFrame:
    """Panel rows with the 50 features filled within firm and complete.

    By default features are filled forward then backward (looking ahead in
    time) and all rows are kept, as in variable selection on the full sample;
    ``backfill=False`` fills forward only, and ``full_sample=False`` keeps
    only the training window of the point-in-time split at ``split_date``.
    """
    filled = fill_both_ways(panel_df) if backfill else forward_fill(
        panel_df, FEATURES, ["firm_id"], PANEL_ORDER)
    rows = complete_cases(filled, ["firm_id", "publication_date", "period_end", "horizon_end",
                                   "filed_date", "defaulted", *FEATURES],
                          required=["publication_date", "horizon_end", *FEATURES])
    if not full_sample:
        rows = split_frame(rows, split_date, years).where(F.col("split") == "train").drop("split")
    return rows.drop("filed_date")


def select_variables_lasso(spark: SparkSession, tables_dir: str, alpha: float = 0.1,
                           backfill: bool = True, full_sample: bool = True,
                           split_date: str = SPLIT_DATE, years: int = TRAIN_YEARS) -> DataFrame:
    """Fixed-penalty linear Lasso of the 0/1 label on the unscaled features
    (on the full sample by default, else on the ``years`` before ``split_date``);
    one row per feature with its coefficient."""
    rows = selection_rows(panel(spark, tables_dir), backfill, full_sample, split_date, years)
    m = group_moments(rows, FEATURES, "defaulted")[None]
    _, b = lasso.fit_unscaled(m, alpha)
    out = [(f, float(v), bool(v != 0)) for f, v in zip(FEATURES, b)]
    return spark.createDataFrame(out, "feature string, coefficient double, selected boolean")


def tune_lasso(rows: DataFrame, alphas=lasso.ALPHAS, folds: int = 5):
    """Tune the penalty by contiguous cross-validation and refit on all rows.

    The rows are cached; row positions in (firm, publication, period) order give
    the folds; two passes build each fold's moments, and all fits run from them.
    Returns the (alpha, mean error) pairs, the best alpha and the refit's moments.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    n = rows.count()
    if n < folds:
        rows.unpersist()
        raise ValueError(f"{n} complete rows cannot make {folds} folds")
    pos = row_positions(rows, ["firm_id", "publication_date", "period_end"])
    with_fold = pos.withColumn("fold", lasso.contiguous_fold(F.col("position"), n, folds))
    parts = group_moments(with_fold, FEATURES, "defaulted", group="fold")
    rows.unpersist()
    scores = lasso.cross_validate(parts, alphas)
    return scores, min(scores, key=lambda t: (t[1], t[0]))[0], merge_all(parts.values())


def lasso_cv_select(spark: SparkSession, tables_dir: str, alphas=lasso.ALPHAS,
                    folds: int = 5, backfill: bool = True, full_sample: bool = True,
                    split_date: str = SPLIT_DATE, years: int = TRAIN_YEARS) -> DataFrame:
    """Mean held-out error at each Lasso penalty, and the features that a refit
    with the best one keeps (rows as in ``select_variables_lasso``)."""
    rows = selection_rows(panel(spark, tables_dir), backfill, full_sample, split_date, years)
    scores, best, moments = tune_lasso(rows, alphas, folds)
    _, beta = lasso.fit_standardized(moments, best)
    chosen_names = sorted(f for f, v in zip(FEATURES, beta) if v != 0)
    out = [(a, mse, a == best, chosen_names if a == best else None) for a, mse in scores]
    schema = T.StructType([T.StructField("alpha", T.DoubleType()), T.StructField("mean_mse", T.DoubleType()),
                           T.StructField("chosen", T.BooleanType()),
                           T.StructField("selected", T.ArrayType(T.StringType()))])
    return spark.createDataFrame(out, schema)


# ---------------------------------------------------------------- market features

def panel_with_market_features_frame(panel_df: DataFrame, linked: DataFrame,
                                     rows: int | None = None) -> DataFrame:
    feats = mk.trailing_features_frame(
        panel_df.select("firm_id", "period_end", "publication_date"), linked, rows=rows)
    j = panel_df.join(feats.select("firm_id", "period_end", "n_days", "price_change",
                                   "price_dispersion"), ["firm_id", "period_end"], "left")
    return j.select("firm_id", "period_end", "defaulted", *FEATURES,
                    F.coalesce(F.col("n_days"), F.lit(0)).cast("long").alias("n_days"),
                    "price_change", "price_dispersion")


def panel_with_market_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_with_market_features_frame(panel(spark, tables_dir), *mk.counted_links(spark, tables_dir))


MARKET_PREDICTORS = [*CORE_RATIOS, "price_change", "price_dispersion"]


def market_features_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic default model on the core ratios plus trailing price change
    and dispersion, point-in-time split at 2020-12-31."""
    p = materialize(panel(spark, tables_dir))  # read by both branches below
    feats = panel_with_market_features_frame(p, *mk.counted_links(spark, tables_dir))
    split = split_frame(p).select("firm_id", "period_end", "split")
    rows = (complete_cases(feats.join(split, ["firm_id", "period_end"]), required=MARKET_PREDICTORS)
            .select("firm_id", "period_end", "split", "defaulted", *MARKET_PREDICTORS)
            .persist(StorageLevel.MEMORY_AND_DISK))
    c = {r["split"]: (r["n"], r["d"] or 0) for r in rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum("defaulted").alias("d")).collect()}
    n_tr, d_tr = c.get("train", (0, 0))
    n_te, d_te = c.get("test", (0, 0))
    ll = auc = None
    if n_te and 0 < d_tr < n_tr:
        b0, b, _ = fit_logistic(rows.where(F.col("split") == "train"), MARKET_PREDICTORS, "defaulted")
        scored = score_frame(rows.where(F.col("split") == "test"), MARKET_PREDICTORS, b0, b)
        ll = log_loss_frame(scored).first()["log_loss"]
        auc = auc_by_group(scored, [], "p", "defaulted").first()["auc"]
    rows.unpersist()
    return spark.createDataFrame([(int(n_tr), int(n_te), int(d_te), ll, auc)],
                                 "n_train long, n_test long, test_defaults long, "
                                 "log_loss double, auc double")


# ---------------------------------------------------------------- boosted trees

def score_with_trees(rows: DataFrame, features: Sequence[str] = FEATURES, max_iter: int = 30,
                     max_depth: int = 3, seed: int = 7) -> DataFrame:
    """Add the probability of default ``p`` by boosted trees fitted on the train rows.

    Every row gets one, whatever it lacks: each feature has a second one that
    tells where it is missing, so trees can split there.  The trees' margin is turned
    into a probability by a logistic fit on the train rows.  ``p`` is missing where
    the train rows lack a class.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    values = [F.coalesce(F.col(c), F.lit(0.0)) for c in features]
    gaps = [F.col(c).isNull().cast("double") for c in features]
    rows = materialize(rows.withColumn("_features", array_to_vector(F.array(*values, *gaps)))
                       .withColumn("_label", F.col("defaulted").cast("double")))
    train = rows.where(F.col("split") == "train")
    if train.select("_label").distinct().count() < 2:
        return rows.drop("_features", "_label").withColumn("p", F.lit(None).cast("double"))
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=max_iter, maxDepth=max_depth, seed=seed).fit(train)
    scored = trees.transform(rows).withColumn("_margin", vector_to_array("rawPrediction")[1])
    b0, b, _ = fit_logistic(scored.where(F.col("split") == "train"), ["_margin"], "_label")
    scored = scored.withColumn("p", probability(linear_predictor(["_margin"], b0, b)))
    return scored.select(*[c for c in rows.columns if not c.startswith("_")], "p")


def fit_boosted_trees(spark: SparkSession, tables_dir: str, split_date: str = SPLIT_DATE,
                      years: int = TRAIN_YEARS) -> DataFrame:
    """Boosted trees' probability of default for every test statement of the
    point-in-time split, from the 50 panel features, missing ones included."""
    scored = score_with_trees(split_frame(panel(spark, tables_dir), split_date, years))
    return scored.where(F.col("split") == "test").select("firm_id", "period_end", "defaulted", "p")


def lasso_path(spark: SparkSession, tables_dir: str, alphas=lasso.ALPHAS) -> DataFrame:
    """Lasso coefficients of the 50 features along the penalty grid (features
    standardised on all selection rows, coefficients on the original scale),
    showing the order in which variables enter.  One moments pass serves
    every fit.  One row per (alpha, feature)."""
    rows = selection_rows(panel(spark, tables_dir))
    m = group_moments(rows, FEATURES, "defaulted")[None]
    out = []
    for a in alphas:
        _, beta = lasso.fit_standardized(m, a)
        out += [(float(a), f, float(b), bool(b != 0)) for f, b in zip(FEATURES, beta)]
    return spark.createDataFrame(out, "alpha double, feature string, coefficient double, "
                                      "selected boolean")
