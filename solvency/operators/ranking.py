"""Rank-based operators that scale: running sums, ROC curves, AUC, exact
quantiles and row positions.

A running sum over a whole table is the classic trap: a window without a
partition puts every row in one task.  ``running_sum`` instead sorts the rows
into ranges, as many as the data needs, runs the window inside each range in
parallel, and adds the totals of the earlier ranges: one small row per range,
and one more per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvency.session import materialize

RANGE = "_rank_range"
GROUP = "_rank_group"


def _with_group(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(GROUP, F.lit(0)), [GROUP]


def running_sum(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                sum_cols: dict[str, Column], descending: bool = False,
                buckets: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``sum_cols`` (name -> expression) in
    the order of ``order_cols`` within each group.

    The order must be total within a group (ties would be summed in an
    arbitrary order).  ``buckets`` fixes the number of ranges; without it, adaptive
    execution sizes them, up to ``spark.sql.shuffle.partitions``.  The sorted rows are
    saved once, so that each row keeps its range in all later steps.
    """
    data, groups = _with_group(df, group_cols)
    orders = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    ranges = [*map(F.col, groups), *orders]
    data = data.repartitionByRange(buckets, *ranges) if buckets else data.repartitionByRange(*ranges)
    data = materialize(data.withColumns({RANGE: F.spark_partition_id()} | {f"_v_{k}": v for k, v in sum_cols.items()}))
    earlier = Window.partitionBy(*groups).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (data.groupBy(*groups, RANGE).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sum_cols])
               .select(*groups, RANGE, *[F.coalesce(F.sum(f"_t_{k}").over(earlier), F.lit(0)).alias(f"_o_{k}")
                                         for k in sum_cols]))
    w = (Window.partitionBy(*groups, RANGE).orderBy(*orders)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = data.join(offsets, [*groups, RANGE]).withColumns(
        {k: F.sum(f"_v_{k}").over(w) + F.col(f"_o_{k}") for k in sum_cols})
    return out.select(*df.columns, *sum_cols)


def label_counts(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score (NULL scores ignored)."""
    return (df.where(F.col(score).isNotNull())
              .groupBy(*group_cols, score)
              .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
                   F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg")))


def roc_points(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (),
               buckets: int | None = None) -> DataFrame:
    """One row per distinct score t: tp and fp = positives and negatives
    scoring >= t, tpr = tp / P and fpr = fp / N (NULL when a class is empty)."""
    counts = label_counts(df, group_cols, score, label)
    cum = running_sum(counts, group_cols, [score], {"tp": F.col("pos"), "fp": F.col("neg")},
                      descending=True, buckets=buckets)
    if group_cols:
        totals = cum.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
        cum = cum.join(totals, list(group_cols), "inner")
    else:
        # Two class totals: scalars, used as literals rather than joined.
        t = cum.agg(F.sum("pos"), F.sum("neg")).first()
        cum = cum.withColumns({"P": F.lit(t[0] or 0), "N": F.lit(t[1] or 0)})
    out = cum.select(
        *group_cols, F.col(score).alias("threshold"), F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("tp") / F.col("P")).alias("tpr"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("fp") / F.col("N")).alias("fpr"))
    return out


def auc_by_group(df: DataFrame, group_cols: Sequence[str], score: str, label: str,
                 buckets: int | None = None) -> DataFrame:
    """Area under the ROC curve per group: the share of (positive, negative)
    pairs where the positive scores higher, ties counting one half.

    Computed from negatives ranked below each distinct score, never by
    forming pairs.  Columns: group columns, n, positives, auc.
    """
    counts = label_counts(df, group_cols, score, label)
    cum = running_sum(counts, group_cols, [score], {"cneg": F.col("neg")}, buckets=buckets)
    cum, groups = _with_group(cum, group_cols)
    agg = cum.groupBy(*groups).agg(
        (F.sum("pos") + F.sum("neg")).cast("long").alias("n"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("cneg") - F.lit(0.5) * F.col("neg"))).alias("_num"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives").cast("double") * F.col("negatives")))
    out = agg.select(*groups, "n", "positives", auc.alias("auc"))
    return out.drop(GROUP) if not group_cols else out


def row_positions(df: DataFrame, order_cols: Sequence[str], name: str = "position",
                  buckets: int | None = None) -> DataFrame:
    """0-based position of each row in the total order of ``order_cols``."""
    out = running_sum(df, [], order_cols, {"_one": F.lit(1)}, buckets=buckets)
    return out.withColumn(name, (F.col("_one") - 1).cast("long")).drop("_one")


def shared_ranks(df: DataFrame, score: str, name: str = "rank") -> DataFrame:
    """Add 1 + the number of rows with a higher ``score``; equal scores share a rank.

    Counts each distinct score and sums the counts, so no task sees all rows.  A
    missing score has no rank.
    """
    counts = df.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("_score")).agg(F.count(F.lit(1)).alias("_rows"))
    above = running_sum(counts, [], ["_score"], {"_upto": F.col("_rows")}, descending=True).select(
        "_score", (F.col("_upto") - F.col("_rows") + 1).cast("long").alias(name))
    return df.join(above, F.col(score) == F.col("_score"), "left").drop("_score")


def exact_quantiles(long_df: DataFrame, group: str, value: str, probs: Sequence[float],
                    buckets: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles per group, exactly, at any size.

    Position (count - 1) * q in sorted order, interpolated between the values
    at its floor and ceiling.  Distinct values are counted first and a
    running count locates each needed rank, so no group is ever gathered.
    Columns: group, count, and ``q<index>`` for each requested probability.
    """
    counts = long_df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_sum(counts, [group], [value], {"_cum": F.col("_c")}, buckets=buckets)
    cum = cum.withColumn("_lo_rank", F.col("_cum") - F.col("_c"))
    n = cum.groupBy(group).agg(F.sum("_c").alias("count"))
    targets = []
    for i, q in enumerate(probs):
        h = (F.col("count") - 1) * F.lit(float(q))
        targets.append(n.select(group, "count", F.lit(i).alias("_qi"), h.alias("_h"),
                                F.floor(h).alias("_k"), F.lit(0).alias("_side")))
        targets.append(n.select(group, "count", F.lit(i).alias("_qi"), h.alias("_h"),
                                F.ceil(h).alias("_k"), F.lit(1).alias("_side")))
    t = targets[0]
    for more in targets[1:]:
        t = t.unionByName(more)
    t = t.withColumnRenamed(group, "_tg").withColumnRenamed("count", "_tn")
    # Groups x probabilities x 2 target ranks: bounded by the parameters.
    hit = cum.join(F.broadcast(t), (F.col(group) == F.col("_tg")) & (F.col("_k") >= F.col("_lo_rank"))
                   & (F.col("_k") < F.col("_cum")), "inner").select(
        F.col("_tg").alias(group), F.col("_tn").alias("count"), "_qi", "_h", "_k", "_side", value)
    picked = hit.groupBy(group, "count", "_qi", "_h").pivot("_side", [0, 1]).agg(F.first(value))
    interp = F.col("0") + (F.col("1") - F.col("0")) * (F.col("_h") - F.floor("_h"))
    res = picked.select(group, "count", "_qi", interp.alias("_q"))
    wide = res.groupBy(group, "count").pivot("_qi", list(range(len(probs)))).agg(F.first("_q"))
    return wide.select(group, "count", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])
