"""Model evaluation over prediction tables.

Each metric is an aggregate over a predictions table, optionally per key,
so one job scores many models or series at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def regression_metrics(pred: DataFrame, actual: str, predicted: str, keys: Sequence[str] = ()) -> DataFrame:
    """MAE, RMSE and R² (1 - MSE / population variance of actuals; null if that is 0)."""
    e = F.col(actual) - F.col(predicted)
    return pred.groupBy(*keys).agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(F.var_pop(actual) > 0, 1 - F.avg(e * e) / F.var_pop(actual)).alias("r2"),
        F.count(F.lit(1)).alias("rows"),
    )


def confusion_matrix(spark: SparkSession, pred: DataFrame, actual: str, predicted: str, classes=(0, 1)) -> DataFrame:
    """Counts per (actual, predicted) class pair, every pair kept (0 when empty)."""
    counts = pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def binary_counts(pred: DataFrame, actual: str, predicted: str, keys: Sequence[str] = ()) -> DataFrame:
    a, p = F.col(actual), F.col(predicted)
    return pred.groupBy(*keys).agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )


def binary_metrics(pred: DataFrame, actual: str, predicted: str, keys: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 of class 1; 0 on an empty denominator."""
    c = binary_counts(pred, actual, predicted, keys)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.withColumn("precision", precision).withColumn("recall", recall).withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def classification_report(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    c = binary_counts(pred, actual, predicted)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def cls(t, f_pos, f_neg):
        p = _ratio(t, t + f_pos)
        r = _ratio(t, t + f_neg)
        return p, r, _ratio(2 * p * r, p + r)

    p1, r1, f1 = cls(tp, fp, fn)
    p0, r0, f0 = cls(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    rows = [
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"), s1.alias("support")),
        F.struct(
            F.lit("accuracy").alias("label"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            _ratio(tp + tn, n).alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("macro avg").alias("label"),
            ((p0 + p1) / 2).alias("precision"),
            ((r0 + r1) / 2).alias("recall"),
            ((f0 + f1) / 2).alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("label"),
            _ratio(p0 * s0 + p1 * s1, n).alias("precision"),
            _ratio(r0 * s0 + r1 * s1, n).alias("recall"),
            _ratio(f0 * s0 + f1 * s1, n).alias("f1"),
            n.alias("support"),
        ),
    ]
    return c.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.label", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("bigint").alias("support")
    )


def score_counts(pred: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score."""
    return pred.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )


def running_totals(df: DataFrame, order_col: str, cols: Sequence[str], descending: bool = False) -> DataFrame:
    """Running sums of ``cols`` in a global order, without a single-partition window.

    Rows are dealt to value ranges by fixed cuts, so a row's range depends on its
    value alone; one total per range is collected and turned into offsets, and each
    range adds its offset to a running sum of its own.  Adds ``cum_<col>`` columns.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = sorted(set(df.agg(F.percentile_approx(order_col, shares)).first()[0] or []))
    at = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(order_col))) if cuts else F.lit(0)
    ranged = df.withColumn("_range", F.coalesce(-at if descending else at, F.lit(0)))
    totals = sorted(ranged.groupBy("_range").agg(*[F.sum(c).alias(c) for c in cols]).collect(), key=lambda r: r["_range"])
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy("_range").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged
    for c in cols:
        before, pairs = 0, []
        for r in totals:
            pairs += [F.lit(r["_range"]), F.lit(before)]
            before += r[c] or 0
        offset = F.create_map(*pairs)[F.col("_range")] if pairs else F.lit(0)
        out = out.withColumn(f"cum_{c}", F.sum(c).over(w) + offset)
    return out.drop("_range")


def roc_curve(spark: SparkSession, pred: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points: (0, 0), then one per distinct score in descending order.

    Rows are first reduced to one count pair per score; the running sums over
    the distinct scores are computed by value range (see :func:`running_totals`).
    """
    counts = score_counts(pred, label, score).withColumn("_one", F.lit(1))
    total = counts.agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("n")).first()
    cum = running_totals(counts, "threshold", ["_pos", "_neg", "_one"], descending=True)
    pts = cum.select(
        F.col("cum__one").cast("int").alias("point"),
        "threshold",
        _ratio(F.col("cum__neg"), F.lit(total["n"] or 0)).alias("fpr"),
        _ratio(F.col("cum__pos"), F.lit(total["p"] or 0)).alias("tpr"),
    )
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], "point int, threshold double, fpr double, tpr double")
    return origin.unionByName(pts)


def roc_auc(pred: DataFrame, label: str, score: str) -> DataFrame:
    """Probability that a positive outranks a negative, ties counting one half.

    Equivalent to the trapezoid area under :func:`roc_curve`.
    """
    counts = score_counts(pred, label, score)
    cum = running_totals(counts, "threshold", ["_neg"], descending=False)
    pairs = cum.withColumn("_neg_below", F.col("cum__neg") - F.col("_neg"))
    return pairs.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
    ).select(
        F.try_divide(F.col("_wins"), F.col("positives") * F.col("negatives")).alias("auc"),
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
    )
