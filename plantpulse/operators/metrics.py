"""Model quality as DataFrames: one aggregation per metric table.

Nothing is pulled to the driver except tables whose size is bounded by the
number of classes or clusters (never by the number of rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, RMSE, MAE and R² = 1 - SSE/SST over rows with a non-null label and prediction.

    SST is n times the population variance of the label, which Spark merges
    in a numerically stable way; R² is null when SST is 0 or there are no rows.
    """
    pairs = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    stats = pairs.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(err * err).alias("sse"),
                      F.avg(F.abs(err)).alias("mae"),
                      (F.var_pop(label) * F.count(F.lit(1))).alias("sst"))
    return stats.select(
        "n",
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        "mae",
        F.when((F.col("n") > 0) & (F.col("sst") > 0), 1 - F.col("sse") / F.col("sst")).alias("r2"))


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, accuracy and F1 weighted by actual class frequency.

    Per class c, F1 = 2PR/(P+R) = 2 tp / (actual + predicted), and 0 when c
    is never predicted correctly. Everything comes from the confusion counts,
    a table of at most classes² rows.
    """
    pairs = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()) \
        .select(F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p"))
    confusion = pairs.groupBy("y", "p").count()
    by_class = confusion.select(
        F.explode(F.array(
            F.struct(F.col("y").alias("c"), F.col("count").alias("actual"), F.lit(0).cast("bigint").alias("pred"),
                     F.when(F.col("y") == F.col("p"), F.col("count")).otherwise(0).alias("tp")),
            F.struct(F.col("p").alias("c"), F.lit(0).cast("bigint").alias("actual"), F.col("count").alias("pred"),
                     F.lit(0).cast("bigint").alias("tp")))).alias("s")).select("s.*") \
        .groupBy("c").agg(F.sum("actual").alias("actual"), F.sum("pred").alias("pred"), F.sum("tp").alias("tp"))
    per_class_f1 = F.when(F.col("tp") > 0, 2 * F.col("tp") / (F.col("actual") + F.col("pred"))).otherwise(0.0)
    totals = by_class.agg(F.sum("actual").alias("n"), F.sum("tp").alias("correct"),
                          F.sum(F.col("actual") * per_class_f1).alias("weighted"))
    return totals.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"),
        F.when(F.col("n") > 0, F.col("weighted") / F.col("n")).alias("f1"))


def silhouette_table(points: DataFrame, features: Sequence[str], group: str) -> tuple[DataFrame, int]:
    """Per-point silhouette with squared Euclidean distance, without pairing points.

    For a group h of n_h points with sums S1_h = Σy and S2_h = Σ|y|², the mean
    squared distance from x to its points is |x|² + S2_h/n_h - 2 x·S1_h/n_h.
    The group statistics (one row per group) are collected and inlined as
    literals, so every point is scored in a single pass. ``a`` excludes the
    point itself (factor n/(n-1)); a one-point group scores 0, as does a point
    with a = b = 0. Returns the frame with an ``s`` column and the group count.
    """
    pts = points.where(F.col(group).isNotNull())
    for f in features:
        pts = pts.where(F.col(f).isNotNull())
    sq = sum((F.col(f) * F.col(f) for f in features), F.lit(0.0))
    stats = pts.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.sum(sq).alias("s2"),
        *[F.sum(f).alias(f"s1_{i}") for i, f in enumerate(features)]).collect()
    if len(stats) < 2:
        return pts.withColumn("s", F.lit(None).cast("double")), len(stats)
    norm = sq
    dist = {}
    for r in stats:
        n = r["n"]
        dot = sum((F.col(f) * F.lit(float(r[f"s1_{i}"])) for i, f in enumerate(features)), F.lit(0.0))
        dist[r[group]] = (norm + F.lit(float(r["s2"]) / n) - 2 * dot / F.lit(float(n)), n)
    a = F.lit(None).cast("double")
    own_n = F.lit(None).cast("bigint")
    for g, (d, n) in dist.items():
        own = F.col(group) == F.lit(g)
        a = F.when(own, d * F.lit(n / (n - 1) if n > 1 else 0.0)).otherwise(a)
        own_n = F.when(own, F.lit(n)).otherwise(own_n)
    b = F.least(*[F.when(F.col(group) != F.lit(g), d) for g, (d, _) in dist.items()])
    scored = pts.withColumn("_a", F.greatest(a, F.lit(0.0))).withColumn("_b", F.greatest(b, F.lit(0.0))) \
        .withColumn("_n", own_n)
    top = F.greatest(F.col("_a"), F.col("_b"))
    s = F.when((F.col("_n") <= 1) | (top == 0), F.lit(0.0)).otherwise((F.col("_b") - F.col("_a")) / top)
    return scored.withColumn("s", s).drop("_a", "_b", "_n"), len(stats)


def mean_silhouette(points: DataFrame, features: Sequence[str], group: str) -> DataFrame:
    """One row: n points, groups, and the mean silhouette (null with fewer than 2 groups)."""
    scored, groups = silhouette_table(points, features, group)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg("s").alias("silhouette")) \
        .select("n", F.lit(groups).cast("bigint").alias("groups"), "silhouette")


def class_distribution(pairs: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per class among labels ('actual') and among predictions ('predicted')."""
    stacked = pairs.select(F.explode(F.array(
        F.struct(F.lit("actual").alias("kind"), F.col(label).cast("double").alias("class")),
        F.struct(F.lit("predicted").alias("kind"), F.col(prediction).cast("double").alias("class")))).alias("s"))
    return stacked.select("s.*").groupBy("kind", "class").agg(F.count(F.lit(1)).alias("rows"))


def bin_column(value: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """1-based equal-width bin over [lo, hi], clamped to 1..bins; all in bin 1 if hi = lo."""
    if lo is None or hi is None or hi == lo:
        return F.lit(1)
    raw = F.floor((value - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)) + 1
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).cast("int")


def binned_agreement(pairs: DataFrame, actual: str, predicted: str, bins: int = 20) -> DataFrame:
    """Counts per (actual_bin, predicted_bin) over the range of the actual values."""
    bounds = pairs.agg(F.min(actual).alias("lo"), F.max(actual).alias("hi")).collect()[0]
    lo, hi = bounds["lo"], bounds["hi"]
    return pairs.groupBy(bin_column(F.col(actual), lo, hi, bins).alias("actual_bin"),
                         bin_column(F.col(predicted), lo, hi, bins).alias("predicted_bin")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def cluster_sizes(scored: DataFrame, cluster: str, model_name: str) -> DataFrame:
    """Rows per cluster value (null included) for one model."""
    return scored.groupBy(F.col(cluster).cast("int").alias("cluster")) \
        .agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit(model_name).alias("model"), "cluster", "rows")
