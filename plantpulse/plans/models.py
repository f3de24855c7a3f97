"""Train, save, load, score and evaluate each plant's four models.

Training per plant:

1. Build the training table: rows are cut chronologically over all assets
   (earliest 85% train), the label index (plant B) and the lag fill values are
   learned from training rows only, and the table is written to the shared
   folder, which also cuts the lineage for the many fits that follow.
2. Fit the supervised recipes on training rows.
3. Choose k for the clustering recipes by silhouette over k = 2..10, then fit
   them with the chosen k.
4. Save every model by name with its label index and fill values; report
   hold-out metrics.

Later jobs load models by name and score without refitting any stage.
"""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler

from plantpulse.operators import metrics
from plantpulse.operators import recipes as rc
from plantpulse.operators.labels import fit_label_index
from plantpulse.operators.ordering import chronological_cut
from plantpulse.operators.silhouettes import mean_silhouettes
from plantpulse.plans.features import (
    _B_TABLE,
    TRAIN_FRACTION,
    FeatureFit,
    build_features,
    data_key,
    featurize,
    reusable,
    row_features,
    training_columns,
    usable_readings,
)
from plantpulse.schemas import LAG_OFFSETS, PLANT_A, PLANT_B, PLANTS, Plant
from plantpulse.session import list_names, path_exists, shared_dir, stage_table

METRIC_SCHEMA = "model string, metric string, value double, n_test bigint"
# Independent fits (the k search, the supervised recipes) run as concurrent Spark
# jobs, as MLlib's own tuning does with its ``parallelism`` parameter.
FIT_PARALLELISM = 4
K_SCHEMA = "k int, silhouette double, chosen boolean"


def _source(plant: Plant) -> str:
    return "plant_a_readings" if plant.name == "A" else "plant_b_readings"


def model_root(spark: SparkSession, data_dir: str, plant: Plant) -> str:
    """Folder of a plant's training runs, keyed by the input data."""
    return shared_dir(spark, "models", data_key(spark, data_dir, _source(plant)), plant.name)


def new_run(spark: SparkSession, data_dir: str, plant: Plant) -> str:
    """A folder of its own for a training run; names sort by time."""
    return os.path.join(model_root(spark, data_dir, plant), f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_run(spark: SparkSession, data_dir: str, plant: Plant) -> str | None:
    """The newest complete training run; one that was cut short is never used."""
    root = model_root(spark, data_dir, plant)
    runs = (os.path.join(root, name) for name in reversed(list_names(spark, root)))
    return next((run for run in runs if path_exists(spark, os.path.join(run, "_complete", "_SUCCESS"))), None)


@dataclass
class PlantModels:
    """A plant's fitted models with what their features were learned from."""

    plant: Plant
    models: dict[str, PipelineModel]
    fit: FeatureFit
    k: int
    # Hold-out metrics as training reported them, by model and metric.
    reported: dict[tuple[str, str], float | None] = field(default_factory=dict)

    @property
    def power_rmse(self) -> float | None:
        """Usual error of the power forecast."""
        return self.reported.get((f"power_forecast_{self.plant.name.lower()}", "rmse"))


# ---------------------------------------------------------------- persistence

def save_model(spark: SparkSession, root: str, name: str, model: PipelineModel, fit: FeatureFit,
               label_index: StringIndexerModel | None) -> None:
    """Save a pipeline under its name together with its label index and fill values."""
    path = os.path.join(root, name)
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    if label_index is not None:
        label_index.write().overwrite().save(os.path.join(path, "label_index"))
    fills = [(c, float(v)) for c, v in fit.fills.items()]
    spark.createDataFrame(fills, "column string, fill_value double").coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(path, "fills"))


def load_model(spark: SparkSession, root: str, name: str) -> tuple[PipelineModel, FeatureFit]:
    """Load a saved pipeline with its label index and fill values."""
    path = os.path.join(root, name)
    model = PipelineModel.load(os.path.join(path, "pipeline"))
    labels: list[str] = []
    if path_exists(spark, os.path.join(path, "label_index")):
        labels = list(StringIndexerModel.load(os.path.join(path, "label_index")).labels)
    fills = {r["column"]: r["fill_value"] for r in spark.read.parquet(os.path.join(path, "fills")).collect()}
    return model, FeatureFit(labels, fills)


# ------------------------------------------------------------------ training

def select_k(spark: SparkSession, recipe: rc.Recipe, space_rows: DataFrame) -> DataFrame:
    """Silhouette of a Euclidean k-means for each k, and the chosen k."""
    return search_k(spark, recipe, space_rows)[0]


def search_k(spark: SparkSession, recipe: rc.Recipe, space_rows: DataFrame) -> tuple[DataFrame, KMeansModel]:
    """Silhouette of a Euclidean k-means (seed 42) for each k in 2..10 on the training vectors, and the best model.

    ``space_rows`` should be a stored table: each fit then keeps the vectors in blocks of its own,
    while a cached frame would be decoded again in every iteration. The chosen k has the
    highest silhouette, the smallest k on ties.
    """
    data = space_rows.select(recipe.space)

    def fit_k(k: int) -> KMeansModel:
        return KMeans(k=k, seed=rc.SEED, featuresCol=recipe.space, predictionCol="_c", solver="block").fit(data)

    with ThreadPoolExecutor(FIT_PARALLELISM) as pool:
        fitted = list(pool.map(fit_k, rc.K_RANGE))
    values = mean_silhouettes(data, recipe.space, [np.array(model.clusterCenters()) for model in fitted])
    scores = [(k, float(value), model) for k, value, model in zip(rc.K_RANGE, values, fitted)]
    best, _, model = max(scores, key=lambda t: (t[1], -t[0]))
    return spark.createDataFrame([(k, s, k == best) for k, s, _ in scores], K_SCHEMA), model


def _label_index(fit_rows: DataFrame, plant: Plant) -> StringIndexerModel | None:
    return fit_label_index(fit_rows, "status") if plant.name == "B" else None


def build_training_table(spark: SparkSession, data_dir: str, plant: Plant, root: str):
    """Training table with ``ts`` and ``is_train``, written to the model folder and read back."""
    usable, _ = usable_readings(spark, data_dir, plant)
    usable = reusable(usable)
    feats = build_features(usable, plant, fit_on_train=True, materialize=False)
    path = os.path.join(root, "training_table")
    cols = ["ts", *training_columns(plant), "is_train"]
    feats.frame.select(*cols).write.mode("overwrite").parquet(path)
    index = _label_index(usable.where(feats.cut.train_mask()), plant)
    return spark.read.parquet(path), feats, index


def train_plant(spark: SparkSession, data_dir: str, plant: Plant, save: bool = True) -> tuple[PlantModels, DataFrame]:
    """Fit (and save) the plant's four models; return them with their hold-out metrics."""
    root = new_run(spark, data_dir, plant)
    table, feats, index = build_training_table(spark, data_dir, plant, root)
    table = table.persist()
    train = table.where("is_train")
    models: dict[str, PipelineModel] = {}
    k_table = None
    k = 0
    supervised = rc.forecasts(plant.name)
    with ThreadPoolExecutor(FIT_PARALLELISM) as pool:
        fitted_models = pool.map(lambda r: rc.fit_supervised(r, rc.complete_rows(train, r)), supervised)
        models.update({r.name: m for r, m in zip(supervised, fitted_models)})
    cluster = next(r for r in rc.plant_recipes(plant.name) if r.kind == rc.CLUSTERS)
    ctrain = rc.complete_rows(train, cluster)
    space = rc.fit_feature_space(cluster, ctrain)
    vectors = stage_table(space.transform(ctrain).select(cluster.space), "vectors")
    k_table, euclidean = search_k(spark, cluster, vectors)
    k = k_table.where("chosen").first()["k"]
    models[cluster.name] = rc.fit_clusters(cluster, vectors, k, space)
    for recipe in rc.plant_recipes(plant.name):
        if recipe.kind == rc.PSEUDO_LABEL:
            # The pseudo-labels come from the same features as the clusters, so they share the fitted
            # space, and the search has already fitted their k-means.
            assert recipe.features == cluster.features and recipe.space == cluster.space
            models[recipe.name] = rc.fit_pseudo_label(recipe, vectors, euclidean, space)

    fitted = PlantModels(plant, models, feats.fit, k)
    n_test = feats.cut.n - feats.cut.n_train
    metric_rows = evaluate(fitted, table.where(~F.col("is_train")), n_test)
    table.unpersist()
    metric_df = spark.createDataFrame(metric_rows, METRIC_SCHEMA)
    if not save:
        return fitted, metric_df
    with ThreadPoolExecutor(FIT_PARALLELISM) as pool:
        list(pool.map(lambda item: save_model(spark, root, item[0], item[1], feats.fit, index), models.items()))
    k_table.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "select_k"))
    metric_df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "train_metrics"))
    spark.createDataFrame([(k,)], "k int").write.mode("overwrite").parquet(os.path.join(root, "_complete"))
    return fitted, spark.read.parquet(os.path.join(root, "train_metrics"))


def load_plant(spark: SparkSession, data_dir: str, plant: Plant) -> PlantModels:
    """Load a plant's saved models, training them first if they are not there yet."""
    root = latest_run(spark, data_dir, plant)
    if root is None:
        train_plant(spark, data_dir, plant)
        root = latest_run(spark, data_dir, plant)
    models, fit = {}, None
    for recipe in rc.plant_recipes(plant.name):
        models[recipe.name], fit = load_model(spark, root, recipe.name)
    k = spark.read.parquet(os.path.join(root, "_complete")).first()["k"]
    reported = spark.read.parquet(os.path.join(root, "train_metrics")).collect()
    return PlantModels(plant, models, fit, k, {(r["model"], r["metric"]): r["value"] for r in reported})


# ---------------------------------------------------------------- evaluation

def scored_rows(recipe: rc.Recipe, model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Complete rows of ``rows`` scored by ``model``."""
    return rc.score(recipe, model, rc.complete_rows(rows, recipe))


def main_metric(recipe: rc.Recipe, model: PipelineModel, rows: DataFrame) -> tuple[str, float | None, int]:
    """Accuracy of a state model or RMSE of a regression on complete rows, with the metric's name and the row count."""
    scored = rc.score(recipe, model, rows)
    if recipe.kind == rc.CLASSIFICATION:
        found, metric = metrics.classification_metrics(scored, recipe.target, "prediction").first(), "accuracy"
    else:
        found, metric = metrics.regression_metrics(scored, recipe.target, "prediction").first(), "rmse"
    return metric, found[metric], found["n"]


def silhouette(clustered: DataFrame, features: str, cluster: str) -> float | None:
    """Mean silhouette with squared Euclidean distance (a one-row cluster scores 0).

    MLlib's evaluator aggregates per-cluster sums and scores every point in one
    pass against them, without pairing points; null with fewer than 2 clusters.
    """
    rows = clustered.where(F.col(cluster).isNotNull()).select(features, F.col(cluster).cast("double").alias("_c"))
    if rows.select("_c").distinct().limit(2).count() < 2:
        return None
    return ClusteringEvaluator(featuresCol=features, predictionCol="_c", metricName="silhouette",
                               distanceMeasure="squaredEuclidean").evaluate(rows)


def evaluate(fitted: PlantModels, test: DataFrame, n_test: int) -> list[tuple]:
    """Hold-out metrics of every model of a plant: (model, metric, value, n_test) rows."""
    def one(recipe: rc.Recipe) -> list[tuple]:
        return _evaluate_recipe(recipe, fitted.models[recipe.name], test, n_test)

    with ThreadPoolExecutor(FIT_PARALLELISM) as pool:
        out = [row for rows in pool.map(one, rc.plant_recipes(fitted.plant.name)) for row in rows]
    return [(a, b, float(c) if c is not None else None, d) for a, b, c, d in out]


def _evaluate_recipe(recipe: rc.Recipe, model: PipelineModel, test: DataFrame, n_test: int) -> list[tuple]:
    """Hold-out metrics of one model as (model, metric, value, n_test) rows."""
    scored = scored_rows(recipe, model, test)
    if recipe.kind == rc.REGRESSION:
        m = metrics.regression_metrics(scored, recipe.target, "prediction").first()
        return [(recipe.name, k, m[k], n_test) for k in ("rmse", "mae", "r2")]
    if recipe.kind == rc.CLASSIFICATION:
        m = metrics.classification_metrics(scored, recipe.target, "prediction").first()
        return [(recipe.name, k, m[k], n_test) for k in ("accuracy", "f1")]
    if recipe.kind == rc.PSEUDO_LABEL:
        m = metrics.regression_metrics(scored, "pseudo_label", "prediction").first()
        return [(recipe.name, k, m[k], n_test) for k in ("rmse", "mae", "r2")]
    return [(recipe.name, "silhouette", silhouette(scored, recipe.space, "cluster"), n_test)]


def holdout(spark: SparkSession, data_dir: str, fitted: PlantModels) -> tuple[DataFrame, int]:
    """Hold-out rows featurized with the saved fit, and their count.

    Lags reach back over the cut, so each asset's last training rows are kept for them and
    left out at the end. Lags of earlier rows are never computed.
    """
    usable = reusable(usable_readings(spark, data_dir, fitted.plant)[0])
    cut = chronological_cut(usable, TRAIN_FRACTION)
    newest = Window.partitionBy("asset").orderBy(F.col("ts").desc(), F.col("reading_id").desc())
    before = (usable.where(cut.train_mask()).withColumn("_age", F.row_number().over(newest))
              .where(F.col("_age") <= max(LAG_OFFSETS)).drop("_age"))
    rows = reusable(before.withColumn("is_train", F.lit(True))
                    .unionByName(usable.where(~cut.train_mask()).withColumn("is_train", F.lit(False))))
    return featurize(rows, fitted.plant, fitted.fit).where("NOT is_train"), cut.n - cut.n_train


def rows_without_lags(spark: SparkSession, data_dir: str, fitted: PlantModels, test_only: bool = False) -> DataFrame:
    """All usable rows, or the hold-out ones, with the features that depend on the row alone."""
    usable = usable_readings(spark, data_dir, fitted.plant)[0]
    if test_only:
        usable = reusable(usable)
        usable = usable.where(~chronological_cut(usable, TRAIN_FRACTION).train_mask())
    return row_features(usable, fitted.plant, fitted.fit.labels)


# ---------------------------------------------------------------------- jobs

def train_plant_a_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save plant A's four models; hold-out metrics."""
    return train_plant(spark, data_dir, PLANT_A)[1]


def train_plant_b_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save plant B's four models; hold-out metrics."""
    return train_plant(spark, data_dir, PLANT_B)[1]


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight saved models and report their hold-out metrics, refitting nothing."""
    rows = []
    for plant in (PLANT_A, PLANT_B):
        fitted = load_plant(spark, data_dir, plant)
        test, n_test = holdout(spark, data_dir, fitted)
        test = test.persist()
        rows += evaluate(fitted, test, n_test)
        test.unpersist()
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def _select_k(spark: SparkSession, data_dir: str, plant: Plant) -> DataFrame:
    load_plant(spark, data_dir, plant)
    return spark.read.parquet(os.path.join(latest_run(spark, data_dir, plant), "select_k"))


def select_k_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette per k for plant A's operating clusters, and the chosen k."""
    return _select_k(spark, data_dir, PLANT_A)


def select_k_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette per k for plant B's clusters and pseudo-labels, and the chosen k."""
    return _select_k(spark, data_dir, PLANT_B)


def _predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    recipe = rc.RECIPES[name]
    fitted = load_plant(spark, data_dir, PLANTS[recipe.plant])
    test, _ = holdout(spark, data_dir, fitted)
    scored = scored_rows(recipe, fitted.models[name], test)
    return scored.select("reading_id", F.col(recipe.target).cast("double").alias("actual"), "prediction")


def power_forecast_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant A log power predicted from its previous readings, alarm and calendar, on hold-out rows."""
    return _predictions(spark, data_dir, "power_forecast_a")


def product_count_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant A product count predicted per hold-out reading."""
    return _predictions(spark, data_dir, "product_count_a")


def next_state_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant A machine state predicted per hold-out reading."""
    return _predictions(spark, data_dir, "next_state_a")


def power_forecast_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant B log power predicted per hold-out reading."""
    return _predictions(spark, data_dir, "power_forecast_b")


def next_state_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant B state index predicted per hold-out reading."""
    return _predictions(spark, data_dir, "next_state_b")


def _clusters(spark: SparkSession, data_dir: str, name: str, test_only: bool = False) -> DataFrame:
    recipe = rc.RECIPES[name]
    fitted = load_plant(spark, data_dir, PLANTS[recipe.plant])
    return scored_rows(recipe, fitted.models[name], rows_without_lags(spark, data_dir, fitted, test_only))


def item_clusters_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating cluster of every plant A reading with all measurements."""
    return _clusters(spark, data_dir, "item_clusters_a").select("reading_id", "cluster")


def item_clusters_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating cluster of every plant B reading with all measurements."""
    return _clusters(spark, data_dir, "item_clusters_b").select("reading_id", "cluster")


def product_count_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree regression of plant B's k-means ids on hold-out rows (not a real count)."""
    recipe = rc.RECIPES["product_count_b"]
    fitted = load_plant(spark, data_dir, PLANT_B)
    scored = scored_rows(recipe, fitted.models[recipe.name], rows_without_lags(spark, data_dir, fitted, test_only=True))
    return scored.select("reading_id", F.col("pseudo_label").cast("int").alias("pseudo_label"), "prediction")


def pseudo_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the pseudo-label regression against its own saved clustering on hold-out rows."""
    return metrics.regression_metrics(product_count_b(spark, data_dir), "pseudo_label", "prediction")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out readings per operating cluster of both plants' clustering models."""
    a = metrics.cluster_sizes(_clusters(spark, data_dir, "item_clusters_a", True), "cluster", "item_clusters_a")
    b = metrics.cluster_sizes(_clusters(spark, data_dir, "item_clusters_b", True), "cluster", "item_clusters_b")
    return a.unionByName(b)


def pca_coordinates_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three principal-component coordinates of plant B hold-out readings, beside their cluster."""
    scored = _clusters(spark, data_dir, "item_clusters_b", True)
    arr = vector_to_array(F.col("pca_features"))
    return scored.select("reading_id", "cluster", arr[0].alias("pca_x"), arr[1].alias("pca_y"),
                         arr[2].alias("pca_z"))


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted cluster centres of both plants' clustering models."""
    rows = []
    for name in ("item_clusters_a", "item_clusters_b"):
        recipe = rc.RECIPES[name]
        model = load_plant(spark, data_dir, PLANTS[recipe.plant]).models[name]
        kmeans = model.stages[-1]
        if not hasattr(kmeans, "clusterCenters"):
            continue
        centres = kmeans.clusterCenters()
        rows += [(name, i, len(centres), [float(x) for x in c]) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "model string, cluster int, k int, centre array<double>")


_SCORE_COLUMNS = {
    "power_forecast_b": ("prediction", "power_prediction"),
    "next_state_b": ("prediction", "state_prediction"),
    "item_clusters_b": ("cluster", "cluster_prediction"),
    "product_count_b": ("prediction", "product_prediction"),
}
def score_all(fitted: PlantModels, rows: DataFrame, outputs: dict[str, tuple[str, str]]) -> DataFrame:
    """Score every row with several models in one pass, keeping rows with missing features.

    Missing features are set to 0 for scoring only and each prediction is
    nulled for rows that lack one of its model's features, so no row is
    dropped and no branch is unioned. The filling, the model transforms and the
    final projection are each built once, which keeps planning cheap.
    """
    feats = {name: rc.resolve_features(rows, rc.RECIPES[name]) for name in outputs}
    used = sorted({f for fs in feats.values() for f in fs})
    complete = {}
    for name, fs in feats.items():
        cond = F.lit(True)
        for f in fs:
            cond = cond & F.col(f).isNotNull()
        complete[name] = cond.alias(f"_complete_{name}")
    staged = rows.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast(rows.schema[c].dataType).alias(c) if c in used else F.col(c)
          for c in rows.columns],
        *[F.col(c).alias(f"_orig_{c}") for c in used], *complete.values())
    out = staged
    for name, (col, alias) in outputs.items():
        scored = rc.score(rc.RECIPES[name], fitted.models[name], out)
        out = scored.select(*[c for c in out.columns], F.col(col).alias(f"_pred_{name}"))
    return out.select(
        *[F.col(f"_orig_{c}").alias(c) if c in used else F.col(c) for c in rows.columns],
        *[F.when(F.col(f"_complete_{name}"), F.col(f"_pred_{name}")).alias(alias)
          for name, (_, alias) in outputs.items()])


def batch_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable plant B reading scored by the four saved plant B models."""
    fitted = load_plant(spark, data_dir, PLANT_B)
    usable, _ = usable_readings(spark, data_dir, PLANT_B)
    rows = featurize(reusable(usable), PLANT_B, fitted.fit)
    scored = score_all(fitted, rows, _SCORE_COLUMNS)
    return stage_table(scored.select("reading_id", "power_prediction", "state_prediction",
                                     F.col("cluster_prediction").cast("int").alias("cluster"), "product_prediction"),
                       "scored_readings", keep=True)


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each model, score every hold-out row, save by name, load back and score again.

    Rows missing a feature are scored too (their prediction is null both
    times), so ``rows`` is the plant's hold-out row count.
    """
    results = []
    for plant in (PLANT_A, PLANT_B):
        fitted, _ = train_plant(spark, data_dir, plant, save=False)
        root = new_run(spark, data_dir, plant)
        test = stage_table(holdout(spark, data_dir, fitted)[0], "holdout")
        index = None
        if plant.name == "B":
            usable, _ = usable_readings(spark, data_dir, plant)
            index = _label_index(usable.where(chronological_cut(usable, TRAIN_FRACTION).train_mask()), plant)
        for recipe in rc.plant_recipes(plant.name):
            output = "cluster" if recipe.kind == rc.CLUSTERS else "prediction"
            before = score_all(fitted, test, {recipe.name: (output, "before")})
            save_model(spark, root, recipe.name, fitted.models[recipe.name], fitted.fit, index)
            loaded, fit = load_model(spark, root, recipe.name)
            reloaded = PlantModels(plant, {recipe.name: loaded}, fit, fitted.k)
            # Each row is scored again beside its first score, so no join has to bring the two together.
            both = score_all(reloaded, before, {recipe.name: (output, "after")})
            results.append(both.agg(
                F.lit(recipe.name).alias("model"),
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(~F.col("before").eqNullSafe(F.col("after")), 1)).alias("mismatches")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def _scaled_b(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Plant B rows with all clustering features, z-scored with training-row statistics."""
    recipe = rc.RECIPES["item_clusters_b"]
    usable = reusable(usable_readings(spark, data_dir, PLANT_B)[0])
    cut = chronological_cut(usable, TRAIN_FRACTION)
    labels = list(fit_label_index(usable, "status").labels)
    table = row_features(usable.withColumn("is_train", cut.train_mask()), PLANT_B, labels)
    rows = rc.complete_rows(table, recipe)
    assembled = VectorAssembler(inputCols=list(recipe.features), outputCol="features").transform(rows)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    scaled = scaler.fit(assembled.where("is_train")).transform(assembled)
    return scaled, scaled.where("is_train")


def scaled_features_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored clustering features of plant B, scaled with training-row means and deviations."""
    scaled, _ = _scaled_b(spark, data_dir)
    return scaled.select("reading_id", vector_to_array("scaled").alias("scaled"))


def pca_components_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance and share of the first three principal components of plant B's scaled features.

    MLlib's PCA gives each component's share of the total variance; the total
    is the trace of the sample covariance, the sum of the scaled columns'
    sample variances, which one aggregation provides.
    """
    _, train = _scaled_b(spark, data_dir)
    train = train.select("scaled").persist()
    ratios = PCA(k=3, inputCol="scaled", outputCol="pcs").fit(train).explainedVariance.toArray()
    arr = vector_to_array("scaled")
    dims = len(rc.RECIPES["item_clusters_b"].features)
    total = train.agg(sum((F.coalesce(F.var_samp(arr[i]), F.lit(0.0)) for i in range(dims)), F.lit(0.0))
                      .alias("t")).first()["t"]
    train.unpersist()
    rows = [(i + 1, float(r) * float(total), float(r)) for i, r in enumerate(ratios)]
    return spark.createDataFrame(rows, "component int, variance double, explained_ratio double")


# Reference SQL (DuckDB dialect) for the z-scored plant B clustering features.
SCALED_FEATURES_B_SQL = _B_TABLE + """,
o AS (SELECT *, row_number() OVER (ORDER BY ts, reading_id) AS rn, count(*) OVER () AS nn FROM b_table),
c AS (SELECT * FROM o WHERE asset IS NOT NULL AND status_index IS NOT NULL AND loading_time IS NOT NULL
        AND tooling_time IS NOT NULL AND maintenance_time IS NOT NULL AND power_avg IS NOT NULL),
s AS (SELECT avg(asset) AS m1, stddev_samp(asset) AS s1, avg(status_index) AS m2, stddev_samp(status_index) AS s2,
             avg(loading_time) AS m3, stddev_samp(loading_time) AS s3, avg(tooling_time) AS m4,
             stddev_samp(tooling_time) AS s4, avg(maintenance_time) AS m5, stddev_samp(maintenance_time) AS s5,
             avg(power_avg) AS m6, stddev_samp(power_avg) AS s6
      FROM c WHERE rn <= (nn * 85) // 100)
SELECT reading_id, [
  CASE WHEN coalesce(s1, 0) = 0 THEN 0 ELSE (asset - m1) / s1 END,
  CASE WHEN coalesce(s2, 0) = 0 THEN 0 ELSE (status_index - m2) / s2 END,
  CASE WHEN coalesce(s3, 0) = 0 THEN 0 ELSE (loading_time - m3) / s3 END,
  CASE WHEN coalesce(s4, 0) = 0 THEN 0 ELSE (tooling_time - m4) / s4 END,
  CASE WHEN coalesce(s5, 0) = 0 THEN 0 ELSE (maintenance_time - m5) / s5 END,
  CASE WHEN coalesce(s6, 0) = 0 THEN 0 ELSE (power_avg - m6) / s6 END] AS scaled
FROM c CROSS JOIN s
"""
