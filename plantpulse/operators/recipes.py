"""Model recipes and the MLlib pipelines that implement them.

A recipe names a plant, its features in vector order, a target and the kind of
model. Building a recipe gives an MLlib ``PipelineModel``; everything fitted
(scaling, projection, centres, trees) lives in it and is saved with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.operators.cells import count_cells
from plantpulse.schemas import CALENDAR_COLUMNS, TIME_COLUMNS
from plantpulse.session import stage_table

SEED = 42
FOREST = {"numTrees": 20, "maxDepth": 5, "maxBins": 32}
BOOSTING = {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1}
K_RANGE = range(2, 11)
# Vectors above which boosted trees learn from counted cells.
COUNTED_ROWS = 500_000

REGRESSION, CLASSIFICATION, CLUSTERS, PSEUDO_LABEL = "regression", "classification", "clusters", "pseudo_label"


@dataclass(frozen=True)
class Recipe:
    name: str
    plant: str
    features: tuple[str, ...]
    target: str | None
    kind: str
    pca_components: int | None = None

    @property
    def space(self) -> str:
        """Column the clustering works in: scaled features or their projection."""
        return "pca_features" if self.pca_components else "scaled_features"


_B_CLUSTER_FEATURES = ("asset", "status_index", "loading_time", "tooling_time", "maintenance_time", "power_avg")

RECIPES = {r.name: r for r in [
    Recipe("power_forecast_a", "A",
           ("log_power_lag1", "log_power_lag2", "log_power_lag3", "alarm", *CALENDAR_COLUMNS),
           "log_power", REGRESSION),
    Recipe("item_clusters_a", "A",
           ("asset", "status", "status_time", "power_avg", "items", "cycle_time", "alarm"),
           None, CLUSTERS),
    Recipe("product_count_a", "A",
           ("items_lag1", "items_lag2", "items_lag3", "power_avg", "cycle_time", "alarm", *CALENDAR_COLUMNS),
           "items", REGRESSION),
    Recipe("next_state_a", "A",
           ("status_lag1", "status_lag2", "status_lag3", "power_avg", "cycle_time", "alarm", *CALENDAR_COLUMNS),
           "status", CLASSIFICATION),
    Recipe("power_forecast_b", "B",
           ("log_power_lag1", "log_power_lag2", "log_power_lag3", "asset", "status_index", *TIME_COLUMNS,
            *CALENDAR_COLUMNS),
           "log_power", REGRESSION),
    Recipe("item_clusters_b", "B", _B_CLUSTER_FEATURES, None, CLUSTERS, pca_components=3),
    Recipe("product_count_b", "B", _B_CLUSTER_FEATURES, None, PSEUDO_LABEL, pca_components=3),
    Recipe("next_state_b", "B",
           ("status_index_lag1", "status_index_lag2", "status_index_lag3", "asset", *TIME_COLUMNS, "power_avg",
            *CALENDAR_COLUMNS),
           "status_index", CLASSIFICATION),
]}


def plant_recipes(plant: str) -> list[Recipe]:
    return [r for r in RECIPES.values() if r.plant == plant]


def forecasts(plant: str) -> list[Recipe]:
    """The plant's forests, which predict an actual value."""
    return [r for r in plant_recipes(plant) if r.kind in (REGRESSION, CLASSIFICATION)]


def resolve_features(df: DataFrame, recipe: Recipe) -> list[str]:
    """The recipe's features in order; fails if one is missing, as that would be another model."""
    missing = [f for f in recipe.features if f not in df.columns]
    if missing:
        raise ValueError(f"{recipe.name}: features {missing} are missing")
    return list(recipe.features)


def complete_rows(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Rows with every feature and the label present."""
    cols = [*resolve_features(df, recipe), *([recipe.target] if recipe.target else [])]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _label(recipe: Recipe) -> Column:
    return F.col(recipe.target).cast("double").alias("label")


def feature_stages(recipe: Recipe, features: list[str]) -> list:
    stages = [VectorAssembler(inputCols=features, outputCol="features")]
    if recipe.kind in (CLUSTERS, PSEUDO_LABEL):
        stages.append(StandardScaler(inputCol="features", outputCol="scaled_features", withMean=True, withStd=True))
        if recipe.pca_components:
            stages.append(PCA(k=recipe.pca_components, inputCol="scaled_features", outputCol="pca_features"))
    return stages


def fit_feature_space(recipe: Recipe, train: DataFrame) -> PipelineModel:
    """Assembler, scaler and projection fitted on training rows."""
    return Pipeline(stages=feature_stages(recipe, resolve_features(train, recipe))).fit(train)


def is_zero_vector(col: str) -> Column:
    return F.forall(vector_to_array(F.col(col)), lambda x: x == 0)


def fit_supervised(recipe: Recipe, train: DataFrame, **settings: int) -> PipelineModel:
    """Forest regression or classification on the training rows, with ``FOREST`` settings but for those given."""
    features = resolve_features(train, recipe)
    rows = train.withColumn("label", _label(recipe))
    if recipe.kind == REGRESSION:
        est = RandomForestRegressor(featuresCol="features", labelCol="label", seed=SEED, **FOREST | settings)
    else:
        est = RandomForestClassifier(featuresCol="features", labelCol="label", impurity="gini", seed=SEED,
                                     **FOREST | settings)
    return Pipeline(stages=[*feature_stages(recipe, features), est]).fit(rows)


def fit_clusters(recipe: Recipe, vectors: DataFrame, k: int, space: PipelineModel) -> PipelineModel:
    """Cosine k-means on training vectors in the recipe's ``space``, as one pipeline with it.

    Cosine distance is undefined for an all-zero vector, so such rows are left
    out of the fit; scoring gives them a null cluster.
    """
    kmeans = KMeans(k=k, distanceMeasure="cosine", seed=SEED, featuresCol=recipe.space,
                    predictionCol="cluster").fit(vectors.where(~is_zero_vector(recipe.space)))
    return PipelineModel(stages=[*space.stages, kmeans])


def fit_pseudo_label(recipe: Recipe, vectors: DataFrame, kmeans: KMeansModel, space: PipelineModel) -> PipelineModel:
    """Ids of a Euclidean ``kmeans``, fitted on the same vectors, as pseudo-labels that boosted regression trees learn.

    The result is one pipeline with the ``space``. Boosting passes over its rows a hundred times. Its trees
    see only the bins of the features, so above ``COUNTED_ROWS`` vectors it gets the
    cells of these bins, weighted by their vectors; then their number no longer matters.
    """
    kmeans = kmeans.copy().setFeaturesCol(recipe.space).setPredictionCol("pseudo_label")
    gbt = GBTRegressor(featuresCol=recipe.space, labelCol="pseudo_label", seed=SEED, **BOOSTING)
    rows = kmeans.transform(vectors)
    if vectors.count() > COUNTED_ROWS:
        rows = stage_table(count_cells(rows, recipe.space, "pseudo_label", gbt.getMaxBins()), "cells")
        gbt = gbt.setWeightCol("rows")
    return PipelineModel(stages=[*space.stages, kmeans, gbt.fit(rows)])


def score(recipe: Recipe, model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted recipe; adds ``prediction`` (or ``cluster``) and keeps every input row.

    For cosine clusters, an all-zero vector is swapped for a unit vector before
    the k-means stage and its cluster set to null afterwards, in the same pass.
    """
    if recipe.kind != CLUSTERS:
        return model.transform(rows)
    *space, kmeans = model.stages
    vectors = PipelineModel(stages=space).transform(rows)
    dims = len(kmeans.clusterCenters()[0])
    unit = array_to_vector(F.array(F.lit(1.0), *[F.lit(0.0)] * (dims - 1)))
    zero = is_zero_vector(recipe.space)
    safe = vectors.withColumn("_zero", zero).withColumn(
        "_kmeans_input", F.when(F.col("_zero"), unit).otherwise(F.col(recipe.space)))
    clustered = kmeans.copy().setFeaturesCol("_kmeans_input").transform(safe)
    return clustered.withColumn("cluster", F.when(~F.col("_zero"), F.col("cluster"))).drop("_zero", "_kmeans_input")
