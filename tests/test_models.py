"""Model jobs: contract laws on one shared training run, and round trips."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from plantpulse.operators import recipes as rc
from plantpulse.operators.cells import count_cells
from plantpulse.operators.silhouettes import mean_silhouettes
from plantpulse.plans import models
from plantpulse.plans.features import usable_readings
from plantpulse.schemas import PLANT_A, PLANT_B
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def trained(spark, mid_dir):
    a = {(r[0], r[1]): r[2] for r in models.train_plant_a_models(spark, mid_dir).collect()}
    b = {(r[0], r[1]): r[2] for r in models.train_plant_b_models(spark, mid_dir).collect()}
    return {**a, **b}


def test_metric_laws(trained):
    for model in ("power_forecast_a", "product_count_a", "power_forecast_b", "product_count_b"):
        assert trained[(model, "rmse")] >= trained[(model, "mae")] >= 0
        assert trained[(model, "r2")] <= 1
    for model in ("next_state_a", "next_state_b"):
        assert 0 <= trained[(model, "accuracy")] <= 1 and 0 <= trained[(model, "f1")] <= 1
    for model in ("item_clusters_a", "item_clusters_b"):
        assert -1 <= trained[(model, "silhouette")] <= 1
    assert trained[("product_count_a", "r2")] >= 0.3
    assert trained[("next_state_a", "accuracy")] >= 0.6
    assert trained[("next_state_b", "accuracy")] >= 0.8


def test_saved_models_reproduce_training_metrics(spark, mid_dir, trained):
    again = {(r[0], r[1]): r[2] for r in models.evaluate_saved_models(spark, mid_dir).collect()}
    assert set(again) == set(trained)
    for key, value in trained.items():
        assert (value is None and again[key] is None) or math.isclose(value, again[key], rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("job,centres_model", [(models.select_k_a, "item_clusters_a"),
                                               (models.select_k_b, "item_clusters_b")])
def test_k_search_chooses_best_and_is_used(spark, mid_dir, trained, job, centres_model):
    rows = job(spark, mid_dir).collect()
    assert sorted(r["k"] for r in rows) == list(range(2, 11))
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    best = max(rows, key=lambda r: (r["silhouette"], -r["k"]))
    assert chosen[0]["k"] == best["k"]
    assert all(-1 <= r["silhouette"] <= 1 for r in rows)
    centres = [r for r in models.cluster_centres(spark, mid_dir).collect() if r["model"] == centres_model]
    assert len(centres) == best["k"] and all(r["k"] == best["k"] for r in centres)


def test_clusters_take_nearest_centre_by_cosine(spark, mid_dir, trained):
    centres = {r["cluster"]: r["centre"] for r in models.cluster_centres(spark, mid_dir).collect()
               if r["model"] == "item_clusters_b"}
    for r in models.pca_coordinates_b(spark, mid_dir).collect():
        x = (r["pca_x"], r["pca_y"], r["pca_z"])
        nx = math.sqrt(sum(v * v for v in x))
        if nx == 0:
            assert r["cluster"] is None
            continue
        cos = {c: sum(a * b for a, b in zip(x, v)) / (nx * math.sqrt(sum(b * b for b in v))) for c, v in centres.items()}
        assert cos[r["cluster"]] >= max(cos.values()) - 1e-9


def test_cluster_sizes_cover_holdout(spark, mid_dir, trained):
    sizes = models.cluster_sizes(spark, mid_dir).collect()
    per_model = {}
    for r in sizes:
        per_model[r["model"]] = per_model.get(r["model"], 0) + r["rows"]
    assert per_model["item_clusters_b"] == models.pca_coordinates_b(spark, mid_dir).count()


def test_predictions_within_training_range(spark, mid_dir, trained):
    table = spark.read.parquet(models.latest_run(spark, mid_dir, PLANT_A) + "/training_table").where("is_train")
    lo, hi = table.selectExpr("min(items)", "max(items)").first()
    preds = models.product_count_a(spark, mid_dir).collect()
    assert preds and all(lo - 1e-9 <= r["prediction"] <= hi + 1e-9 for r in preds)
    states = {r[0] for r in table.select("status").distinct().collect() if r[0] is not None}
    assert {r["prediction"] for r in models.next_state_a(spark, mid_dir).collect()} <= {float(s) for s in states}


def test_pca_components_laws(spark, mid_dir):
    rows = sorted(models.pca_components_b(spark, mid_dir).collect(), key=lambda r: r["component"])
    assert [r["component"] for r in rows] == [1, 2, 3]
    assert rows[0]["variance"] >= rows[1]["variance"] >= rows[2]["variance"] >= 0
    assert all(0 <= r["explained_ratio"] <= 1 for r in rows)
    assert sum(r["explained_ratio"] for r in rows) <= 1 + 1e-9


def test_scaled_features_match_sql(spark, mid_dir):
    assert_same_rows(models.scaled_features_b(spark, mid_dir), mid_dir, models.SCALED_FEATURES_B_SQL)


def test_batch_scoring_keeps_every_row(spark, mid_dir, trained):
    scored = models.batch_score_readings(spark, mid_dir)
    usable, _ = usable_readings(spark, mid_dir, PLANT_B)
    assert scored.count() == usable.count()
    forecast = {r["reading_id"]: r["prediction"] for r in models.power_forecast_b(spark, mid_dir).collect()}
    batch = {r["reading_id"]: r["power_prediction"] for r in scored.collect() if r["reading_id"] in forecast}
    assert all(math.isclose(batch[k], v, rel_tol=1e-9) for k, v in forecast.items())


def test_pseudo_label_metrics_equal_training(spark, mid_dir, trained):
    row = models.pseudo_label_metrics(spark, mid_dir).first()
    assert math.isclose(row["rmse"], trained[("product_count_b", "rmse")], rel_tol=1e-9)
    assert row["rmse"] >= row["mae"] >= 0


def test_save_load_round_trip(spark, mid_dir, trained):
    checked = models.model_save_load_roundtrip(spark, mid_dir)
    # Both scores of a row come from one pass over the stored hold-out rows.
    assert "Join" not in checked._jdf.queryExecution().optimizedPlan().toString()
    rows = checked.collect()
    assert len(rows) == 8
    assert all(r["mismatches"] == 0 for r in rows)
    counts = {PLANT_A.name: None, PLANT_B.name: None}
    for r in rows:
        plant = "A" if r["model"].endswith("_a") else "B"
        counts[plant] = counts[plant] or r["rows"]
        assert r["rows"] == counts[plant]


def test_missing_feature_is_an_error(spark):
    from plantpulse.operators import recipes
    with pytest.raises(ValueError, match="missing"):
        recipes.resolve_features(spark.range(1), recipes.RECIPES["next_state_b"])


def test_changed_table_and_interrupted_run(spark, tmp_path):
    """A changed table gets other models, and a run without its last marker is not used."""
    folder = f"file:{tmp_path}"
    path = f"{folder}/plant_a_readings.parquet"
    spark.range(5).write.parquet(path)
    before = models.model_root(spark, folder, PLANT_A)
    runs = [models.new_run(spark, folder, PLANT_A) for _ in range(2)]
    spark.range(1).write.parquet(runs[0] + "/_complete")
    spark.range(1).write.parquet(runs[1] + "/training_table")
    assert models.latest_run(spark, folder, PLANT_A) == runs[0]
    spark.range(6).write.mode("append").parquet(path)
    assert models.model_root(spark, folder, PLANT_A) != before
    assert models.latest_run(spark, folder, PLANT_A) is None


def test_k_search_takes_vectors_from_storage(spark, monkeypatch):
    """A cached frame would be decoded again in every k-means iteration."""
    cached, fit = [], models.KMeans.fit
    monkeypatch.setattr(models.KMeans, "fit", lambda self, data: (cached.append(data.is_cached), fit(self, data))[1])
    rows = [(float(x), float(y)) for x in (0, 50) for y in range(12)]
    points = VectorAssembler(inputCols=["x", "y"], outputCol="scaled_features").transform(
        spark.createDataFrame(rows, "x double, y double"))
    found = models.select_k(spark, rc.RECIPES["item_clusters_a"], points).collect()
    assert [r.k for r in found if r.chosen] == [2]
    assert cached == [False] * 9


def test_silhouettes_of_all_clusterings_share_two_passes(spark, monkeypatch):
    """They equal those of MLlib's evaluator, with one-row and unused clusters too."""
    rows = [(float(x * y % 17), float(x + y * y % 5)) for x in range(9) for y in range(12)] + [(900.0, 900.0)]
    points = VectorAssembler(inputCols=["x", "y"], outputCol="v").transform(spark.createDataFrame(rows, "x double, y double"))
    fitted = [models.KMeans(k=k, seed=1, featuresCol="v", predictionCol="c").fit(points) for k in (2, 3, 7)]
    want = [models.silhouette(m.transform(points), "v", "c") for m in fitted]
    centres = [np.array(m.clusterCenters()) for m in fitted]
    centres += [np.vstack([centres[0], [[-1e6, -1e6]]]), np.array([[0.0, 0.0], [1e6, 1e6]])]
    passes, run = [], type(points).mapInArrow
    monkeypatch.setattr(type(points), "mapInArrow", lambda *args: (passes.append(1), run(*args))[1])
    found = mean_silhouettes(points, "v", centres)
    assert found[:4] == pytest.approx([*want, want[0]], rel=1e-9) and found[4] is None
    assert len(passes) == 2


def test_pseudo_labels_come_from_the_searched_clusters(spark, monkeypatch):
    rows = [(float(x), float(y), 0.0) for x in (0, 50) for y in range(12)]
    points = VectorAssembler(inputCols=["x", "y", "z"], outputCol="pca_features").transform(
        spark.createDataFrame(rows, "x double, y double, z double"))
    recipe = rc.RECIPES["product_count_b"]
    _, best = models.search_k(spark, recipe, points)
    monkeypatch.setattr(rc.KMeans, "fit", lambda *_: pytest.fail("the clusters are fitted already"))
    fitted = rc.fit_pseudo_label(recipe, points, best, models.PipelineModel(stages=[]))
    assert [list(c) for c in fitted.stages[0].clusterCenters()] == [list(c) for c in best.clusterCenters()]
    assert {r.pseudo_label for r in fitted.transform(points).collect()} == {0, 1}


def test_boosting_learns_from_counted_cells(spark, monkeypatch):
    """Many vectors reach the trees as few weighted cells, and give the model that they would give themselves."""
    rows = [(float(x), float(y), float(z)) for x in (*range(6), *range(20, 26)) for y in range(5) for z in range(3)]
    points = VectorAssembler(inputCols=["x", "y", "z"], outputCol="pca_features").transform(
        spark.createDataFrame(rows * 7, "x double, y double, z double"))
    recipe = rc.RECIPES["product_count_b"]
    clusters = models.KMeans(k=4, seed=3, featuresCol="pca_features").fit(points)
    given, fit = [], rc.GBTRegressor.fit
    monkeypatch.setattr(rc.GBTRegressor, "fit", lambda self, data: (given.append(data), fit(self, data))[1])

    def predictions():
        model = rc.fit_pseudo_label(recipe, points, clusters, models.PipelineModel(stages=[]))
        return [r.prediction for r in model.transform(points).orderBy("x", "y", "z").collect()]

    plain = predictions()
    monkeypatch.setattr(rc, "COUNTED_ROWS", 100)
    assert predictions() == pytest.approx(plain, abs=1e-6)
    assert given[0].count() == len(rows) * 7
    assert given[1].count() == len(rows) and {r.rows for r in given[1].collect()} == {7}


def test_cells_keep_every_row_on_its_side_of_a_split(spark):
    """Halfway between two quantiles, a tree parts the cells as it parts their rows."""
    values = [float((i * i) % 1009) ** 1.5 for i in range(3000)]
    rows = VectorAssembler(inputCols=["v", "w"], outputCol="x").transform(
        spark.createDataFrame([(v, -v / 3, i % 2) for i, v in enumerate(values)], "v double, w double, label int"))
    cells = [(r.x[0], r.label, r.rows) for r in count_cells(rows, "x", "label", 8).collect()]
    quantiles = sorted({v for v, _, _ in cells})
    assert len(quantiles) == 8 and sum(n for _, _, n in cells) == 3000
    for low, high in zip(quantiles, quantiles[1:]):
        split = (low + high) / 2
        for label in (0, 1):
            assert sum(n for v, at, n in cells if v <= split and at == label) == \
                sum(v <= split for v in values[label::2])
