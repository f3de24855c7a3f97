"""Metric operators: hand cases, MLlib agreement and reference SQL."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from plantpulse.operators import metrics
from plantpulse.plans import evaluation
from tests.conftest import assert_same_rows

EXACT = [
    (evaluation.lag1_regression_metrics, evaluation.LAG1_REGRESSION_METRICS_SQL),
    (evaluation.lag1_classification_metrics, evaluation.LAG1_CLASSIFICATION_METRICS_SQL),
    (evaluation.class_distribution, evaluation.CLASS_DISTRIBUTION_SQL),
    (evaluation.actual_vs_predicted_bins, evaluation.ACTUAL_VS_PREDICTED_BINS_SQL),
    (evaluation.status_silhouette, evaluation.STATUS_SILHOUETTE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_reference_sql(spark, data_dirs, job, sql):
    assert_same_rows(job(spark, data_dirs), data_dirs, sql)


def test_regression_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 3.0), (6.0, 4.0)], "y double, p double")
    r = metrics.regression_metrics(df, "y", "p").collect()[0]
    assert (r["n"], round(r["rmse"], 6), round(r["mae"], 6), round(r["r2"], 6)) == (4, 1.118034, 0.75, 0.642857)
    for name in ("rmse", "mae", "r2"):
        ev = RegressionEvaluator(labelCol="y", predictionCol="p", metricName=name).evaluate(df)
        assert abs(ev - r[name]) < 1e-9


def test_constant_label_gives_null_r2(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "y double, p double")
    assert metrics.regression_metrics(df, "y", "p").collect()[0]["r2"] is None


def test_classification_hand_case(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)], "y double, p double")
    r = metrics.classification_metrics(df, "y", "p").collect()[0]
    assert (r["n"], round(r["accuracy"], 6), round(r["f1"], 6)) == (5, 0.6, 0.58)
    f1 = MulticlassClassificationEvaluator(labelCol="y", predictionCol="p", metricName="f1").evaluate(df)
    assert abs(f1 - r["f1"]) < 1e-9


def test_silhouette_hand_case(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0), (4.0, 1), (5.0, 1)], "x double, g int")
    r = metrics.mean_silhouette(df, ["x"], "g").collect()[0]
    assert round(r["silhouette"], 6) == 0.935610 and r["groups"] == 2


def test_silhouette_one_group_is_null(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0)], "x double, g int")
    assert metrics.mean_silhouette(df, ["x"], "g").collect()[0]["silhouette"] is None


def test_bins_clamp(spark):
    df = spark.createDataFrame([(0.0, -5.0), (1.0, 0.5), (2.0, 2.0), (2.0, 9.0)], "a double, p double")
    got = {(r[0], r[1]): r[2] for r in metrics.binned_agreement(df, "a", "p", 4).collect()}
    assert got == {(1, 1): 1, (3, 2): 1, (4, 4): 2}
