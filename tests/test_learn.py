"""Learned fill-ins beat their simple baselines on a held-out fifth of the training rows."""

from pyspark.sql import functions as F

from plinth.plans import learn


def test_height_model_beats_class_median(spark, medium):
    r = learn.evaluate_height(spark, medium)
    assert r["mae"] < r["baseline_mae"]


def test_class_model_beats_majority(spark, medium):
    r = learn.evaluate_class(spark, medium)
    assert r["accuracy"] > r["baseline_accuracy"]


def test_predictions_cover_the_gaps(spark, small):
    h = learn.impute_missing_height(spark, small)
    assert h.filter(F.col("predicted_height") <= 0).count() == 0
    c = learn.predict_building_class(spark, small)
    seen = {r["class"] for r in spark.read.parquet(f"{small}/footprints.parquet").select("class").distinct().collect()}
    assert {r["predicted_class"] for r in c.collect()} <= seen
    assert h.select("id").distinct().count() == h.count()
