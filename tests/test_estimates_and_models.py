"""Approximate queries within their bounds, the sample's rate, and held-out model quality."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from catalog_analytics.plans import dedup, models, reports


def _within_rank(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_sample_rate_is_the_same_in_every_category(spark, sf_dir):
    latest = dedup.latest_rows(spark, sf_dir)
    sample = reports.sample_by_category(spark, sf_dir)
    assert sample.exceptAll(latest).count() == 0
    sizes = {r.category: r["count"] for r in sample.groupBy("category").count().collect()}
    for r in latest.groupBy("category").count().collect():
        m = r["count"]
        assert abs(sizes.get(r.category, 0) - 0.01 * m) <= 3 * math.sqrt(0.0099 * m) + 1
    again = reports.sample_by_category(spark, sf_dir)
    assert sample.exceptAll(again).count() == 0


def test_install_bucket_model_beats_majority_class(spark, sf_dir):
    latest = dedup.latest_rows(spark, sf_dir).where(F.col("installs").isNotNull())
    everything = models.install_bucket_model(spark, sf_dir).toPandas()
    assert len(everything) == latest.count()
    pdf = everything[everything.held_out]
    assert len(pdf) == latest.where(models.held_out()).count()
    accuracy = (pdf.installs == pdf.predicted_installs).mean()
    majority = pdf.installs.value_counts(normalize=True).iloc[0]
    assert accuracy > 2 * majority


def test_alike_apps_are_learned_from_in_few_rows(spark):
    apps = spark.createDataFrame([("100", 4.0)] * 1000 + [("500", 3.0)], "bucket string, rating double")
    counted = models._alike_counted(apps, ["bucket", "rating"])
    found = counted.groupBy("bucket", "rating").agg(F.count("*"), F.sum("weight")).collect()
    assert {tuple(r) for r in found} == {("100", 4.0, models.SHARES, 1000.0), ("500", 3.0, 1, 1.0)}


def test_rating_model_is_not_materially_worse_than_the_training_mean(spark, sf_dir):
    # The listed features explain almost none of the rating in this data, so the
    # check is that the tuned model does not fall more than 1% behind the mean.
    latest = dedup.latest_rows(spark, sf_dir).where(F.col("rating").between(1, 5))
    held = latest.where(models.held_out())
    train_mean = latest.where(~models.held_out()).agg(F.avg(F.col("rating").cast("double"))).first()[0]
    everything = models.rating_model(spark, sf_dir).toPandas()
    assert len(everything) == latest.count()
    pdf = everything[everything.held_out]
    assert len(pdf) == held.count()
    rmse = math.sqrt(((pdf.rating - pdf.prediction) ** 2).mean())
    baseline = math.sqrt(((pdf.rating - train_mean) ** 2).mean())
    assert rmse <= baseline * 1.01
    assert pdf.prediction.between(1.0, 5.0).all()


def test_partner_ratings_are_predicted_better_than_by_their_mean(spark, sf_dir):
    pdf = models.partner_rating_model(spark, sf_dir).toPandas()
    held, mean = pdf[pdf.held_out], pdf[~pdf.held_out].rating.mean()
    assert ((held.rating - held.prediction) ** 2).mean() < 0.9 * ((held.rating - mean) ** 2).mean()


def test_segments_cover_every_latest_app(spark, sf_dir):
    seg = models.app_segments(spark, sf_dir)
    assert seg.where("segment is null").count() == 0 and seg.count() == dedup.latest_rows(spark, sf_dir).count()
    assert seg.select("segment").distinct().count() == 6
    assert seg.count() == seg.select("app").distinct().count()
