"""Learned answers: held-out accuracy, no training on held-out posts, known clusters."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedlens.plans import learned as Ln
from feedlens.sources.tables import FeedTables

from .conftest import scale_dir


@pytest.fixture(scope="module")
def pin(spark):
    return FeedTables(spark, scale_dir("sf0.01")).pin


def test_classifier_is_accurate_on_held_out_posts(pin):
    out = Ln.category_classifier(pin).collect()
    held = pin.where((F.col("ind") % 5 == 0) & F.col("category").isNotNull()).select(
        F.lower(F.trim("category")).alias("label"), "ind"
    )
    expected_keys = {r.ind for r in held.collect()}
    assert {r.ind for r in out} == expected_keys
    training_labels = {
        r.label for r in pin.where(F.col("ind") % 5 != 0).select(F.lower(F.trim("category")).alias("label")).collect()
    }
    assert all(r.predicted_category in training_labels for r in out)
    accuracy = sum(r.predicted_category == r.true_category for r in out) / len(out)
    assert accuracy >= 0.7


def test_classifier_never_trains_on_held_out_posts(pin):
    before = {r.ind: r.predicted_category for r in Ln.category_classifier(pin).collect()}
    # Held-out labels replaced by a made-up category: predictions must not move.
    poisoned = pin.withColumn(
        "category",
        F.when((F.col("ind") % 5 == 0) & F.col("category").isNotNull(), F.lit("made-up-category")).otherwise(
            F.col("category")
        ),
    )
    after = {r.ind: r.predicted_category for r in Ln.category_classifier(poisoned).collect()}
    assert after == before
    assert "made-up-category" not in set(after.values())


def test_imputation_keeps_known_categories(pin):
    out = Ln.missing_category_imputation(pin)
    assert out.count() == pin.count()
    rows = out.select("category", "imputed_category", "category_imputed").collect()
    labels = {r.category.strip().lower() for r in rows if r.category is not None and r.category.strip()}
    for r in rows:
        if r.category_imputed:
            assert r.imputed_category in labels
        else:
            assert r.imputed_category == r.category.strip().lower()
    assert any(r.category_imputed for r in rows)


def test_clusters_recover_known_hot_spots(spark):
    rnd = random.Random(5)
    # Made-up places around three spots; one spot straddles the 180° meridian.
    spots = [(48.85, 2.35), (-33.9, 151.2), (-17.0, 179.95)]
    rows = []
    for i, (lat, lon) in enumerate(spots):
        for j in range(200):
            lo = lon + rnd.uniform(-0.1, 0.1)
            lo = lo - 360 if lo > 180 else lo
            rows.append((i * 1000 + j, lat + rnd.uniform(-0.1, 0.1), lo))
    rows.append((99999, 95.0, 10.0))  # off the globe: ignored
    geo = spark.createDataFrame(rows, "ind bigint, latitude double, longitude double")
    out = Ln.geo_coordinate_clusters(geo, k=3).collect()
    assert sorted(r.places for r in out) == [200, 200, 200]
    for lat, lon in spots:
        nearest = min(out, key=lambda r: abs(r.center_latitude - lat) + min(abs(r.center_longitude - lon), 360 - abs(r.center_longitude - lon)))
        assert abs(nearest.center_latitude - lat) < 0.05
        assert min(abs(nearest.center_longitude - lon), 360 - abs(nearest.center_longitude - lon)) < 0.05
        assert nearest.mean_distance_km < 15
