"""Learned answers: post category from text, and geographic hot spots.

Both use Spark ML estimators, which train with distributed passes over the
data (a single counting pass for Naive Bayes, one map-reduce per iteration for
k-means); only the fitted model — a fixed-size matrix of per-class token
weights, or k centers — reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens are runs of letters or digits in any script.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
HASHED_FEATURES = 1 << 16
HOLDOUT_MODULUS = 5


def post_text() -> Column:
    """Title, description and tags of a cleaned post as one text (tags split on commas)."""
    return F.concat_ws(" ", F.col("title"), F.col("description"), F.regexp_replace(F.col("tag_list"), ",", " "))


def category_label() -> Column:
    """The category as a label: trimmed and lower-cased; NULL stays unlabelled."""
    return F.lower(F.trim(F.col("category")))


def category_pipeline(num_features: int = HASHED_FEATURES) -> Pipeline:
    """Tokens -> hashed term counts -> TF-IDF -> multinomial Naive Bayes over the label index."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="_y", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=TOKEN_SPLIT, toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="_features"),
            NaiveBayes(featuresCol="_features", labelCol="_y", predictionCol="_prediction", modelType="multinomial"),
        ]
    )


def train_category_model(labelled: DataFrame, num_features: int = HASHED_FEATURES) -> PipelineModel:
    """Fit the category model on rows with ``text`` and a non-NULL ``label``."""
    return category_pipeline(num_features).fit(labelled.where(F.col("label").isNotNull()))


def predict_category(model: PipelineModel, df: DataFrame, out: str = "predicted_category") -> DataFrame:
    """Add ``out``: the model's label for each row's ``text``, always a label seen in training."""
    labels = model.stages[0].labels
    scored = model.transform(df.withColumn("label", F.lit(None).cast("string")))
    named = IndexToString(inputCol="_prediction", outputCol=out, labels=labels).transform(scored)
    return named.select(*df.columns, out)


def category_classifier(pin: DataFrame, modulus: int = HOLDOUT_MODULUS) -> DataFrame:
    """Held-out evaluation of the category model: (ind, true_category, predicted_category).

    Keys divisible by ``modulus`` are held out and never trained on. Each
    held-out key with a label gives one row: its smallest label and the
    prediction for its text.
    """
    prepared = pin.select("ind", category_label().alias("label"), post_text().alias("text"))
    held = F.col("ind") % modulus == 0
    model = train_category_model(prepared.where(~held & F.col("ind").isNotNull()))
    test = (
        prepared.where(held & F.col("label").isNotNull())
        .groupBy("ind")
        .agg(F.min("label").alias("true_category"), F.min("text").alias("text"))
    )
    return predict_category(model, test).select("ind", "true_category", "predicted_category")


def missing_category_imputation(pin: DataFrame) -> DataFrame:
    """Every cleaned post with ``imputed_category``: its own label, or the model's when it has none.

    The model trains on every labelled post; ``category_imputed`` marks the
    rows whose category was missing (NULL, blank or the sentinel).
    """
    prepared = pin.withColumn("label", category_label()).withColumn("text", post_text())
    model = train_category_model(prepared.where(F.col("label") != "").select("label", "text"))
    predicted = predict_category(model, prepared.drop("label").withColumn("_label", category_label()), "_predicted")
    missing = F.col("_label").isNull() | (F.col("_label") == "")
    return predicted.select(
        *pin.columns,
        F.when(missing, F.col("_predicted")).otherwise(F.col("_label")).alias("imputed_category"),
        missing.alias("category_imputed"),
    )


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    rlat, rlon = F.radians(lat), F.radians(lon)
    return [F.cos(rlat) * F.cos(rlon), F.cos(rlat) * F.sin(rlon), F.sin(rlat)]


def geo_coordinate_clusters(geo_raw: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Geographic hot spots: k-means over place coordinates on the unit sphere.

    Valid coordinates (latitude within ±90, longitude within ±180) become 3-D
    unit vectors, so distances respect the globe's wrap-around at ±180°.
    Returns one row per cluster: its center as latitude/longitude, the number
    of places in it, and the mean great-circle distance (km) of its places to
    the center.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = geo_raw.where(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
    x, y, z = _unit_vector(lat, lon)
    points = valid.select("ind", x.alias("x"), y.alias("y"), z.alias("z"))
    vectors = VectorAssembler(inputCols=["x", "y", "z"], outputCol="_v").transform(points)
    model = KMeans(featuresCol="_v", predictionCol="cluster_id", k=k, seed=seed, maxIter=max_iter).fit(vectors)
    assigned = model.transform(vectors)
    sums = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("places"), F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.sum("z").alias("sz")
    )
    norm = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)
    centers = sums.select(
        "cluster_id",
        "places",
        (F.col("sx") / norm).alias("cx"),
        (F.col("sy") / norm).alias("cy"),
        (F.col("sz") / norm).alias("cz"),
    )
    cos_angle = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("x") * F.col("cx") + F.col("y") * F.col("cy") + F.col("z") * F.col("cz")))
    spread = assigned.join(centers.select("cluster_id", "cx", "cy", "cz"), "cluster_id").groupBy("cluster_id").agg(
        F.avg(F.acos(cos_angle) * F.lit(6371.0)).alias("mean_distance_km")
    )
    return centers.join(spread, "cluster_id").select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.degrees(F.asin(F.col("cz"))).alias("center_latitude"),
        F.degrees(F.atan2(F.col("cy"), F.col("cx"))).alias("center_longitude"),
        F.col("places").cast("long").alias("places"),
        "mean_distance_km",
    )
