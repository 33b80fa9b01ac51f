"""Learned summaries of the inventory: spatial clusters and a flag classifier.

Both use Spark MLlib estimators, which fit over the partitioned data with
distributed passes; only model coefficients and centres reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.geo import is_number, located
from canopy.functions.names import is_yes_loose
from canopy.plans.landed import CITY_BOX, coordinate_status
from canopy.session import work_folder

KM_PER_DEG_LAT = 110.574
KM_PER_DEG_LON_EQUATOR = 111.320


def location_clusters(current: DataFrame, k: int = 12, seed: int = 42,
                      box: dict[str, float] | None = None) -> DataFrame:
    """K-means clusters of all located current trees.

    The centres are fitted to the points inside the city box, so that stray
    coordinates don't pull them away; every located tree then belongs to its
    nearest centre.  Coordinates are projected to kilometres (longitude scaled
    by the cosine of the latitude) so clusters are compact on the ground.
    Returns one row per located tree: idbase, arrondissement, lon, lat,
    cluster, and the cluster centre as centre_lon, centre_lat.
    """
    b = {**CITY_BOX, **(box or {})}
    lat0 = (b["lat_min"] + b["lat_max"]) / 2.0
    status = coordinate_status(b["lon_min"], b["lon_max"], b["lat_min"], b["lat_max"])
    kx = KM_PER_DEG_LON_EQUATOR * math.cos(math.radians(lat0))
    pts = (current.where(located(F.col("lon"), F.col("lat")))
           .select("idbase", "arrondissement", "lon", "lat", (status == "ok").alias("inside"),
                   (F.col("lon") * kx).alias("x"), (F.col("lat") * KM_PER_DEG_LAT).alias("y")))
    feats = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(
        feats.where("inside"))
    centres = F.array(*[F.struct(F.lit(float(x) / kx).alias("lon"),
                                 F.lit(float(y) / KM_PER_DEG_LAT).alias("lat"))
                        for x, y in model.clusterCenters()])
    centre = centres[F.col("cluster")]
    return model.transform(feats).select(
        "idbase", "arrondissement", "lon", "lat", F.col("cluster").cast("int"),
        centre["lon"].alias("centre_lon"), centre["lat"].alias("centre_lat"))


def _category(col: str):
    """Category label for indexing; blank or missing values share one label."""
    c = F.trim(F.col(col))
    return F.when(c.isNull() | (c == ""), F.lit("(none)")).otherwise(c)


def _features(current: DataFrame) -> DataFrame:
    c, h = F.col("circonferenceencm"), F.col("hauteurenm")
    return current.select(
        "idbase", "espece", "arrondissement",
        _category("espece").alias("species_key"),
        _category("arrondissement").alias("district_key"),
        F.when(is_number(c) & (c > 0), F.log1p(c)).otherwise(0.0).alias("log_circ"),
        F.when(is_number(c) & (c > 0), 1.0).otherwise(0.0).alias("has_circ"),
        F.when(is_number(h) & (h > 0), F.log1p(h)).otherwise(0.0).alias("log_height"),
        F.when(is_number(h) & (h > 0), 1.0).otherwise(0.0).alias("has_height"),
        is_yes_loose(F.col("remarquable")).cast("double").alias("label"))


def _model_stages():
    return [
        StringIndexer(inputCol="species_key", outputCol="species_ix", handleInvalid="keep"),
        StringIndexer(inputCol="district_key", outputCol="district_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["species_ix", "district_ix"],
                      outputCols=["species_vec", "district_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["species_vec", "district_vec", "log_circ", "has_circ",
                                   "log_height", "has_height"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]


def _fit(feats: DataFrame) -> PipelineModel:
    """The fitted model, as read back from the work folder.

    A model fresh from training keeps a summary that holds the Spark session;
    once the session has observed metrics, Spark can't send that to its tasks."""
    path = work_folder(feats.sparkSession, "remarkable-model") + "/model"
    Pipeline(stages=_model_stages()).fit(feats).write().save(path)
    return PipelineModel.load(path)


def remarkable_classifier(current: DataFrame) -> DataFrame:
    """Score current trees not flagged remarkable by their likeness to flagged
    ones, from species, district and size.  Returns idbase, espece,
    arrondissement and score, the modelled probability of the flag."""
    feats = _features(current)
    model = _fit(feats)
    scored = model.transform(feats.where(F.col("label") == 0.0))
    return scored.select("idbase", "espece", "arrondissement",
                         vector_to_array("probability")[1].alias("score"))


def held_out_auc(current: DataFrame, seed: int = 7, test_share: float = 0.3) -> float:
    """Area under the ROC curve of the flag model on a held-out split."""
    feats = _features(current)
    split = F.pmod(F.xxhash64("idbase", F.lit(seed)), F.lit(1000)) < int(test_share * 1000)
    train, test = feats.where(~split), feats.where(split)
    model = _fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
