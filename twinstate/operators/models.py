"""Learned models over the fleet's telemetry, trained with Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from twinstate.functions.instants import MICROS_PER_HOUR, micros, utc_hour_of_day
from twinstate.operators import scan
from twinstate.operators.scan import SINGLE, Chunking, Running
from twinstate.operators.wind import hour_of_day_profile
from twinstate.schemas import REPORTED
from twinstate.session import shared_dir

FEATURES = ["wind_speed_mph", "prev_wind", "wind_change", "power_on", "hour_sin", "hour_cos"]


def forecast_examples(valid: DataFrame, horizon_hours: float = 1.0, *,
                      chunking: Chunking = SINGLE) -> DataFrame:
    """One example per valid reading of a device with a wind value.

    Label: a dangerous reading of the same device arrives after this one
    (by seq) within ``horizon_hours`` of record time.  Features: the wind,
    the previous wind and the change, power, and the hour of day.  The next
    dangerous reading and the previous wind come from running scans over
    the device's history.
    """
    w = F.col("wind_speed_mph")
    rows = valid.filter((F.col("channel") == REPORTED) & F.col("device_key").isNotNull()
                        & w.isNotNull() & ~F.isnan(w))
    prepared = scan.prepare(rows, ["device_key"], "seq", chunking, distinct_on="seq")
    rows = scan.running(prepared, ["seq"], [
        Running("_next_danger", "last", F.when(F.col("dangerous"), F.col("record_ts")),
                inclusive=False)], chunking, descending=True)
    rows = scan.previous(rows, ["seq"], ["wind_speed_mph"], chunking, prefix="prev_")
    horizon = int(horizon_hours * MICROS_PER_HOUR)
    label = F.coalesce(micros(F.col("_next_danger")) - micros(F.col("record_ts"))
                       <= F.lit(horizon), F.lit(False))
    hour = utc_hour_of_day(F.col("record_ts"))
    prev = F.coalesce(F.col("prev_wind_speed_mph"), w)
    return scan.finish(rows).select(
        "seq", "device_key", "record_ts", w.alias("wind_speed_mph"),
        prev.alias("prev_wind"), (w - prev).alias("wind_change"),
        F.coalesce((F.col("power") == "ON").cast("double"), F.lit(0.0)).alias("power_on"),
        F.sin(hour * F.lit(2 * 3.141592653589793 / 24)).alias("hour_sin"),
        F.cos(hour * F.lit(2 * 3.141592653589793 / 24)).alias("hour_cos"),
        label.cast("double").alias("label"))


def split_by_time(examples: DataFrame, train_fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Earlier records train, later ones test (no look-ahead)."""
    cut = examples.approxQuantile("seq", [train_fraction], 0.001)[0]
    return examples.filter(F.col("seq") <= cut), examples.filter(F.col("seq") > cut)


def train_high_wind_forecast(train: DataFrame, max_iter: int = 50):
    """Logistic regression of "dangerous reading within the horizon"."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=0.001)
    return Pipeline(stages=[assembler, scaler, lr]).fit(train)


def score_high_wind_forecast(model, examples: DataFrame) -> DataFrame:
    """Per reading: the predicted probability of a dangerous reading within
    the horizon, the prediction and the observed label."""
    scored = model.transform(examples)
    return scored.select("seq", "device_key", "record_ts", "wind_speed_mph",
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("int").alias("predicted"),
                         F.col("label").cast("int").alias("observed"))


def wind_clusters(readings: DataFrame, k: int = 4, seed: int = 7,
                  max_iter: int = 30) -> DataFrame:
    """Cluster devices by their mean wind per hour of day (k-means).

    Profiles are centred on each device's mean, so clusters group devices
    whose wind rises and falls at the same hours.  They are stored once in the
    shared checkpoint folder, as each step of the training reads them.
    """
    profiles = hour_of_day_profile(readings)
    centred = profiles.withColumn(
        "_shape", F.transform("profile", lambda v: v - F.col("mean_wind")))
    feats = centred.withColumn("features", array_to_vector(F.concat(
        F.col("_shape"), F.array(F.col("mean_wind") / F.lit(10.0)))))
    context = readings.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(readings.sparkSession))
    # A checkpoint keeps rows and partitions in their order, on which the first centres depend.
    feats = feats.checkpoint()
    n = feats.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=max_iter,
                   featuresCol="features", predictionCol="cluster").fit(feats)
    out = model.transform(feats)
    # k centres of 25 values each: a small literal, evaluated in the JVM.
    centers = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    center = F.element_at(centers, F.col("cluster") + 1)
    squares = F.zip_with(center, vector_to_array("features"), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))
    return out.select("device_key", F.col("cluster").cast("int"), "mean_wind", "profile",
                      distance.alias("distance"))
