"""Delivery-time (ETA) model: features, split, encoding, training, scoring and error analysis.

The model is an MLlib ``PipelineModel`` (imputer, quantile ranges, string
indexers, one-hot encoders, vector assembler, random forest), so the fitted encoder and the
forest are saved and loaded together and scoring is a distributed
``transform``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, OneHotEncoderModel, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylake.functions.columns import SLA_LIMIT_MINUTES, order_hour, time_of_day
from deliverylake.operators.quantiles import interpolated_quantiles
from deliverylake.session import shuffle_partitions

LABEL = "delivery_minutes"
NUMERIC_FEATURES = ("distance_km", "driver_rating")
CATEGORICAL_FEATURES = ("weather_condition", "time_of_day")

SPLIT_SEED = 42
TEST_FRACTION = 0.2
SAMPLE_SEED = 1
_HASH_BUCKETS = 1_000_000
# As many ranges as a forest tells apart in a numeric feature by default.
FEATURE_RANGES = 32
# Orders with equal features are trained on in this many groups.
GROUP_SHARES = 16


def delivery_features(facts: DataFrame, drivers_dim: DataFrame, weather: DataFrame,
                      distances: DataFrame) -> DataFrame:
    """Per order: label, route distance, driver rating, weather of its zone and hour, time of day."""
    drivers = drivers_dim.select("driver_key", F.col("rating").alias("driver_rating"), "zone")
    readings = weather.select("zone", F.col("weather_time").alias("_hour"),
                             F.col("condition").alias("weather_condition"))
    rows = (facts.select("order_key", "order_id", "driver_key", "order_time", LABEL)
            .join(drivers, "driver_key", "left")
            .withColumn("_hour", order_hour("order_time"))
            .join(readings, ["zone", "_hour"], "left")
            .join(distances.select("order_id", "distance_km"), "order_id", "left"))
    return rows.select("order_key", "order_id", LABEL, "distance_km", "driver_rating", "weather_condition",
                       time_of_day("order_time").alias("time_of_day"))


def _unit_hash(seed: int, key: str):
    """A uniform number in [0, 1) from a seeded hash of ``key``; independent of partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_HASH_BUCKETS)) / F.lit(float(_HASH_BUCKETS))


def split_column(key: str = "order_id", seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION):
    return F.when(_unit_hash(seed, key) < test_fraction, "test").otherwise("train")


def split_train_test(features: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Labelled rows with ``split`` 'train' or 'test', decided by a seeded hash of the order id."""
    return (features.where(F.col(LABEL).isNotNull())
            .withColumn("split", split_column("order_id", seed, test_fraction)))


def encoder_stages() -> list:
    """Category indexers (alphabetical, unseen or null -> extra index) and one-hot encoders.

    With ``dropLast`` the extra index encodes as all zeros, so an unseen or
    missing category gives an all-zero vector.
    """
    indexer = StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=["_weather_idx", "_time_idx"],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    onehot = OneHotEncoder(inputCols=["_weather_idx", "_time_idx"], outputCols=["_weather_vec", "_time_vec"],
                           dropLast=True)
    return [indexer, onehot]


def encode_eta_features(train: DataFrame, rows: DataFrame) -> DataFrame:
    """One-hot weather and time of day with categories learned on ``train``, as arrays."""
    model = Pipeline(stages=encoder_stages()).fit(train)
    out = model.transform(rows)
    return out.select("order_id", "distance_km", "driver_rating",
                      vector_to_array("_weather_vec").alias("weather_vec"),
                      vector_to_array("_time_vec").alias("time_vec"))


def preparation_stages() -> list:
    """Imputer (training means), numeric features as quantile ranges, encoders and assembler."""
    filled = ["_distance", "_rating"]
    imputer = Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=filled, strategy="mean")
    ranges = [f"{c}_range" for c in filled]
    discretizer = QuantileDiscretizer(inputCols=filled, outputCols=ranges, numBuckets=FEATURE_RANGES, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*ranges, "_weather_vec", "_time_vec"], outputCol="_features", handleInvalid="keep")
    return [imputer, discretizer, *encoder_stages(), assembler]


def training_groups(prepared: DataFrame) -> DataFrame:
    """All training rows as weighted ones: per feature vector and share of the orders, the mean label and the row count.

    A tree tells rows apart by their features alone, and its splits and leaves
    follow from label sums and row counts, so none of them needs the single
    rows.  Each tree draws whole groups; the shares keep enough of them for
    that.  How many groups there can be does not depend on the number of orders.
    """
    share = F.pmod(F.xxhash64("order_id"), F.lit(GROUP_SHARES)).alias("_share")
    groups = (prepared.groupBy("_features", share)
              .agg(F.avg(LABEL).alias(LABEL), F.count(F.lit(1)).cast("double").alias("_weight")))
    # a fixed layout, so that the seeded draws are the same in every run
    return (groups.repartition(shuffle_partitions(prepared.sparkSession), "_features", "_share")
            .sortWithinPartitions("_features", "_share"))


def train_eta_model(train: DataFrame, num_trees: int = 100, seed: int = SPLIT_SEED,
                    max_depth: int = 8) -> PipelineModel:
    """Fit preparation and random forest on every row of ``train``, as one model."""
    preparation = Pipeline(stages=preparation_stages()).fit(train)
    groups = training_groups(preparation.transform(train)).persist()
    # Larger node batches per pass over the data and cached node ids halve the
    # number of passes without changing the fitted trees.
    forest = RandomForestRegressor(featuresCol="_features", labelCol=LABEL, weightCol="_weight",
                                   predictionCol="predicted_minutes", numTrees=num_trees, seed=seed,
                                   maxDepth=max_depth, maxMemoryInMB=1024, cacheNodeIds=True).fit(groups)
    groups.unpersist()
    return PipelineModel(stages=[*preparation.stages, forest])


def with_predictions(model: PipelineModel, rows: DataFrame, name: str = "predicted_minutes") -> DataFrame:
    """Feature rows with the model's prediction as ``name``.

    The forest scores each distinct feature vector once.  How many there can be
    depends on the ranges and categories of the features, not on the number of rows.
    """
    *preparation, forest = model.stages
    prepared = PipelineModel(stages=preparation).transform(rows).select(*rows.columns, "_features")
    vectors = forest.transform(prepared.select("_features").distinct())
    scores = F.broadcast(vectors.select("_features", F.col("predicted_minutes").alias(name)))
    return prepared.join(scores, "_features").drop("_features")


def predict_eta(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score every feature row; ``split`` is set for labelled rows only."""
    scored = with_predictions(model, features)
    return scored.select("order_id", LABEL,
                         F.when(F.col(LABEL).isNotNull(), split_column()).alias("split"),
                         "predicted_minutes", "time_of_day")


def score_open_orders(model: PipelineModel, facts: DataFrame, features: DataFrame) -> DataFrame:
    """Expected minutes of every order still PLACED, and whether they break the delivery promise."""
    placed = facts.where(F.col("status") == "PLACED").select("order_id", "order_time")
    minutes = F.col("predicted_minutes")
    return (with_predictions(model, placed.join(features, "order_id"))
            .select("order_id", "order_time", "distance_km", minutes,
                    (minutes > SLA_LIMIT_MINUTES).alias("expected_breach")))


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The forest's importances by input column; the slots of an encoded column are added up."""
    onehot = next(stage for stage in model.stages if isinstance(stage, OneHotEncoderModel))
    forest = model.stages[-1]
    # the last category of each encoder has no slot of its own
    widths = [1] * len(NUMERIC_FEATURES) + [size - 1 for size in onehot.categorySizes]
    slots = iter(forest.featureImportances.toArray().tolist())
    rows = [(name, sum(next(slots) for _ in range(width)))
            for name, width in zip(NUMERIC_FEATURES + CATEGORICAL_FEATURES, widths, strict=True)]
    return spark.createDataFrame([(name, float(share)) for name, share in rows], "feature string, importance double")


def training_report(model: PipelineModel, split: DataFrame) -> DataFrame:
    """Split sizes, test MAE and the test MAE of always predicting the training label mean."""
    is_test = F.col("split") == "test"
    train_mean = split.where(~is_test).agg(F.avg(LABEL)).scalar()
    scored = with_predictions(model, split)
    return scored.agg(F.count_if(~is_test).alias("train_rows"), F.count_if(is_test).alias("test_rows"),
                      F.avg(F.when(is_test, F.abs(F.col(LABEL) - F.col("predicted_minutes")))).alias("test_mae"),
                      F.avg(F.when(is_test, F.abs(F.col(LABEL) - train_mean))).alias("baseline_mae"))


def _abs_error():
    return F.abs(F.col(LABEL) - F.col("predicted_minutes"))


def eta_mae(scored: DataFrame) -> DataFrame:
    """MAE on the test split and on every labelled row (training rows included)."""
    labelled = scored.where(F.col(LABEL).isNotNull())
    is_test = F.col("split") == "test"
    return labelled.agg(F.count_if(is_test).alias("test_rows"),
                        F.avg(F.when(is_test, _abs_error())).alias("test_mae"),
                        F.count(F.lit(1)).alias("all_rows"), F.avg(_abs_error()).alias("all_mae"))


def sample_predictions(scored: DataFrame, n: int = 100, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``n`` labelled orders (all if fewer), chosen by a seeded hash; range of actuals added."""
    labelled = scored.where(F.col(LABEL).isNotNull())
    chosen = labelled.orderBy(F.xxhash64(F.lit(seed), F.col("order_id")), "order_id").limit(n)
    every = Window.partitionBy()  # at most n rows
    return chosen.select("order_id", F.col(LABEL).alias("actual"), F.col("predicted_minutes").alias("predicted"),
                         _abs_error().alias("abs_error"),
                         F.min(LABEL).over(every).alias("sample_min"),
                         F.max(LABEL).over(every).alias("sample_max"))


def error_by_time_of_day(scored: DataFrame) -> DataFrame:
    """Box-plot numbers of the absolute error per time-of-day bucket, exact and distributed."""
    errors = scored.where(F.col(LABEL).isNotNull()).select("time_of_day", _abs_error().alias("e"))
    quart = interpolated_quantiles(errors, "time_of_day", "e", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("time_of_day", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    e = F.col("e")
    whiskers = (errors.join(F.broadcast(fences), "time_of_day")  # one row per bucket
                .groupBy("time_of_day")
                .agg(F.min(F.when(e >= F.col("_lo"), e)).alias("whisker_low"),
                     F.max(F.when(e <= F.col("_hi"), e)).alias("whisker_high")))
    outl = (errors.join(F.broadcast(whiskers.select("time_of_day", "whisker_low", "whisker_high")), "time_of_day")
            .groupBy("time_of_day")
            .agg(F.count_if((e < F.col("whisker_low")) | (e > F.col("whisker_high"))).alias("outliers")))
    return (quart.join(whiskers, "time_of_day").join(outl, "time_of_day")
            .select("time_of_day", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
            .orderBy("time_of_day"))


def error_quantiles_approx(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate error quartiles per bucket (rank error at most n / accuracy); exact counts."""
    errors = scored.where(F.col(LABEL).isNotNull()).select("time_of_day", _abs_error().alias("e"))
    q = F.percentile_approx("e", [0.25, 0.5, 0.75], accuracy)
    return (errors.groupBy("time_of_day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("time_of_day", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))
            .orderBy("time_of_day"))


def roundtrip_check(model: PipelineModel, loaded: PipelineModel, features: DataFrame) -> DataFrame:
    """Score labelled rows with both models in one pass and compare the predictions."""
    labelled = features.where(F.col(LABEL).isNotNull())
    both = with_predictions(loaded, with_predictions(model, labelled, "_p1"), "_p2")
    diff = F.abs(F.col("_p1") - F.col("_p2"))
    return both.agg(F.count(F.lit(1)).alias("rows_scored"),
                    F.count_if(~F.col("_p1").eqNullSafe(F.col("_p2"))).alias("mismatches"),
                    F.coalesce(F.max(diff), F.lit(0.0)).alias("max_abs_diff"))
