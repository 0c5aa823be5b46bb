"""Delivery-time model queries: each is ``f(spark, root)`` over the raw tables under ``root``.

Training saves the model among the publications of its input root.  Scoring
and error queries load the published model and train one only if there is none.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylake.operators import eta
from deliverylake.plans.warehouse import Warehouse
from deliverylake.session import materialize
from deliverylake.sources.published import Publications
from deliverylake.sources.sinks import TableStore

FEATURES, MODEL = "ml_delivery_features", "eta_model"


class EtaRun:
    """Features, model and scores of one run; tables and model are written to ``store``."""

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                 store: TableStore | None = None):
        self.spark, self.root = spark, root
        self.warehouse = warehouse or Warehouse(spark, root)
        self.publications = Publications(spark, root)
        self.store = store or self.publications.new_store()

    @cached_property
    def features(self) -> DataFrame:
        w = self.warehouse
        self.store.write(eta.delivery_features(w.labelled_orders, w.mart_drivers, w.weather,
                                               w.raw("delivery_distances")), FEATURES)
        return self.store.read(self.spark, FEATURES)

    @cached_property
    def split(self) -> DataFrame:
        return eta.split_train_test(self.features)

    @cached_property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @cached_property
    def model(self) -> PipelineModel:
        return eta.train_eta_model(self.train)

    @cached_property
    def model_path(self) -> str:
        """Save this run's model and make it the published one."""
        self.model.write().overwrite().save(self.store.path(MODEL))
        self.publications.publish(self.store, [MODEL])
        return self.store.path(MODEL)

    @cached_property
    def loaded_model(self) -> PipelineModel:
        """The published model; trained and published first if there is none."""
        return PipelineModel.load(self.publications.path(MODEL) or self.model_path)

    @cached_property
    def scored(self) -> DataFrame:
        return materialize(eta.predict_eta(self.loaded_model, self.features))


def delivery_features(spark: SparkSession, root: str) -> DataFrame:
    """Publish and return the model's feature table."""
    run = EtaRun(spark, root)
    features = run.features
    run.publications.publish(run.store, [FEATURES])
    return features


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    return EtaRun(spark, root).split.select("order_id", "split")


def encode_eta_features(spark: SparkSession, root: str) -> DataFrame:
    run = EtaRun(spark, root)
    return eta.encode_eta_features(run.train, run.split)


def train_eta_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on the training split, save the model, and report test error against a mean predictor."""
    run = EtaRun(spark, root)
    run.model_path
    return eta.training_report(run.model, run.split)


def predict_eta(spark: SparkSession, root: str) -> DataFrame:
    return EtaRun(spark, root).scored.select("order_id", "delivery_minutes", "split", "predicted_minutes")


def eta_mae(spark: SparkSession, root: str) -> DataFrame:
    return eta.eta_mae(EtaRun(spark, root).scored)


def eta_model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    run = EtaRun(spark, root)
    return eta.roundtrip_check(run.model, PipelineModel.load(run.model_path), run.features)


def sample_predictions(spark: SparkSession, root: str) -> DataFrame:
    return eta.sample_predictions(EtaRun(spark, root).scored)


def error_by_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    return eta.error_by_time_of_day(EtaRun(spark, root).scored)


def error_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return eta.error_quantiles_approx(EtaRun(spark, root).scored)


def eta_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much each input column drives the published model."""
    return eta.feature_importance(spark, EtaRun(spark, root).loaded_model)


def score_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Expected delivery time of every open order, from the published tables and model.

    A table or model that was never published is built and published first;
    nothing that is there is built again.
    """
    run = EtaRun(spark, root)
    features = run.publications.read(FEATURES)
    if features is None:
        # from the same warehouse as the facts below, which loads and numbers the orders once
        features = run.features
        run.publications.publish(run.store, [FEATURES])
    run.features = features
    facts = run.publications.read("fact_orders")
    if facts is None:
        run.store.write(run.warehouse.fact_orders, "fact_orders")
        run.publications.publish(run.store, ["fact_orders"])
        facts = run.store.read(spark, "fact_orders")
    return eta.score_open_orders(run.loaded_model, facts, features)
