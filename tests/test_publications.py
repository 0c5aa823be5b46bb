"""Published tables and models are found again, and scoring jobs reuse them."""

import pytest
from pyspark.sql import functions as F

from deliverylake.plans import eta, jobs, warehouse
from deliverylake.sources.published import Publications


@pytest.fixture(scope="module")
def published(spark, small_root):
    counts = {r.table_name: r.rows for r in jobs.nightly_refresh(spark, small_root).collect()}
    return counts


def test_nightly_job_publishes_every_table_and_the_model(spark, small_root, published):
    names = [*jobs.SILVER_TABLES, *jobs.STAR_TABLES, *jobs.MART_TABLES, "ml_delivery_features"]
    assert sorted(published) == sorted(names)
    found = Publications(spark, small_root)
    assert all(found.read(name).count() == published[name] for name in names)
    assert found.path("eta_model") and found.path("never_published") is None
    assert published["fact_orders"] == published["ml_delivery_features"] == published["silver_orders"]


def test_scoring_reuses_the_published_model_and_tables(spark, small_root, published, monkeypatch):
    def fail(*args, **kwargs):
        raise AssertionError("trained or built again")
    monkeypatch.setattr(eta.eta, "train_eta_model", fail)
    scored = {r.order_id: r.predicted_minutes for r in eta.predict_eta(spark, small_root).collect()}
    monkeypatch.setattr(eta.eta, "delivery_features", fail)
    rows = eta.score_open_orders(spark, small_root).collect()
    open_orders = Publications(spark, small_root).read("fact_orders").where(F.col("status") == "PLACED")
    assert sorted(r.order_id for r in rows) == sorted(r.order_id for r in open_orders.collect())
    assert all(r.predicted_minutes == scored[r.order_id] for r in rows)
    assert all(r.expected_breach == (r.predicted_minutes > 45) for r in rows)


def test_importances_cover_every_input_and_add_up_to_one(spark, small_root, published):
    shares = {r.feature: r.importance for r in eta.eta_feature_importance(spark, small_root).collect()}
    assert set(shares) == {"distance_km", "driver_rating", "weather_condition", "time_of_day"}
    assert min(shares.values()) >= 0 and sum(shares.values()) == pytest.approx(1, abs=1e-6)
    assert max(shares, key=shares.get) == "distance_km"


def test_nothing_published_is_built_first(spark, odd_root):
    rows = eta.score_open_orders(spark, odd_root).collect()
    assert rows and all(r.predicted_minutes is not None for r in rows)


def test_orders_are_loaded_once_for_the_features_and_the_facts(spark, odd_root, monkeypatch):
    loads, ingest_orders = [], warehouse.ingest.ingest_orders
    monkeypatch.setattr(warehouse.ingest, "ingest_orders", lambda feed: loads.append(1) or ingest_orders(feed))
    root = f"{odd_root}/."  # the same tables, for which nothing is published yet
    assert eta.score_open_orders(spark, root).count() > 0
    assert len(loads) == 1
    assert Publications(spark, root).read(eta.FEATURES).count() == Publications(spark, root).read("fact_orders").count()
