"""Delivery-time model: split, encoding, quality on a planted signal, reload, scoring laws."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from deliverylake.operators import eta
from deliverylake.plans.eta import EtaRun


@pytest.fixture(scope="module")
def run(spark, mid_root):
    return EtaRun(spark, mid_root)


def test_model_beats_the_mean_predictor(run):
    report = eta.training_report(run.model, run.split).collect()[0]
    assert report.train_rows + report.test_rows == run.split.count()
    assert report.test_mae <= 0.85 * report.baseline_mae


def test_split_is_stable_and_near_one_fifth(run):
    a = {r.order_id: r.split for r in run.split.select("order_id", "split").collect()}
    b = {r.order_id: r.split for r in eta.split_train_test(run.features.repartition(7)).select("order_id", "split").collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= 0.05


def test_unseen_and_missing_categories_encode_as_zeros(spark):
    train = spark.createDataFrame([("a", 1.0, 4.5, "Sunny", "Morning"), ("b", 2.0, 4.0, "Rain", "Evening")],
                                  "order_id string, distance_km double, driver_rating double, "
                                  "weather_condition string, time_of_day string")
    rows = spark.createDataFrame([("c", None, None, "Snow", "Afternoon"), ("d", 1.0, 4.1, None, "Morning"),
                                  ("e", 1.0, 4.1, "Sunny", "Evening")], train.schema)
    out = {r.order_id: r for r in eta.encode_eta_features(train, rows).collect()}
    assert out["c"].weather_vec == [0.0, 0.0] and out["c"].time_vec == [0.0, 0.0]
    assert out["d"].weather_vec == [0.0, 0.0] and out["d"].time_vec == [0.0, 1.0]
    assert out["e"].weather_vec == [0.0, 1.0] and out["e"].time_vec == [1.0, 0.0]
    assert out["c"].distance_km is None


def test_scores_every_row_within_the_label_range(run):
    scored = run.scored
    assert scored.count() == run.features.count()
    assert scored.where(F.col("predicted_minutes").isNull()).count() == 0
    lo, hi = run.train.agg(F.min("delivery_minutes"), F.max("delivery_minutes")).first()
    p_lo, p_hi = scored.agg(F.min("predicted_minutes"), F.max("predicted_minutes")).first()
    assert lo <= p_lo and p_hi <= hi


def test_reloaded_model_scores_identically(run):
    check = eta.roundtrip_check(run.model, PipelineModel.load(run.model_path), run.features).collect()[0]
    assert check.mismatches == 0 and check.max_abs_diff == 0.0 and check.rows_scored > 0


def test_sample_is_exact_and_reproducible(run):
    a = eta.sample_predictions(run.scored).collect()
    b = eta.sample_predictions(run.scored.repartition(5)).collect()
    assert len(a) == 100 and sorted(r.order_id for r in a) == sorted(r.order_id for r in b)
    assert len({r.sample_min for r in a}) == 1


def test_box_plot_numbers_match_a_brute_force_computation(run):
    got = {r.time_of_day: r for r in eta.error_by_time_of_day(run.scored).collect()}
    pdf = run.scored.where(F.col("delivery_minutes").isNotNull()).toPandas()
    pdf["e"] = (pdf.delivery_minutes - pdf.predicted_minutes).abs()
    for bucket, grp in pdf.groupby("time_of_day"):
        e = np.sort(grp.e.to_numpy())
        q1, med, q3 = np.quantile(e, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        wl, wh = e[e >= lo].min(), e[e <= hi].max()
        r = got[bucket]
        assert r.n == len(e)
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3), rel=1e-9, abs=1e-9)
        assert (r.whisker_low, r.whisker_high) == pytest.approx((wl, wh))
        assert r.outliers == int(((e < wl) | (e > wh)).sum())


def test_approximate_quartiles_are_within_one_percent_rank(run):
    approx = {r.time_of_day: r for r in eta.error_quantiles_approx(run.scored).collect()}
    pdf = run.scored.where(F.col("delivery_minutes").isNotNull()).toPandas()
    pdf["e"] = (pdf.delivery_minutes - pdf.predicted_minutes).abs()
    for bucket, grp in pdf.groupby("time_of_day"):
        e = np.sort(grp.e.to_numpy())
        n = len(e)
        r = approx[bucket]
        assert r.n == n and r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            rank = np.searchsorted(e, v)
            assert abs(rank - p * n) <= 0.01 * n + 1


def test_mae_counts(run):
    m = eta.eta_mae(run.scored).collect()[0]
    assert m.all_rows == run.split.count() and 0 < m.test_rows < m.all_rows


def test_scoring_twice_gives_identical_predictions(run):
    a = eta.predict_eta(run.loaded_model, run.features)
    b = eta.predict_eta(run.loaded_model, run.features.repartition(3))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_encoding_has_one_row_per_labelled_order_and_training_categories(run):
    encoded = eta.encode_eta_features(run.train, run.split)
    assert encoded.count() == run.split.count()
    n_weather = run.train.where(F.col("weather_condition").isNotNull()).select("weather_condition").distinct().count()
    n_time = run.train.select("time_of_day").distinct().count()
    widths = encoded.selectExpr("min(size(weather_vec))", "max(size(weather_vec))",
                                "min(size(time_vec))", "max(size(time_vec))").first()
    assert tuple(widths) == (n_weather, n_weather, n_time, n_time)


def test_more_orders_with_the_same_features_do_not_make_more_rows_to_train_on(spark):
    def prepared(copies):
        return spark.range(copies * 600).select(F.concat(F.lit("O"), "id").alias("order_id"), (F.col("id") % 7 + 20.0).alias("delivery_minutes"),
                                                (F.col("id") % 3 + 1.0).alias("distance_km"), F.lit(4.5).alias("driver_rating"),
                                                F.lit("Rain").alias("weather_condition"), F.lit("Morning").alias("time_of_day"))
    few, many = prepared(1), prepared(20)
    fitted = eta.Pipeline(stages=eta.preparation_stages()).fit(few)
    groups = [eta.training_groups(fitted.transform(rows)).collect() for rows in (few, many)]
    assert len(groups[0]) == len(groups[1]) == 3 * eta.GROUP_SHARES
    for rows, found in zip((few, many), groups, strict=True):
        total = rows.agg(F.count("*").alias("n"), F.sum("delivery_minutes").alias("minutes")).first()
        assert sum(g._weight for g in found) == total.n
        assert sum(g._weight * g.delivery_minutes for g in found) == pytest.approx(total.minutes)


def test_the_forest_scores_equal_orders_once(run, monkeypatch):
    forest, scored = run.model.stages[-1], []
    transform = type(forest).transform
    monkeypatch.setattr(type(forest), "transform", lambda self, rows, *a: scored.append(rows) or transform(self, rows, *a))
    known = run.features.limit(50)
    empty = run.features.limit(1).select("order_key", "order_id", *[F.lit(None).cast(t).alias(c) for c, t in run.features.dtypes[2:]])
    rows = known.unionByName(known).unionByName(empty).localCheckpoint()
    found = eta.with_predictions(run.model, rows).select("order_id", "predicted_minutes").collect()
    assert scored[0].count() <= 51 < rows.count() == 101
    assert sorted(found) == sorted(run.model.transform(rows).select("order_id", "predicted_minutes").collect())
