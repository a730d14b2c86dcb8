"""Models: least squares agrees with NumPy, persistence keeps scoring, metrics formulas."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from estately import schema as S
from estately.operators import clean as C
from estately.operators import listing_store as LS
from estately.operators import model as M
from estately.operators import moments as MO
from estately.plans import models as PM
from estately.plans.common import load


def _fit(spark, data_dir, spec):
    cleaned = PM._cleaned(spark, data_dir)
    model, rows = PM.train(cleaned, spec)
    return model, rows


def _check_against_lstsq(spark, data_dir, spec, tol):
    model, rows = _fit(spark, data_dir, spec)
    d = model.transform(rows).withColumn("unseen", M.unseen_flag(model, spec)) \
        .withColumn("f", vector_to_array("features"))
    pdf = d.select("f", spec.label, "is_train", "prediction", "unseen").toPandas()
    x = np.hstack([np.ones((len(pdf), 1)), np.vstack(pdf.f.values)])
    y = pdf[spec.label].to_numpy(float)
    tr = pdf.is_train.to_numpy()
    beta, *_ = np.linalg.lstsq(x[tr], y[tr], rcond=None)
    seen = ~pdf.unseen.to_numpy()
    fitted = x @ beta
    assert np.max(np.abs(fitted[seen] - pdf.prediction.to_numpy()[seen])) < tol


def test_sale_fit_equals_least_squares(spark, mid_dir):
    _check_against_lstsq(spark, mid_dir, M.SALE, 1e-5)


def test_rent_fit_equals_least_squares(spark, mid_dir):
    _check_against_lstsq(spark, mid_dir, M.RENT, 1e-3)


def test_saved_model_scores_the_same(spark, small_dir, work_dir):
    model, rows = _fit(spark, small_dir, M.SALE)
    M.save_model(model, f"{work_dir}/m")
    loaded = M.load_model(f"{work_dir}/m")
    a = M.score(model, rows, M.SALE).select("property_id", "prediction").collect()
    b = M.score(loaded, rows, M.SALE).select("property_id", "prediction").collect()
    assert sorted(a) == sorted(b)


def test_unseen_levels_are_flagged_and_left_out(spark, small_dir):
    model, rows = _fit(spark, small_dir, M.SALE)
    odd = rows.limit(3).withColumn("locality", F.lit("not a locality"))
    scored = M.score(model, odd, M.SALE).collect()
    assert all(r.unseen for r in scored) and all(r.prediction is not None for r in scored)


def test_metrics_formulas(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 3.0), ("b", 5.0, 5.0)],
                               "locality string, y double, prediction double")
    got = {r.locality: r for r in M.regression_metrics(df, "y", group="locality").collect()}
    assert got["a"].rows == 2 and abs(got["a"].rmse - np.sqrt(0.5)) < 1e-12
    assert abs(got["a"].r2 - (1 - 1 / 2)) < 1e-12 and got["b"].r2 is None
    ys, ps = np.array([1, 3, 5.0]), np.array([2, 3, 5.0])
    assert abs(got[None].r2 - (1 - ((ys - ps) ** 2).sum() / ((ys - ys.mean()) ** 2).sum())) < 1e-12


def test_level_order_and_training_only_encoding(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",), ("b",), ("d",)], "x string")
    lv = {r.level: (r.level_index, r.rows) for r in M.level_table(df, ["x"]).collect()}
    assert lv == {"b": (0, 3), "a": (1, 2), "c": (2, 1), "d": (3, 1)}


def test_group_slope_matches_closed_form(spark, small_dir):
    out = PM.group_slope(spark, small_dir).collect()
    assert len({r.slope for r in out}) == 1


def test_one_property_equals_its_batch_row(spark, small_dir):
    one = PM.one_property_value(spark, small_dir).first()
    batch = (PM.sale_request_values if one.purpose == "buy" else PM.rent_request_values)(
        spark, small_dir)
    col = "price_per_sqft" if one.purpose == "buy" else "predicted_rent"
    row = batch.filter(F.col("request_id") == one.request_id).first()
    assert abs(row[col] - one.predicted) < 1e-9


def test_reloaded_models_score_exactly_the_same(spark, small_dir):
    rows = PM.reloaded_scores(spark, small_dir).collect()
    assert rows and all(r.before == r.after for r in rows)
    assert {r.purpose for r in rows} == {"buy", "rent"}


def test_model_from_added_sums_equals_a_full_fit(spark, small_dir):
    """Two batches, of which the second brings localities that the first doesn't have."""
    cleaned = C.clean_listings(load(spark, small_dir, "listings"))
    rows = PM.split_rows(cleaned, M.SALE)
    train = rows.filter("is_train")
    late = F.col("locality").isin("omr", "adyar") | (F.hash("property_id") % 3 == 0)
    assert {r.locality for r in train.filter(late).select("locality").distinct().collect()} >= {"omr", "adyar"}
    sums = MO.moments(train.filter(~late), M.SALE).unionByName(MO.moments(train.filter(late), M.SALE))
    model = MO.fit_from_moments(MO.add_up(sums), M.SALE)
    full = M.fit_model(train, M.SALE)
    assert model.stages[0].labelsArray == full.stages[0].labelsArray
    assert model.stages[3].getIndices() == full.stages[3].getIndices()
    both = M.score(full, rows, M.SALE).select("property_id", F.col("prediction").alias("whole"), "unseen") \
        .join(M.score(model, rows, M.SALE).select("property_id", "prediction"), "property_id").collect()
    assert len(both) > 500 and all(r.prediction == pytest.approx(r.whole, rel=1e-6, abs=1e-2) for r in both)


def test_a_refit_reads_new_rows_only(spark, small_dir, mid_dir, work_dir, monkeypatch):
    first = PM.retrained_after_ingest(spark, small_dir, work_dir).first()
    assert first.train_rows + first.test_rows == first.total_rows > 0
    read, moments = [], MO.moments
    monkeypatch.setattr(MO, "moments", lambda rows, spec: (read.append(rows.count()), moments(rows, spec))[1])
    second = PM.retrained_after_ingest(spark, mid_dir, work_dir).first()
    assert second.train_rows == first.train_rows + read[0] and 0 < read[0] < first.train_rows
    store = C.clean_listings(LS.read_store(spark, work_dir).select(*S.LISTING_COLUMNS))
    full = PM.training_report(*PM.train(store, M.SALE), M.SALE).first()
    assert second.rmse == pytest.approx(full.rmse, abs=1e-3)


def test_valuing_requests_keeps_no_training_rows(spark, small_dir, work_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df) or df)
    values = PM.rent_request_values(spark, small_dir, work_dir)
    assert values.filter("predicted_rent is not null").count() > 0 and not kept
