"""Price checks keep their model; the test over time agrees with weighted least squares."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from conftest import rows
from estately.operators import clean as C
from estately.operators import model as M
from estately import schema as S
from estately.plans import changes, forms, pricing


def test_second_price_check_fits_nothing_and_agrees(spark, small_dir, work_dir, monkeypatch):
    first = pricing.price_checks(spark, small_dir, work_dir).collect()
    accepted = forms.ingested_submissions(spark, small_dir).filter("status = 'accepted'")
    sales = forms.conformed_submissions(spark, small_dir).filter("property_purpose = 'buy'")
    wanted = sales.join(accepted, "submission_id", "left_semi")
    asked = {r.submission_id: r.owner_price_per_sqft for r in wanted.collect()}
    assert asked and {r.submission_id: r.asking_per_sqft for r in first} == asked
    monkeypatch.setattr(pricing, "train", None)  # fitting again would fail
    assert rows(pricing.price_checks(spark, small_dir, work_dir).collect()) == rows(first)


def test_price_checks_keep_no_training_rows(spark, small_dir, work_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df) or df)
    assert pricing.price_checks(spark, small_dir, work_dir).count() > 0 and not kept


def test_backtest_matches_numpy(spark, small_dir):
    got = {r.weighting: r for r in pricing.sale_model_backtest(spark, small_dir).collect()}
    listings = changes.change_store(spark, small_dir).filter("updated_at is not null")
    sales = M.prepare(M.model_rows(C.clean_listings(listings, cols=S.LISTING_COLUMNS), M.SALE)).filter(
        "owner_price_per_sqft between gov_price_per_sqft / 10 and gov_price_per_sqft * 10")
    early = sales.filter("updated_at < timestamp '2025-07-01 00:00:00'")
    encoder = M.fit_encoder(early, M.SALE)
    data = encoder.transform(sales).select(
        vector_to_array("features").alias("x"), "owner_price_per_sqft", "updated_at",
        *[f"{c}__idx" for c in M.SALE.categoricals]).toPandas()
    x = np.column_stack([np.ones(len(data)), np.stack(data.x)])
    x /= np.abs(x).max(0).clip(1)
    y = data.owner_price_per_sqft.to_numpy(float)
    age = (np.datetime64("2025-07-01") - data.updated_at.to_numpy()) / np.timedelta64(1, "D")
    seen = np.all([data[f"{c}__idx"] < k for c, k in zip(M.SALE.categoricals, M.block_widths(encoder))], 0)
    for name, weight in (("equal", np.ones(len(y))), ("recent", 0.5 ** (age / 180))):
        fit, test = age > 0, (age <= 0) & seen
        w = np.sqrt(weight[fit])
        b = np.linalg.lstsq(x[fit] * w[:, None], y[fit] * w, rcond=1e-10)[0]
        error = y[test] - x[test] @ b
        r = got[name]
        assert (r.train_rows, r.test_rows) == (fit.sum(), (age <= 0).sum())
        assert r.rmse == pytest.approx(np.sqrt(np.mean(error ** 2)), rel=1e-6)
        assert r.r2 == pytest.approx(1 - np.mean(error ** 2) / y[test].var(), rel=1e-6)
