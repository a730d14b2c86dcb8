"""Jobs that put the sale model to use: checks of new asking prices, and a test over time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately import schema as S
from estately.operators import clean as C
from estately.operators import listing_store as LS
from estately.operators import model as M
from estately.plans import forms
from estately.plans.changes import change_store
from estately.plans.common import load
from estately.plans.models import kept_model, train
from estately.session import new_run_dir

TRAIN_UNTIL = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)
HALF_LIFE_DAYS = 180


def price_checks(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The asking rate of each accepted sale submission beside the stored model's value.

    The model is fitted on the listings, without mistyped rates, and stored before the first
    submission joins the store. Later runs over the same store load it and fit nothing.
    """
    store = store or new_run_dir(spark, "price-checks")

    def fit():
        listings = C.conform_legacy_listings(C.clean_listings(load(spark, data_dir, "listings")))
        return train(M.plausible_rates(listings), M.SALE)[0]

    model = kept_model(spark, f"{store}/models", "plausible-sales", fit)
    forms.ingested_submissions(spark, data_dir, store)
    asked = load(spark, data_dir, "submissions").select("submission_id").distinct()
    accepted = (LS.read_store(spark, store).filter("submission_id is not null")
                .filter(F.col("property_purpose") == M.SALE.purpose)
                .join(asked, "submission_id", "left_semi")
                .withColumn("asking_per_sqft", F.col(M.SALE.label)))
    scored = M.score(model, M.prepare(C.clean_listings(accepted, cols=S.LISTING_COLUMNS)), M.SALE)
    value = F.col("prediction")
    return scored.select("submission_id", "asking_per_sqft", value.alias("predicted_per_sqft"),
                         F.when(value > 0, F.col("asking_per_sqft") / value).alias("ask_ratio"))


def sale_model_backtest(spark: SparkSession, data_dir: str, until: _dt.datetime = TRAIN_UNTIL,
                        half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Error of the sale model on listings updated from ``until`` on, for two weightings.

    'equal' weighs the earlier listings alike; 'recent' halves a listing's weight for every
    ``half_life_days`` between its last update and ``until``. Mistyped rates are left out.
    """
    updated = change_store(spark, data_dir).filter("updated_at is not null")
    sales = M.plausible_rates(M.model_rows(C.clean_listings(updated, cols=S.LISTING_COLUMNS), M.SALE))
    end = F.lit(until)
    age = (F.unix_micros(end) - F.unix_micros("updated_at")) / F.lit(86_400_000_000)
    rows = M.prepare(sales.withColumns({"is_train": F.col("updated_at") < end,
                                        "equal": F.lit(1.0),
                                        "recent": F.pow(F.lit(0.5), age / half_life_days)}))
    counts = rows.agg(F.count_if("is_train").alias("train_rows"),
                      F.count_if(~F.col("is_train")).alias("test_rows")).first()
    reports = []
    for weighting in ("equal", "recent"):
        model = M.fit_model(rows.filter("is_train"), M.SALE, weight=weighting)
        scored = M.score(model, rows.filter(~F.col("is_train")), M.SALE).filter(~F.col("unseen"))
        reports.append(M.regression_metrics(scored, M.SALE.label).select(
            F.lit(weighting).alias("weighting"),
            *[F.lit(counts[c]).cast("long").alias(c) for c in ("train_rows", "test_rows")],
            "rmse", "r2"))
    return reports[0].unionByName(reports[1])
