"""Model jobs: encodings, training, held-out scoring, metrics, valuations, persistence.

Rows come from cleaned listings; the split is a hash of the cleaned property
id, so it does not depend on partitioning or run. Models are saved under the
session's storage root.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately import functions as EF
from estately import schema as S
from estately.operators import clean as C
from estately.operators import listing_store as LS
from estately.operators import model as M
from estately.operators import moments as MO
from estately.operators import validate as V
from estately.plans import forms
from estately.plans.common import distinct_by, load
from estately.plans.listings import CLEANED_LISTINGS_SQL
from estately.session import new_run_dir, storage_root
from estately.sources import versioned as VT
from estately.sources.tables import from_records

_SPLIT_SQL = "((('0x' || substr(md5(property_id || ':split'), 1, 8))::BIGINT % 100) < 80)"

BASELINE_METRICS_SQL = f"""WITH c AS ({CLEANED_LISTINGS_SQL}),
r AS (
  SELECT 'buy' AS purpose, owner_price_per_sqft::DOUBLE AS y, {_SPLIT_SQL} AS tr FROM c
  WHERE property_purpose = 'buy' AND owner_price_per_sqft > 0
  UNION ALL
  SELECT 'rent', rent_monthly_cost::DOUBLE, {_SPLIT_SQL} FROM c
  WHERE property_purpose = 'rent' AND rent_monthly_cost > 0
),
m AS (SELECT purpose, avg(y) AS mu FROM r WHERE tr GROUP BY purpose),
t AS (SELECT r.purpose, r.y, m.mu, avg(r.y) OVER (PARTITION BY r.purpose) AS ybar
      FROM r JOIN m USING (purpose) WHERE NOT r.tr)
SELECT m.purpose,
       (SELECT count(*) FROM r WHERE r.purpose = m.purpose AND r.tr)::BIGINT AS train_rows,
       (SELECT count(*) FROM r WHERE r.purpose = m.purpose AND NOT r.tr)::BIGINT AS test_rows,
       round(sqrt(avg((t.y - t.mu) * (t.y - t.mu))), 6) AS rmse,
       round(1 - sum((t.y - t.mu) * (t.y - t.mu)) / sum((t.y - t.ybar) * (t.y - t.ybar)), 6)
         AS r2
FROM m JOIN t USING (purpose)
GROUP BY m.purpose"""

GROUP_SLOPE_REGRESSION_SQL = f"""WITH c AS ({CLEANED_LISTINGS_SQL}),
s AS (SELECT property_id, locality, property_age::DOUBLE AS x,
             owner_price_per_sqft::DOUBLE AS y, {_SPLIT_SQL} AS tr
      FROM c WHERE property_purpose = 'buy' AND owner_price_per_sqft > 0),
g AS (SELECT locality, avg(x) AS xg, avg(y) AS yg FROM s WHERE tr GROUP BY locality),
b AS (SELECT sum((s.x - g.xg) * (s.y - g.yg)) / sum((s.x - g.xg) * (s.x - g.xg)) AS slope
      FROM s JOIN g USING (locality) WHERE s.tr)
SELECT s.property_id, s.locality, round(g.yg + b.slope * (s.x - g.xg), 6) AS fitted,
       round(b.slope, 6) AS slope
FROM s JOIN g USING (locality), b
WHERE NOT s.tr"""


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_listings(load(spark, data_dir, "listings"))


def split_rows(cleaned: DataFrame, spec: M.ModelSpec, as_of: _dt.date = S.DEFAULT_AS_OF
               ) -> DataFrame:
    """Prepared model rows of a purpose with their training flag."""
    return M.prepare(M.with_split(M.model_rows(cleaned, spec)), as_of)


def train(cleaned: DataFrame, spec: M.ModelSpec, full_rank: bool = True
          ) -> tuple[PipelineModel, DataFrame]:
    """Fit a model on the training rows; returns it with all prepared rows.

    The fit adds up the training rows in one pass and keeps none of them, so its memory depends on
    the number of levels only. Without ``full_rank``, MLlib's iterative solver needs the rows.
    """
    rows = split_rows(cleaned, spec)
    training = rows.filter("is_train")
    if full_rank:
        return MO.fit_from_moments(MO.moments(training, spec), spec), rows
    return M.fit_model(training, spec, full_rank=False), rows


def held_out_scores(model: PipelineModel, rows: DataFrame, spec: M.ModelSpec) -> DataFrame:
    return M.score(model, rows.filter(~F.col("is_train")), spec)


def training_report(model: PipelineModel, rows: DataFrame, spec: M.ModelSpec) -> DataFrame:
    """train_rows, test_rows, and RMSE and R² over held-out rows with seen levels."""
    counts = rows.agg(F.sum(F.col("is_train").cast("long")).alias("train_rows"),
                      F.sum((~F.col("is_train")).cast("long")).alias("test_rows")).first()
    scored = held_out_scores(model, rows, spec).filter(~F.col("unseen"))
    return M.regression_metrics(scored, spec.label).select(
        F.lit(counts["train_rows"] or 0).cast("long").alias("train_rows"),
        F.lit(counts["test_rows"] or 0).cast("long").alias("test_rows"), "rmse", "r2")


def _train_and_save(spark: SparkSession, data_dir: str, spec: M.ModelSpec,
                    uri: str | None = None) -> DataFrame:
    model, rows = train(_cleaned(spark, data_dir), spec)
    M.save_model(model, uri or new_run_dir(spark, f"model-{spec.purpose}"))
    return training_report(model, rows, spec)


def sale_model_training(spark: SparkSession, data_dir: str, uri: str | None = None
                        ) -> DataFrame:
    """Fit and save the sale rate model; held-out error."""
    return _train_and_save(spark, data_dir, M.SALE, uri)


def rent_model_training(spark: SparkSession, data_dir: str, uri: str | None = None
                        ) -> DataFrame:
    """Fit and save the monthly rent model; held-out error."""
    return _train_and_save(spark, data_dir, M.RENT, uri)


def held_out_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rate per square foot and total price of every held-out sale listing."""
    model, rows = train(_cleaned(spark, data_dir), M.SALE)
    return held_out_scores(model, rows, M.SALE).select(
        "property_id", "locality", "square_feet", F.col("prediction").alias("price_per_sqft"),
        EF.total_price("prediction", "square_feet").alias("total_price"))


def held_out_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted monthly rent of every held-out rental listing."""
    model, rows = train(_cleaned(spark, data_dir), M.RENT)
    return held_out_scores(model, rows, M.RENT).select(
        "property_id", "locality", F.col("prediction").alias("predicted_rent"),
        EF.round_money("prediction").alias("rent_rounded"))


def full_rank_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out sale rates from the model with one reference level dropped per category."""
    model, rows = train(_cleaned(spark, data_dir), M.SALE, full_rank=True)
    return held_out_scores(model, rows, M.SALE).select(
        "property_id", F.col("prediction").alias("price_per_sqft"))


def _locality_metrics(spark: SparkSession, data_dir: str, spec: M.ModelSpec) -> DataFrame:
    model, rows = train(_cleaned(spark, data_dir), spec)
    scored = held_out_scores(model, rows, spec).filter(~F.col("unseen"))
    return M.regression_metrics(scored, spec.label, group="locality")


def sale_metrics_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE and R² of the sale model per locality and overall (locality NULL)."""
    return _locality_metrics(spark, data_dir, M.SALE)


def rent_metrics_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE and R² of the rent model per locality and overall (locality NULL)."""
    return _locality_metrics(spark, data_dir, M.RENT)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level numbering of the sale model's categoricals on its training rows."""
    rows = M.with_split(_cleaned(spark, data_dir).filter(F.col("property_purpose") == "buy"))
    return M.level_table(rows.filter("is_train"), M.SALE.categoricals)


def category_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot width and slot of each sale listing's categorical values."""
    sales = M.with_split(_cleaned(spark, data_dir).filter(F.col("property_purpose") == "buy"))
    levels = M.level_table(sales.filter("is_train"), M.SALE.categoricals)
    return M.one_hot_positions(sales, levels, M.SALE.categoricals)


def sale_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale model's feature vector of every sale listing, as an array of doubles."""
    sales = M.prepare(M.with_split(_cleaned(spark, data_dir)
                                   .filter(F.col("property_purpose") == "buy")))
    encoder = M.fit_encoder(sales.filter("is_train"), M.SALE)
    return encoder.transform(sales).select(
        "property_id", vector_to_array("features").alias("features"))


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of predicting the training mean label, per purpose."""
    cleaned = _cleaned(spark, data_dir)
    parts = []
    for spec in (M.SALE, M.RENT):
        rows = M.with_split(M.model_rows(cleaned, spec)).select(
            F.lit(spec.purpose).alias("purpose"), F.col(spec.label).cast("double").alias("y"),
            "is_train")
        parts.append(rows)
    rows = parts[0].unionByName(parts[1])
    means = rows.filter("is_train").groupBy("purpose").agg(
        F.avg("y").alias("mu"), F.count(F.lit(1)).alias("train_rows"))
    test = rows.filter(~F.col("is_train")).join(means, "purpose")
    err = F.col("y") - F.col("mu")
    g = test.groupBy("purpose").agg(
        F.first("train_rows").cast("long").alias("train_rows"),
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("_sst"))
    return g.select("purpose", "train_rows", "test_rows",
                    F.round(F.sqrt(F.col("_sse") / F.col("test_rows")), 6).alias("rmse"),
                    F.round(1 - F.col("_sse") / F.col("_sst"), 6).alias("r2"))


def group_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rate on property age with one intercept per locality, in closed form.

    Group means come from one aggregation; the common slope is a single
    aggregate brought back as a literal. Values are rounded to 6 decimals.
    """
    rows = M.with_split(M.model_rows(_cleaned(spark, data_dir), M.SALE)).select(
        "property_id", "locality", F.col("property_age").cast("double").alias("x"),
        F.col("owner_price_per_sqft").cast("double").alias("y"), "is_train")
    means = rows.filter("is_train").groupBy("locality").agg(
        F.avg("x").alias("xg"), F.avg("y").alias("yg"))
    centred = rows.join(means, "locality", "inner").withColumns({
        "dx": F.col("x") - F.col("xg"), "dy": F.col("y") - F.col("yg")})
    s = centred.filter("is_train").agg(F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
                                       F.sum(F.col("dx") * F.col("dx")).alias("sxx")).first()
    slope = (s["sxy"] / s["sxx"]) if s["sxx"] else None
    b = F.lit(slope).cast("double")
    return centred.filter(~F.col("is_train")).select(
        "property_id", "locality", F.round(F.col("yg") + b * F.col("dx"), 6).alias("fitted"),
        F.round(b, 6).alias("slope"))


def prepared_requests(requests: DataFrame, spec: M.ModelSpec,
                      as_of: _dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Valuation requests of a purpose: defaults, violations, listing cleaning, features.

    ``fields`` keeps the defaulted request as 'field: value' lines, before
    cleaning, for prompts.
    """
    from estately.operators.advice import field_lines
    req = V.apply_defaults(requests.filter(F.col("property_purpose") == spec.purpose))
    req = V.add_violations(req, V.valuation_rules(forms.VALUATION_COLUMNS))
    req = req.withColumn("fields", field_lines(
        [c for c in forms.VALUATION_COLUMNS if c in req.columns]))
    text = [c for c in S.string_columns(req.schema) if c not in ("availability_date", "fields")]
    nums = [c for c in S.numeric_columns(req.schema) if c != "request_id"]
    cleaned = C.clean_listings(req, cols=text + nums).withColumn(
        "availability_date", V.iso_date(F.col("availability_date")))
    return M.prepare(cleaned, as_of)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_by(load(spark, data_dir, "valuation_requests"), "request_id")


def value_requests(model: PipelineModel, requests: DataFrame, spec: M.ModelSpec,
                   as_of: _dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Scored requests with ``predicted`` and ``rounded`` (a sale's total price)."""
    scored = M.score(model, prepared_requests(requests, spec, as_of), spec)
    rounded = (EF.total_price("prediction", "square_feet") if spec is M.SALE
               else EF.round_money("prediction"))
    return scored.withColumns({"predicted": F.col("prediction"), "rounded": rounded})


def kept_model(spark: SparkSession, models: str, name: str, fit: Callable[[], PipelineModel]
               ) -> PipelineModel:
    """The model ``name`` of the folder ``models``, fitted and saved there if it is missing.

    A marker written last names the folder of the complete model, so one whose saving broke
    off is never loaded.
    """
    marker = f"{models}/_{name}_saved"
    uri = VT.read_text(spark, marker)
    if uri is None:
        uri = f"{models}/{name}-{VT.new_version()}"
        M.save_model(fit(), uri)
        VT.write_text(spark, marker, uri)
    return M.load_model(uri)


def stored_model(spark: SparkSession, data_dir: str, spec: M.ModelSpec,
                 models: str | None = None) -> PipelineModel:
    """The purpose's model from the folder ``models``, fitted and saved there if it is missing.

    Without a folder, models are kept under the session's storage root for each state of the
    listings, so they are fitted again only when a listing file was added or changed.
    """
    if models is None:
        models = f"{storage_root(spark)}/models/{_data_key(load(spark, data_dir, 'listings'))}"
    return kept_model(spark, models, spec.purpose, lambda: train(_cleaned(spark, data_dir), spec)[0])


def _data_key(df: DataFrame) -> str:
    """A short name for the files of a table, with their sizes and times of change."""
    file = F.xxhash64(*[F.col(f"_metadata.file_{c}") for c in ("path", "size", "modification_time")])
    total = df.select(file.alias("file")).distinct().agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
    return f"listings{total or 0}"


def sale_request_values(spark: SparkSession, data_dir: str, models: str | None = None
                        ) -> DataFrame:
    """Rate, total price and display text for every 'buy' valuation request.

    ``models`` names a folder of stored models, see ``stored_model``.
    """
    model = stored_model(spark, data_dir, M.SALE, models)
    v = value_requests(model, _requests(spark, data_dir), M.SALE)
    return v.select("request_id", "violations", F.col("predicted").alias("price_per_sqft"),
                    F.col("rounded").alias("total_price"),
                    EF.format_money("rounded").alias("display"))


def rent_request_values(spark: SparkSession, data_dir: str, models: str | None = None
                        ) -> DataFrame:
    """Predicted monthly rent and display text for every 'rent' valuation request.

    ``models`` names a folder of stored models, see ``stored_model``.
    """
    model = stored_model(spark, data_dir, M.RENT, models)
    v = value_requests(model, _requests(spark, data_dir), M.RENT)
    return v.select("request_id", "violations", F.col("predicted").alias("predicted_rent"),
                    F.col("rounded").alias("rent_rounded"),
                    EF.format_money("rounded").alias("display"))


def one_property_value(spark: SparkSession, data_dir: str, models: str | None = None
                       ) -> DataFrame:
    """Value one submitted record, the first valuation request, with its purpose's model.

    ``models`` names a folder of stored models, see ``stored_model``.
    """
    req = load(spark, data_dir, "valuation_requests")
    first = req.orderBy("request_id").limit(1).collect()
    if not first:
        return spark.createDataFrame([], "request_id long, purpose string, predicted double, "
                                         "rounded long")
    record = first[0].asDict()
    spec = M.SPECS.get(record["property_purpose"], M.SALE)
    model = stored_model(spark, data_dir, spec, models)
    one = from_records(spark, [record], req.schema)
    v = value_requests(model, one, spec)
    return v.select("request_id", F.col("property_purpose").alias("purpose"), "predicted",
                    "rounded")


def reloaded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of both models before saving and after reloading them."""
    cleaned = _cleaned(spark, data_dir)
    fresh = spark.newSession()
    parts = []
    for spec in (M.SALE, M.RENT):
        model, rows = train(cleaned, spec)
        uri = new_run_dir(spark, f"model-{spec.purpose}")
        M.save_model(model, uri)
        loaded = PipelineModel.read().session(fresh).load(uri)
        before = M.score(model, rows.filter(~F.col("is_train")), spec).withColumnRenamed(
            "prediction", "before").drop("unseen")
        after = M.score(loaded, before, spec).withColumnRenamed("prediction", "after")
        parts.append(after.select("property_id", F.lit(spec.purpose).alias("purpose"),
                                  "before", "after"))
    return parts[0].unionByName(parts[1])


def retrained_after_ingest(spark: SparkSession, data_dir: str, store: str | None = None
                           ) -> DataFrame:
    """Ingest the submissions, then refit and save the sale model on the grown store.

    The refit reads only rows that no earlier run has summed up; the report scores the held-out
    rows of the whole store.
    """
    store = store or new_run_dir(spark, "listing-store")
    forms.ingested_submissions(spark, data_dir, store)
    model = refitted(spark, store, M.SALE)
    M.save_model(model, f"{store}/models/sale-{VT.new_version()}")
    cleaned = C.clean_listings(LS.read_store(spark, store).select(*S.LISTING_COLUMNS))
    report = training_report(model, split_rows(cleaned, M.SALE), M.SALE)
    return report.select((F.col("train_rows") + F.col("test_rows")).alias("total_rows"), "*")


def refitted(spark: SparkSession, store: str, spec: M.ModelSpec) -> PipelineModel:
    """The purpose's model for all rows of a listing store, from sums kept beside it.

    ``<store>/moments-<purpose>`` has the sums of the training rows of each batch; those of
    batches that came since the last refit are added in one pass over their rows.
    """
    sums, last = f"{store}/moments-{spec.purpose}", LS.next_batch(spark, store) - 1
    summed = VT.last_batch(spark, sums)
    if summed is None or summed < last:
        rows = LS.read_store(spark, store, with_batch=True).filter(F.col("batch") <= last)
        if summed is not None:
            rows = rows.filter(F.col("batch") > summed)
        train_rows = split_rows(C.clean_listings(rows.select(*S.LISTING_COLUMNS)), spec).filter("is_train")
        VT.write_batch(MO.moments(train_rows, spec), sums, last)
    return MO.fit_from_moments(MO.add_up(VT.read_batches(spark, sums, MO.SCHEMA)), spec)


def _sale_rows_with_features() -> str:
    from estately.plans.listings import _MONTHS_SQL
    return f"""SELECT *,
  bhk::BIGINT * square_feet::BIGINT AS bhk_sqft,
  {_MONTHS_SQL} AS months_to_availability,
  (CASE WHEN photos IS NOT NULL THEN 1 ELSE 0 END) AS has_photos,
  ((CASE WHEN gym = 'yes' THEN 1 ELSE 0 END) + (CASE WHEN swimming_pool = 'yes' THEN 1 ELSE 0 END)
   + (CASE WHEN security <> 'none' THEN 1 ELSE 0 END)
   + (CASE WHEN convention_hall = 'yes' THEN 1 ELSE 0 END)) AS amenity_score,
  (CASE WHEN it_hub_present <> 'none' THEN 1 ELSE 0 END) AS near_it_hub
FROM c WHERE property_purpose = 'buy'"""


LISTING_FEATURES_JOIN = _sale_rows_with_features()

_CATS = ", ".join(M.SALE.categoricals)
_CAT_ORDER = ", ".join(f"('{c}', {i})" for i, c in enumerate(M.SALE.categoricals))
_SALE_SPLIT = f"""c AS ({CLEANED_LISTINGS_SQL}),
t AS (SELECT * FROM c WHERE property_purpose = 'buy' AND {_SPLIT_SQL}),
lv AS (
  SELECT column_name, level, rows,
         (row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, level ASC) - 1)
           ::INTEGER AS level_index
  FROM (SELECT column_name, level, count(*)::BIGINT AS rows
        FROM (UNPIVOT (SELECT {_CATS} FROM t) ON {_CATS} INTO NAME column_name VALUE level)
        GROUP BY ALL)
),
w AS (SELECT column_name, count(*)::INTEGER AS width FROM lv GROUP BY column_name)"""

INDEX_CATEGORIES_SQL = f"""WITH {_SALE_SPLIT}
SELECT column_name, level, level_index, rows FROM lv"""

ONE_HOT_CATEGORIES_SQL = f"""WITH {_SALE_SPLIT},
u AS (UNPIVOT (SELECT property_id, {_CATS} FROM c WHERE property_purpose = 'buy')
      ON {_CATS} INTO NAME column_name VALUE level)
SELECT u.property_id, u.column_name, coalesce(w.width, 0) AS width, lv.level_index AS slot
FROM u LEFT JOIN lv USING (column_name, level) LEFT JOIN w USING (column_name)"""

_NUMERIC_LIST = ", ".join(f"{c}::DOUBLE" for c in M.SALE.numerics)

ASSEMBLE_FEATURES_SQL = f"""WITH {_SALE_SPLIT},
s AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, * FROM ({LISTING_FEATURES_JOIN}) AS x
),
o AS (SELECT * FROM (VALUES {_CAT_ORDER}) AS o(column_name, ord)),
u AS (UNPIVOT (SELECT rid, {_CATS} FROM s) ON {_CATS} INTO NAME column_name VALUE level),
b AS (
  SELECT u.rid, o.ord,
         list_transform(range(w.width), lambda i: CASE WHEN i = lv.level_index THEN 1.0
                                                       ELSE 0.0 END) AS blk
  FROM u JOIN o USING (column_name) JOIN w USING (column_name)
  LEFT JOIN lv USING (column_name, level)
),
f AS (SELECT rid, flatten(list(blk ORDER BY ord)) AS onehot FROM b GROUP BY rid)
SELECT s.property_id,
       list_concat([{_NUMERIC_LIST}, bhk_sqft::DOUBLE, coalesce(months_to_availability, 0.0),
                    amenity_score::DOUBLE, has_photos::DOUBLE, near_it_hub::DOUBLE],
                   f.onehot)::DOUBLE[] AS features
FROM s JOIN f USING (rid)"""
