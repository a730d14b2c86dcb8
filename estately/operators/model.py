"""Sale-rate and rent models: encoding, splits, MLlib least squares, scoring and metrics.

One code path serves both models; a ``ModelSpec`` says which label, numerics,
derived features and categoricals a purpose uses. The fitted encoder
(``StringIndexer`` → ``OneHotEncoder`` → ``VectorAssembler``) and the
regression are saved together as one ``PipelineModel``.

The categories are indexed by falling training frequency, ties in string
order; a value not seen in training (NULL included) gets the extra index k,
whose one-hot slot is dropped, so its block is all zeros. With one indicator
per level plus an intercept the design is rank-deficient. Its fitted values
are still unique, and they equal those of a full-rank design that keeps only
columns not determined by earlier ones: each categorical loses its least
frequent level, plus any level or numeric that other columns already fix
(entry-form rows, for instance, carry 'true'/'false' in several flag columns
at once). The regression is solved on that design, so MLlib's exact
normal-equation solver applies. The two designs differ only for rows with an
unseen level, whose prediction the rank-deficient model leaves undetermined
and the full-rank one scores like the dropped level.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estately import functions as EF
from estately import schema as S
from estately.operators.features import add_features


@dataclasses.dataclass(frozen=True)
class ModelSpec:
    purpose: str
    label: str
    numerics: tuple[str, ...]
    derived: tuple[str, ...]
    categoricals: tuple[str, ...]

    @property
    def inputs(self) -> list[str]:
        return [*self.numerics, *self.derived]


SALE = ModelSpec("buy", "owner_price_per_sqft", tuple(S.SALE_NUMERICS), tuple(S.SALE_DERIVED),
                 tuple(S.SALE_CATEGORICALS))
RENT = ModelSpec("rent", "rent_monthly_cost", tuple(S.RENT_NUMERICS), tuple(S.RENT_DERIVED),
                 tuple(S.RENT_CATEGORICALS))
SPECS = {"buy": SALE, "rent": RENT}


def _idx(c: str) -> str:
    return f"{c}__idx"


def _vec(c: str) -> str:
    return f"{c}__vec"


def model_rows(cleaned: DataFrame, spec: ModelSpec) -> DataFrame:
    """Cleaned listings of the spec's purpose with a positive label."""
    return cleaned.filter((F.col("property_purpose") == spec.purpose) & (F.col(spec.label) > 0))


def with_split(df: DataFrame, key: str = "property_id") -> DataFrame:
    """Add ``is_train`` from a hash of the key: copies of a row share a side."""
    return df.withColumn("is_train", EF.is_train(key))


def prepare(df: DataFrame, as_of: _dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Derived features, with an unknown months-to-availability counted as 0."""
    return add_features(df, as_of).withColumn(
        "months_to_availability", F.coalesce("months_to_availability", F.lit(0.0)))


def level_table(train: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Levels of each categorical on training rows: index by falling count, ties by value.

    ``column_name, level, level_index, rows``. One aggregation over the
    exploded (column, value) pairs, combined per partition first, then a
    window over the few levels of each column.
    """
    pairs = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for c in cols])).alias("p")).select("p.*").filter(F.col("level").isNotNull())
    counts = pairs.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("level").asc())
    return counts.withColumn("level_index", (F.row_number().over(w) - 1).cast("int")).select(
        "column_name", "level", "level_index", "rows")


def one_hot_positions(rows: DataFrame, levels: DataFrame, cols: list[str] | tuple[str, ...],
                      key: str = "property_id") -> DataFrame:
    """Width and slot of every row's value per categorical; slot NULL when unseen."""
    widths = levels.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("width"))
    vals = rows.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for c in cols])).alias("p")).select(key, "p.*")
    slots = levels.select("column_name", "level", F.col("level_index").alias("slot"))
    return (vals.join(slots, ["column_name", "level"], "left")
            .join(widths, "column_name", "left")
            .select(key, "column_name", F.coalesce("width", F.lit(0)).alias("width"), "slot"))


def fit_encoder(train: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Indexers, one-hot encoders and the assembler, fitted on training rows only."""
    cats = list(spec.categoricals)
    stages = [
        StringIndexer(inputCols=cats, outputCols=[_idx(c) for c in cats],
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCols=[_idx(c) for c in cats], outputCols=[_vec(c) for c in cats],
                      dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=[*spec.inputs, *[_vec(c) for c in cats]],
                        outputCol="features", handleInvalid="error"),
    ]
    return Pipeline(stages=stages).fit(train)


def block_widths(encoder: PipelineModel) -> list[int]:
    """Number of training levels of each categorical, in encoding order."""
    return [len(labels) for labels in encoder.stages[0].labelsArray]


def independent(left: np.ndarray, varies: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Positions of the columns that earlier ones don't determine, from their correlations.

    Each kept column is projected out of all others once, in ``left`` itself, so the time is
    cubic in the number of columns.
    """
    keep: list[int] = []
    for j in np.flatnonzero(varies).tolist():
        if left[j, j] > tol:
            keep.append(j)
            left -= np.outer(left[:, j], left[j]) / left[j, j]
    return keep


def independent_columns(train_features: DataFrame, col: str = "features",
                        tol: float = 1e-9) -> list[int]:
    """Positions of feature columns not linearly dependent on earlier ones (with intercept).

    The correlation matrix of the training features is one distributed
    aggregation (p by p, p being the feature count). On the driver, columns
    are taken in order and kept when the share of their variance left after
    projecting on the kept columns exceeds ``tol``; constant columns go.
    This drops each categorical's last (least frequent) level, and any
    further level or numeric that other columns already determine.
    """
    from pyspark.ml.stat import Correlation, Summarizer

    left = np.nan_to_num(Correlation.corr(train_features, col).head()[0].toArray())
    variance = train_features.select(Summarizer.variance(F.col(col))).head()[0].toArray()
    return independent(left, variance > 0, tol)


def plausible_rates(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Sales whose rate is at most ``factor`` times off the government rate; others are typos."""
    rate, official = F.col("owner_price_per_sqft").cast("long"), F.col("gov_price_per_sqft").cast("long")
    return sales.filter((rate * factor >= official) & (rate <= official * factor))


def fit_model(train: DataFrame, spec: ModelSpec, full_rank: bool = True, max_iter: int = 100,
              tol: float = 1e-6, weight: str | None = None) -> PipelineModel:
    """Least squares with intercept, no penalty.

    ``train`` holds prepared training rows. The result is one
    ``PipelineModel``: encoder stages, a slicer to the design, and the
    regression, whose prediction column is ``prediction``. With
    ``full_rank=False`` every training level keeps its indicator and MLlib
    falls back to its iterative solver on the singular normal equations.
    ``weight`` names a column with the weights of the rows.
    """
    encoder = fit_encoder(train, spec)
    # The correlation and the regression each scan the training rows several
    # times; they need only the assembled vector and the label, so those are
    # what is kept in memory (spilling to disk) while fitting.
    encoded = encoder.transform(train).select(
        "features", spec.label, *([weight] if weight else [])).persist()
    try:
        if full_rank:
            keep = independent_columns(encoded)
        else:
            keep = list(range(len(spec.inputs) + sum(block_widths(encoder))))
        slicer = VectorSlicer(inputCol="features", outputCol="design", indices=keep)
        lr = LinearRegression(featuresCol="design", labelCol=spec.label,
                              predictionCol="prediction", fitIntercept=True, regParam=0.0,
                              elasticNetParam=0.0, standardization=True, solver="auto",
                              maxIter=max_iter, tol=tol)
        if weight:
            lr.setWeightCol(weight)
        fitted = lr.fit(slicer.transform(encoded))
        return PipelineModel(stages=[*encoder.stages, slicer, fitted])
    finally:
        encoded.unpersist()


def unseen_flag(model: PipelineModel, spec: ModelSpec) -> Column:
    """True when any categorical value of the row was not seen in training."""
    widths = block_widths(model)
    cond = F.lit(False)
    for c, k in zip(spec.categoricals, widths):
        cond = cond | (F.col(_idx(c)) >= k)
    return cond


def score(model: PipelineModel, prepared: DataFrame, spec: ModelSpec) -> DataFrame:
    """Rows with ``prediction`` and ``unseen``; intermediate columns dropped."""
    out = model.transform(prepared).withColumn("unseen", unseen_flag(model, spec))
    drop = [_idx(c) for c in spec.categoricals] + [_vec(c) for c in spec.categoricals]
    return out.drop(*drop, "features", "design")


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction",
                       group: str | None = None) -> DataFrame:
    """Rows, RMSE = sqrt(SSE/n) and R² = 1 - SSE/SST (SST about the group's mean label).

    With ``group``, one row per group value plus a NULL-group row for all rows
    (a rollup: one aggregation). R² is NULL when SST is 0.
    """
    err = (F.col(label) - F.col(prediction))
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.sum(err * err).alias("_sse"),
            (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("_sst")]
    g = df.rollup(group).agg(*aggs) if group else df.agg(*aggs)
    rmse = F.sqrt(F.col("_sse") / F.col("rows"))
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    cols = ([group] if group else []) + [F.col("rows").cast("long").alias("rows"),
                                          rmse.alias("rmse"), r2.alias("r2")]
    return g.select(*cols)


def features_array(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """The assembled feature vector (numerics, then one-hot blocks) as an array."""
    encoder = PipelineModel(stages=model.stages[:3])
    return encoder.transform(prepared).withColumn("features", vector_to_array("features"))


def save_model(model: PipelineModel, uri: str) -> None:
    """Save to a new folder; fails if there is one at ``uri``."""
    model.save(uri)


def load_model(uri: str) -> PipelineModel:
    return PipelineModel.load(uri)
