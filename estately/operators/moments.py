"""Models refitted from sums that add up: a new batch of listings is read once, old ones never.

A least-squares fit depends on its training rows only through the sums of products of all pairs
of terms. A term is the constant, a number of the row, the label, or a level of a category by its
name, so sums of different batches fit together also when a later one brings new levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.operators import model as M
from estately.session import ship_package, small_methods

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                       T.StructField("total", T.DoubleType())])
CONSTANT = ""


def _terms(batch: pa.RecordBatch, numbers: list[str], categories: list[str]
           ) -> tuple[list[str], np.ndarray]:
    """The names of the terms that a batch of rows has, and their values row by row."""
    rows = np.arange(batch.num_rows)
    names, blocks = [CONSTANT, *numbers], [np.ones((len(rows), 1))]
    blocks += [batch[c].to_numpy(zero_copy_only=False)[:, None] for c in numbers]
    for c in categories:
        levels = batch[c].dictionary_encode()
        codes = levels.indices.fill_null(len(levels.dictionary)).to_numpy(zero_copy_only=False)
        block = np.zeros((len(rows), len(levels.dictionary) + 1))
        block[rows, codes] = 1
        blocks.append(block[:, :-1])
        names += [f"{c}={level}" for level in levels.dictionary.to_pylist()]
    return names, np.hstack(blocks)


def moments(train: DataFrame, spec: M.ModelSpec) -> DataFrame:
    """Sums ``a, b, total`` of the products of all pairs of terms over prepared training rows.

    Each task adds up its rows as one matrix and sends that, so the shuffle depends on the
    number of terms, not of rows. The matrix has the square of all levels' number.
    """
    numbers, categories = [*spec.inputs, spec.label], list(spec.categoricals)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: dict[str, int] = {}
        total = np.zeros((0, 0))
        for batch in batches:
            names, values = _terms(batch, numbers, categories)
            at = [place.setdefault(name, len(place)) for name in names]
            total = np.pad(total, (0, len(place) - len(total)))
            total[np.ix_(at, at)] += values.T @ values
        names = np.array(list(place), object)
        a, b = np.nonzero(np.triu(total))
        first, second = np.minimum(names[a], names[b]), np.maximum(names[a], names[b])
        yield pa.RecordBatch.from_arrays(
            [pa.array(first, pa.string()), pa.array(second, pa.string()), pa.array(total[a, b])],
            SCHEMA.names)

    ship_package(train.sparkSession)
    rows = train.select(*[F.col(c).cast("double") for c in numbers],
                        *[F.col(c).cast("string") for c in categories])
    return add_up(rows.mapInArrow(summed, SCHEMA))


def add_up(sums: DataFrame) -> DataFrame:
    """The sums over the rows of several batches, from those of each."""
    return sums.groupBy("a", "b").agg(F.sum("total").alias("total"))


def _encoder(spark: SparkSession, spec: M.ModelSpec, levels: list[list[str]]) -> PipelineModel:
    """The encoder for known levels, fitted to rows that have the first level most often."""
    columns = [[level for k, level in enumerate(own) for _ in range(len(own) - k)] for own in levels]
    schema = ", ".join(f"`{c}` string" for c in spec.categoricals)
    return M.fit_encoder(spark.createDataFrame(list(zip_longest(*columns)), schema), spec)


def fit_from_moments(sums: DataFrame, spec: M.ModelSpec) -> PipelineModel:
    """The model that ``fit_model`` gives for the rows behind the sums.

    MLlib solves the regression, on a few made-up rows with the same mean and covariance: two
    for each column, at equal distances on both sides of the mean.
    """
    spark = sums.sparkSession
    with small_methods(spark):
        total = {(r.a, r.b): r.total for r in sums.collect()}
    levels = []
    for c in spec.categoricals:
        counts = {a[len(c) + 1:]: n for (a, b), n in total.items() if a == b and a.startswith(f"{c}=")}
        levels.append(sorted(counts, key=lambda level: (-counts[level], level)))
    names = [*spec.inputs, *[f"{c}={level}" for c, own in zip(spec.categoricals, levels) for level in own],
             spec.label]
    n = total[CONSTANT, CONSTANT]
    mean = np.array([total.get((CONSTANT, name), 0.0) for name in names]) / n
    products = np.array([[total.get((min(a, b), max(a, b)), 0.0) for b in names] for a in names]) / n
    covariance = products - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(covariance), 0))
    spread[spread <= 1e-9 * np.sqrt(np.diag(products))] = 0
    scale = np.where(spread > 0, spread, 1.0)
    correlation = covariance / np.outer(scale, scale)
    keep = M.independent(correlation[:-1, :-1].copy(), spread[:-1] > 0)

    used = [*keep, len(names) - 1]
    size, axes = np.linalg.eigh(correlation[np.ix_(used, used)])
    steps = (scale[used, None] * axes * np.sqrt(np.maximum(size, 0) * len(used))).T
    points = np.vstack([mean[used] + steps, mean[used] - steps])
    rows = spark.createDataFrame(
        [(Vectors.dense(p[:-1]), float(p[-1]), n / len(points)) for p in points],
        ["design", spec.label, "weight"])
    fitted = LinearRegression(featuresCol="design", labelCol=spec.label, weightCol="weight",
                              solver="normal").fit(rows)
    slicer = VectorSlicer(inputCol="features", outputCol="design", indices=keep)
    return PipelineModel(stages=[*_encoder(spark, spec, levels).stages, slicer, fitted])
