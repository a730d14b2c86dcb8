"""Exact top-k search by inner product, accumulated term at a time.

Vectors are sparse rows of whole numbers: a term is a position with a value other than zero.
Rows and queries are dealt into parts of bounded size. Where a part of each meets, every term
of the queries scatters its weighted postings into dense arrays of scores; the best rows of each
query are selected from its array, and the selections of all parts are merged.

Every query is scored against every row, so the work grows with both; no row is skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.llm.tables import written
from estately.plans.common import load
from estately.session import ship_package

K = 5
SCALE = 256
#: Most vector components in one part of the rows or queries, unless one vector has more.
PART_VALUES = 1 << 22
#: Scores that are accumulated at a time.
_SCORES = 1 << 18

_LONG = np.iinfo(np.int64)


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null for a vector with a gap or an infinite value.

    Values beyond the range of a long are clipped to it.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _postings(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows and values of all terms, ordered by term, and where those of each term begin."""
    size = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(size)), size)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)
    some = np.flatnonzero(values)
    some = some[np.argsort(terms[some], kind="stable")]
    bounds = np.searchsorted(terms[some], np.arange(size.max(initial=0) + 1))
    return rows[some], values[some], bounds


def _scores(queries: pa.ListArray, postings: tuple, n: int) -> np.ndarray:
    """The inner product of every query with each of ``n`` rows, clipped to the range of a long."""
    rows, values, bounds = postings
    asked, weights, asked_bounds = _postings(queries)
    largest = lambda x: max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    terms = min(len(bounds), len(asked_bounds)) - 1
    kind = np.int64 if largest(values) * largest(weights) * terms <= _LONG.max else object
    scores = np.zeros((len(queries), n), kind)
    for term in range(terms):
        q = slice(asked_bounds[term], asked_bounds[term + 1])
        r = slice(bounds[term], bounds[term + 1])
        scores[np.ix_(asked[q], rows[r])] += np.multiply.outer(
            weights[q].astype(kind), values[r].astype(kind))
    return np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the first places of those that tie for the last."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.append(above, np.flatnonzero(scores == least)[:k - len(above)])


def _search(k: int):
    """The ``k`` best rows of a part for each query of a part."""
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows["id"], null_placement="at_end"))
        known = rows["id"].drop_null().to_numpy()
        postings = _postings(rows["vector"].combine_chunks())
        vectors, ids = queries["vector"].combine_chunks(), queries["id"].to_numpy()
        step = max(1, _SCORES // max(1, len(rows)))
        found, places, best = [], [], []
        for first in range(0, len(ids) if len(rows) else 0, step):
            scores = _scores(vectors.slice(first, step), postings, len(rows))
            for query, row in zip(ids[first:first + step], scores):
                a, b = np.searchsorted(known, query), np.searchsorted(known, query, "right")
                others = np.delete(row, slice(a, b))
                at = _best(others, k)
                found.append(np.full(len(at), query))
                best.append(others[at])
                places.append(np.where(at < a, at, at + b - a))
        join = lambda x: np.concatenate([np.zeros(0, np.int64), *x])
        return pa.table({"query_id": join(found), "id": rows["id"].take(pa.array(join(places))),
                         "score": join(best)})

    return search


def top_k(queries: DataFrame, rows: DataFrame, k: int = K, vec_id: str = "vec_id",
          vector: str = "vector") -> DataFrame:
    """One row ``query_id, rank, vec_id, score`` for each of a query's ``k`` best rows.

    Both tables have an id and an array of whole numbers. ``score`` is the inner product, with
    missing components as zero, clipped to the range of a long; ties go to the smaller id.
    Rows with a query's own id are not searched for it. Null vectors and those with a null
    component take no part, nor do queries without an id; a row without an id ranks behind
    its ties. Repeated rows count each; of queries that share an id the greatest vector asks.
    """
    spark = rows.sparkSession
    ship_package(spark)
    numbers = F.col(vector).cast("array<long>")
    usable = numbers.isNotNull() & ~F.exists(numbers, lambda x: x.isNull())
    narrow = lambda df: (df.where(usable).select(F.col(vec_id).cast("long").alias("id"),
                                                 numbers.alias("vector")))
    rows = written(narrow(rows), "rows")
    queries = written(narrow(queries).where("id is not null").groupBy("id")
                      .agg(F.max("vector").alias("vector")), "queries")
    parts = lambda df: -(-(df.agg(F.sum(F.size("vector"))).first()[0] or 0) // PART_VALUES)
    row_parts = max(parts(rows), 2 * spark.sparkContext.defaultParallelism)
    query_parts = max(parts(queries), 1)

    # places in the written tables deal evenly, also when one row is repeated very often
    place = F.monotonically_increasing_id()
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = (rows.withColumn("part", F.pmod(place, F.lit(row_parts)).cast("int"))
            .withColumn("query_part", each(query_parts)))
    queries = (queries.withColumn("query_part", F.pmod(place, F.lit(query_parts)).cast("int"))
               .withColumn("part", each(row_parts)))
    found = (queries.groupBy("part", "query_part").cogroup(rows.groupBy("part", "query_part"))
             .applyInArrow(_search(k), "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings closest to every fiftieth one."""
    rows = load(spark, data_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(rows.where("vec_id % 50 = 0"), rows)
