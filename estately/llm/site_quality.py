"""Document quality from the text itself and from the site and section it stands in.

A classifier judges each document by the make-up of its text. The judgements of a site, and of
each section of it, are summed up as posterior shares of good documents: a section is shrunk
towards its site and a site towards the whole corpus, the more so the fewer documents it has.
How strong this pull is follows from how much sites, and sections of a site, really differ.
A document's score combines its own evidence with the posterior of its section.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.llm import flat
from estately.llm.tables import written
from estately.plans.common import load
from estately.session import ship_package

#: Most labelled documents that the classifier is fitted on.
MAX_SAMPLE = 20_000
#: Least score of a document that is kept.
KEEP = 0.5
#: Bounds of the prior weight, in documents.
LEAST_PULL, MOST_PULL = 1.0, 1000.0

_KINDS = [flat.byte_table(x) for x in (
    b"#*$%&|<>{}[]\\^~=+_@/", b"!?", b".,;:", b"0123456789",
    bytes(range(65, 91)), bytes(range(97, 123)), b"\n")]


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares of kinds of characters, length, word length and variety."""
    size = np.maximum(np.diff(offsets), 1)
    starts, ends, bounds = flat.words(data, offsets)
    words = np.diff(bounds)
    ids = flat.hash_slices(data, starts, ends)
    text = np.repeat(np.arange(len(words)), words)
    distinct = np.unique(flat.mix(ids + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                         return_index=True)[1]
    variety = np.bincount(text[distinct], minlength=len(words)) / np.maximum(words, 1)
    columns = [np.sqrt(flat.sums(flat.marked(data, kind), offsets) / size) for kind in _KINDS]
    columns += [np.log1p(words), np.log1p(size / np.maximum(words, 1)), variety]
    return np.stack(columns, 1)


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the constant.

    Features are scaled to one variance for the penalty. Without both labels the weights are 0,
    with a constant for the share of good documents.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    start = np.append(np.zeros(x.shape[1]), np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return start
    middle, scale = x.mean(0), x.std(0) + 1e-9
    table = np.column_stack([(x - middle) / scale, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1], ridge), 1e-6)
    weight = start
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(table @ weight, -30, 30)))
        slope = table.T @ (p - y) + penalty * weight
        curve = (table * (p * (1 - p) + 1e-9)[:, None]).T @ table + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weight = weight - step
        if np.abs(step).max() < 1e-6:
            break
    raw = weight[:-1] / scale
    return np.append(raw, weight[-1] - raw @ middle)


def _measured(texts: pa.Array) -> pa.Array:
    rows = [features(*chunk) for chunk in flat.chunks(texts)]
    width = len(_KINDS) + 3
    values = np.concatenate([np.zeros((0, width)), *rows])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * width, pa.int32()),
                                    pa.array(values.ravel()))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "quality", sample: int = MAX_SAMPLE) -> np.ndarray:
    """Fit the classifier on at most ``sample`` labelled documents, chosen by a hash of the id."""
    ship_package(docs.sparkSession)
    labels = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .select(doc_id, F.col(label).cast("double").alias("y")).dropDuplicates([doc_id])
              .orderBy(F.xxhash64(doc_id), doc_id).limit(sample))
    measured = F.arrow_udf(_measured, T.ArrayType(T.DoubleType()))
    rows = (docs.select(doc_id, F.col(text).alias("t")).join(labels, doc_id)
            .select(doc_id, "y", measured("t").alias("x")).toArrow().sort_by(doc_id))
    x = np.array(rows["x"].to_pylist()).reshape(-1, len(_KINDS) + 3)
    return fit(x, rows["y"].to_numpy())


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _pull(groups: DataFrame, parent: Column) -> float:
    """The prior weight under which the groups' shares scatter around ``parent`` as they do.

    The method of moments: what is left of the scatter after the noise expected for groups of
    their sizes is real difference, and the larger that is, the weaker the pull.
    """
    n, good = F.col("n"), F.col("good")
    noise = parent * (1 - parent)
    row = groups.where("n > 1").agg(
        F.sum(n * (good / n - parent) ** 2), F.sum(noise), F.sum(n * noise)).first()
    if row[2] is None or row[2] <= 0:
        return MOST_PULL
    real = max((row[0] - row[1]) / row[2], 1e-9)  # as a share of the most possible
    return float(min(max(1 / real - 1, LEAST_PULL), MOST_PULL))


def add_evidence(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``evidence``: the chance that ``text`` is good by its make-up alone.

    A null text is judged as an empty one. A column already named ``evidence`` is replaced.
    """
    ship_package(docs.sparkSession)

    def judged(texts: pa.Array) -> pa.Array:
        raw = [features(*chunk) @ weights[:-1] + weights[-1] for chunk in flat.chunks(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *raw]), -30, 30))))

    return docs.withColumn("evidence", F.arrow_udf(judged, T.DoubleType())(F.col(text)))


def add_posteriors(docs: DataFrame, host: str, path: str) -> DataFrame:
    """``docs`` with ``site`` and ``section``, the posterior shares of good documents where they
    stand, and ``score``, which combines the section with the document's own ``evidence``.

    ``host`` names the column of the site, ``path`` that of the section; null is a value of its
    own in both. Columns that already have one of the new names are replaced. Groups are summed up before they are shuffled, so a site that holds most rows
    costs no more than others. ``docs`` is written once in between; leave out texts that are no
    longer needed.
    """
    rows = written(docs.select(F.struct("*").alias("row"), F.col(host).alias("h"),
                               F.col(path).alias("p"), "evidence"), "evidence")
    sections = written(rows.groupBy("h", "p").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")),
                       "sections")
    total = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    base = F.lit(0.5 if total is None else float(total))
    sites = sections.groupBy("h").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    pull = _pull(sites, base)
    sites = sites.select(F.col("h").alias("site_h"),
                         ((F.col("good") + pull * base) / (F.col("n") + pull)).alias("site"))
    sections = sections.join(sites, F.col("h").eqNullSafe(F.col("site_h")))
    pull = _pull(sections, F.col("site"))
    sections = sections.select(F.col("h").alias("section_h"), F.col("p").alias("section_p"), "site",
                               ((F.col("good") + pull * F.col("site")) / (F.col("n") + pull)).alias("section"))
    score = _log_odds(F.col("evidence")) + _log_odds(F.col("section")) - _log_odds(base)
    row = (F.col("row").withField("site", F.col("site")).withField("section", F.col("section"))
           .withField("score", 1 / (1 + F.exp(-score))))
    return (rows.join(sections, F.col("h").eqNullSafe(F.col("section_h"))
                      & F.col("p").eqNullSafe(F.col("section_p")))
            .select(row.alias("row")).select("row.*"))


def document_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the site, its language the section."""
    docs = load(spark, data_dir, "documents")
    weights = train(docs, load(spark, data_dir, "labels"))
    judged = add_evidence(docs.select("doc_id", "source", "lang", "text"), weights).drop("text")
    return (add_posteriors(judged, "source", "lang")
            .select("doc_id", "evidence", "site", "section", "score",
                    (F.col("score") >= KEEP).alias("kept")))
