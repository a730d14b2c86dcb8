"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model learns a short vector for each; the product of two
vectors is the weight of their pair. So an insult next to the mention of a group can count for
more than the two words alone, which a sum of term weights can't express.

The model is fitted on a bounded sample of labelled documents and then scores whole texts of
any number of documents in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.llm import flat
from estately.plans.common import load
from estately.session import ship_package

TERM_BITS = 20
STEM = 5
#: Most labelled documents that a model is fitted on.
MAX_SAMPLE = 20_000
FACTORS = 4
#: Parts of the labelled documents that are scored in turn by a machine fitted on the others.
FOLDS = 3
THRESHOLD = 0.7

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LETTER = flat.byte_table([b for b in range(256) if chr(b).isalnum() and b < 128 or b >= 128])


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, and where those of each text begin.

    Terms are the words, in lower case and without punctuation, and the first ``STEM``
    characters of longer words, which inflected forms of a word have in common.
    """
    data = flat.marked(data, _LOWER)
    starts, ends = flat.pieces(flat.marked(data, _LETTER) > 0, offsets)
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    stem = letters[np.minimum(np.searchsorted(letters, starts) + STEM, len(letters) - 1)]
    longer = stem < ends
    term = np.concatenate([flat.hash_slices(data, starts, ends),
                           flat.mix(flat.hash_slices(data, starts[longer], stem[longer]))])
    term >>= np.uint64(64 - TERM_BITS)
    text = np.searchsorted(offsets, np.concatenate([starts, starts[longer]]), "right") - 1
    distinct = np.unique(text.astype(np.uint64) << np.uint64(TERM_BITS) | term)
    text = (distinct >> np.uint64(TERM_BITS)).astype(np.int64)
    term = (distinct & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64)
    return term, np.searchsorted(text, np.arange(len(offsets)))


@dataclass
class Machine:
    """A fitted factorization machine; terms outside ``place`` have no effect."""

    place: np.ndarray
    bias: float
    weight: np.ndarray
    vectors: np.ndarray

    def scores(self, term: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each text."""
        at = self.place[term]
        keep = at >= 0
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[keep]
        return _sigmoid(self._raw(at[keep], text, len(bounds) - 1)[0])

    def _raw(self, at: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        out = self.bias + np.bincount(text, self.weight[at], n)
        sums = np.empty((len(self.vectors), n))
        for k, vector in enumerate(self.vectors):
            own = vector[at]
            sums[k] = np.bincount(text, own, n)
            out += (sums[k] ** 2 - np.bincount(text, own ** 2, n)) / 2
        return out, sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(term: np.ndarray, bounds: np.ndarray, label: np.ndarray, least_texts: int = 5,
        least_apart: float = 4.0, epochs: int = 20, batch: int = 256, rate: float = 0.1, sparsity: float = 2e-4,
        crowding: float = 1e-5, seed: int = 3) -> Machine:
    """Fit a machine by AdaGrad on the log loss.

    Terms in fewer than ``least_texts`` texts are left out. Neutral terms, whose texts have the
    label about as often as all texts, within ``least_apart`` standard deviations, get no weight
    of their own but keep their vectors, as they may matter beside another term. ``sparsity``
    pulls weights and vectors to zero. The vectors of neutral terms are pulled by ``crowding``
    times the mean number of terms in a text instead: the more terms a text has, the more their
    chance pairs would add up.
    """
    share = np.clip(label.mean(), 0.001, 0.999) if len(label) else 0.5
    often = np.bincount(term, minlength=1 << TERM_BITS)
    marked = np.bincount(term, np.repeat(label, np.diff(bounds)), 1 << TERM_BITS)
    apart = np.abs(marked - often * share) / np.sqrt(np.maximum(often, 1) * share * (1 - share))
    used = np.flatnonzero(often >= least_texts)
    telling = apart[used] >= least_apart
    pull = np.where(telling, sparsity, crowding * len(term) / max(len(label), 1))
    place = np.full(1 << TERM_BITS, -1, np.int32)
    place[used] = np.arange(len(used))
    rng = np.random.default_rng(seed)
    model = Machine(place, float(np.log(share / (1 - share))), np.zeros(len(used)),
                    rng.normal(0, 0.01, (FACTORS, len(used))))
    if not len(label):
        return model
    seen, seen_vectors = np.full(len(used), 1e-6), np.full((FACTORS, len(used)), 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for first in range(0, len(order), batch):
            rows = order[first:first + batch]
            size = bounds[rows + 1] - bounds[rows]
            into = np.cumsum(size)
            at = place[term[np.repeat(bounds[rows] - into + size, size) + np.arange(into[-1])]]
            text = np.repeat(np.arange(len(rows)), size)[at >= 0]
            at = at[at >= 0]
            raw, sums = model._raw(at, text, len(rows))
            error = (_sigmoid(raw) - label[rows]) / len(rows)
            model.bias -= rate * float(error.sum())
            touched, own = np.unique(at, return_inverse=True)
            slope = np.bincount(own, error[text], len(touched)) * telling[touched]
            slopes = [(model.weight, seen, slope, sparsity)]
            for vector, squares, total in zip(model.vectors, seen_vectors, sums):
                slope = error[text] * (total[text] - vector[at])
                slopes.append((vector, squares, np.bincount(own, slope, len(touched)), pull[touched]))
            for values, squares, slope, pulled in slopes:
                squares[touched] += slope ** 2
                step = rate / np.sqrt(squares[touched])
                moved = values[touched] - step * slope
                values[touched] = np.sign(moved) * np.maximum(np.abs(moved) - step * pulled, 0)
    active = (model.weight != 0) | model.vectors.any(axis=0)
    place[used] = np.where(active, np.cumsum(active) - 1, -1)
    return Machine(place, model.bias, model.weight[active], model.vectors[:, active])


def calibrated(term: np.ndarray, bounds: np.ndarray, label: np.ndarray, folds: int = FOLDS,
               ridge: float = 1.0) -> Machine:
    """A fitted machine whose scores are the shares of label 1 that they say.

    What keeps a machine from learning chance terms also keeps its scores low. How low is seen on
    labelled texts that it was not fitted on: their log odds are scaled and shifted to fit the
    labels. ``ridge`` pulls towards no change, which is what remains without labels.
    """
    fold = np.random.default_rng(5).integers(folds, size=len(label))
    odds = np.zeros(len(label))
    for part in range(folds):
        inside = np.repeat(fold == part, np.diff(bounds))
        sizes, own = np.diff(bounds), fold == part
        machine = fit(term[~inside], np.append(0, np.cumsum(sizes[~own])), label[~own])
        score = machine.scores(term[inside], np.append(0, np.cumsum(sizes[own])))
        odds[own] = np.log(score / (1 - score))
    table, change = np.column_stack([odds, np.ones(len(odds))]), np.array([1.0, 0.0])
    for _ in range(25):
        p = _sigmoid(table @ change)
        slope = table.T @ (p - label) + ridge * (change - [1, 0])
        change = change - np.linalg.solve((table.T * (p * (1 - p))) @ table + ridge * np.eye(2), slope)
    scale, shift = max(change[0], 0.0), change[1]
    model = fit(term, bounds, label)
    return Machine(model.place, scale * model.bias + shift, scale * model.weight,
                   np.sqrt(scale) * model.vectors)


def _packed_terms(texts: pa.Array) -> pa.Array:
    out = []
    for chunk in flat.chunks(texts):
        term, bounds = terms(*chunk)
        out += [term[a:b].astype("<i4").tobytes() for a, b in zip(bounds, bounds[1:])]
    return pa.array(out, pa.binary())


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic", sample: int = MAX_SAMPLE) -> Machine:
    """Fit a machine on at most ``sample`` labelled documents, chosen by a hash of their id.

    Rows without an id or label are left out. Without any label every score is one half.
    """
    ship_package(docs.sparkSession)
    labels = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .select(doc_id, F.col(label).cast("double").alias("y")).dropDuplicates([doc_id])
              .orderBy(F.xxhash64(doc_id), doc_id).limit(sample))
    packed = F.arrow_udf(_packed_terms, T.BinaryType())
    rows = (docs.select(doc_id, F.col(text).alias("t")).join(labels, doc_id)
            .select(doc_id, "y", packed("t").alias("terms")).toArrow().sort_by(doc_id))
    values = [np.frombuffer(x, "<i4") for x in rows["terms"].to_pylist()]
    bounds = np.cumsum([0, *map(len, values)])
    return calibrated(np.concatenate([np.zeros(0, "<i4"), *values]), bounds, rows["y"].to_numpy())


def add_score(docs: DataFrame, model: Machine, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the score of ``text``, from 0 to 1. A null text is scored as an empty one."""
    ship_package(docs.sparkSession)

    def scored(texts: pa.Array) -> pa.Array:
        parts = [model.scores(*terms(*chunk)) for chunk in flat.chunks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return docs.withColumn(into, F.arrow_udf(scored, T.DoubleType())(F.col(text)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, load(spark, data_dir, "labels").where(~held_out))
    return (add_score(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
