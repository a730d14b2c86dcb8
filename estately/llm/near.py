"""Near duplicates: a similarity join on the five-word runs of whole texts.

Texts with the same words are one class of copies and take part once. Min-hashes of a
text's word runs are grouped into bands; texts that agree on a band are candidates. The
number of bands and rows follows from the recall wanted at the threshold. Each band value is
assigned to the least id that has it, its hub, so the band values of one group of near copies
meet in few places, and every candidate pair shares a hub.

The texts of a hub are compared on their full sets of word runs in blocks of bounded size.
Only counts and one spanning link for each text leave a block, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.llm import flat
from estately.llm.components import components
from estately.llm.tables import written
from estately.plans.common import load
from estately.session import ship_package

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.998
MAX_HASHES = 128
BLOCK = 512


def banding(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows of each band that find a pair at ``threshold`` with chance ``recall``.

    Of the choices within ``max_hashes`` hashes, the one with the most rows, as it brings the
    fewest dissimilar candidates.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        found = threshold ** rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-found)) if found < 1 else 1
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}")
    return best


def word_runs(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Hashes of the ``n``-word runs of each text, their bounds, and two hashes of all words.

    A text with fewer words has one run, of all its words; one without words has none.
    """
    starts, ends, bounds = flat.words(data, offsets)
    ids = flat.hash_slices(data, starts, ends)
    size = np.diff(bounds)
    place = np.arange(len(ids)) - np.repeat(bounds[:-1], size)
    whole = np.zeros((2, len(size)), np.uint64)
    some = np.flatnonzero(size)
    if len(some):
        factor = flat.odd_factors(int(size.max()) + 1)
        for k in (0, 1):
            values = flat.mix(ids + np.uint64(k)) * factor[place + k]
            whole[k, some] = flat.mix(np.add.reduceat(values, bounds[some]) + np.uint64(1))
    runs, into = flat.ngrams(ids, bounds, n)
    short = np.flatnonzero((size > 0) & (size < n))
    runs = np.insert(runs, into[short], whole[0, short])
    extra = np.zeros(len(into), np.int64)
    extra[short + 1] = 1
    return runs, into + np.cumsum(extra), whole


def _signature(bands: int, rows: int, n: int):
    """A column function: hashes of the word sequence, and the band values, of each text."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, bands * rows, dtype=np.uint64) * 2 + 1

    def bands_of(data: np.ndarray, offsets: np.ndarray):
        runs, bounds, whole = word_runs(data, offsets, n)
        some = np.flatnonzero(np.diff(bounds))
        out = np.zeros((len(some), bands), np.uint64)
        buffer = np.empty_like(runs)
        for k, factor in enumerate(factors if len(some) else ()):
            np.multiply(runs, factor, out=buffer)
            out[:, k // rows] = flat.mix(out[:, k // rows] + np.uint64(k + 1)) \
                + np.minimum.reduceat(buffer, bounds[some])
        count = np.zeros(len(offsets), np.int64)
        count[some + 1] = bands
        return whole, flat.mix(out).ravel(), np.cumsum(count)

    def signed(texts: pa.Array) -> pa.Array:
        high, low, values, ends = [], [], [], [np.zeros(1, np.int64)]
        for data, offsets in flat.chunks(texts):
            whole, value, until = bands_of(data, offsets)
            high.append(whole[0])
            low.append(whole[1])
            values.append(value)
            ends.append(until[1:] + ends[-1][-1])
        join = lambda x: pa.array(np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), join(values))
        return pa.StructArray.from_arrays([join(high), join(low), lists],
                                          names=["high", "low", "bands"])

    kind = (T.StructType().add("high", "long").add("low", "long")
            .add("bands", T.ArrayType(T.LongType())))
    return F.arrow_udf(signed, kind)


def _run_sets(n: int):
    """A column function: the distinct word-run hashes of each text, as packed integers."""
    def packed(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in flat.chunks(texts):
            runs, bounds, _ = word_runs(data, offsets, n)
            out += [np.unique(runs[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
        return pa.array(out, pa.binary())

    return F.arrow_udf(packed, T.BinaryType())


def _shared(rows: np.ndarray, values: np.ndarray, left: int, right: int,
            count: int) -> np.ndarray:
    """How many values each of the first ``left`` rows shares with each of the last ``right``."""
    _, column, often = np.unique(values, return_inverse=True, return_counts=True)
    keep = often[column] > 1
    rows = rows[keep]
    column = np.unique(column[keep], return_inverse=True)[1]
    by = np.argsort(column, kind="stable")
    rows, column = rows[by], column[by]
    shared = np.zeros((left, right), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        table = np.zeros((count, width), np.float32)
        table[rows[a:b], column[a:b] - first] = 1
        shared += table[:left] @ table[count - right:].T
    return shared


def _compare(threshold: float):
    """Compare the texts of two blocks of a hub, or of one block with itself.

    For each text: the documents it is linked to, copies counted, and the least text that it
    is connected with inside the blocks. A pair that meets at several hubs counts at the
    least of them.
    """
    def compared(group: pa.Table) -> pa.Table:
        hub, one = group["hub"][0].as_py(), group["i"][0] == group["j"][0]
        ids, first = np.unique(group["id"].to_numpy(), return_index=True)  # repeated rows
        group = group.take(first)
        side = group["block"].to_numpy() == group["i"][0].as_py()
        order = np.argsort(~side, kind="stable")
        ids, group = ids[order], group.take(order)
        n = len(ids)
        left = int(side.sum())
        right = n if one else n - left
        sets = [np.frombuffer(x, np.uint64) for x in group["runs"].to_pylist()]
        size = np.array([len(x) for x in sets])
        rows = np.repeat(np.arange(n), size)
        shared = _shared(rows, np.concatenate(sets), left, right, n)
        total = size[:left, None] + size[None, n - right:]
        # as whole numbers in double precision, so a pair right at the threshold counts
        linked = shared.astype(np.float64) * (1 + threshold) >= threshold * total - 1e-9
        links = np.zeros((n, n), bool)
        links[:left, n - right:] = linked
        links |= links.T
        np.fill_diagonal(links, False)
        hubs = group["hubs"].to_pylist()
        seen = [(k, h) for k, own in enumerate(hubs) for h in own if h < hub]
        new = links
        if seen:
            at, before = np.array(seen).T
            elsewhere = _shared(at, before, n, n, n) > 0
            new = links & ~elsewhere
        copies = group["copies"].to_numpy()
        root = ids.copy()
        while True:
            around = np.where(links, root[None, :], np.iinfo(np.int64).max).min(1)
            least = np.minimum(root, around)
            if (least == root).all():
                break
            root = least
        return pa.table({"id": ids, "links": (new @ copies).astype(np.int64), "root": root})

    return compared


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    threshold: float = THRESHOLD, words: int = WORDS, recall: float = RECALL,
                    block: int = BLOCK) -> DataFrame:
    """One row ``doc_id, class_id, n_links`` per row of ``docs``.

    ``n_links`` counts the other rows whose set of ``words``-word runs has a Jaccard
    similarity of ``threshold`` or more; ``class_id`` is the least id that such links connect
    the document with, its own if there are none. Null and wordless texts link to nothing.
    Rows that repeat an id count as copies; a row without an id is counted as a copy, but
    never names a class, which is null if all its copies lack an id.

    Exact copies are merged first, however many there are. Comparisons inside a group of
    different near copies grow with the square of its size, in blocks of ``block`` texts that
    Spark spreads over the cluster.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signature = _signature(*banding(threshold, recall), words)
    signed = written(docs.select("id", signature("text").alias("s")).select("id", "s.*"),
                     "signatures")
    has_words = F.size("bands") > 0
    classes = written(
        signed.where(has_words).groupBy("high", "low")
        .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands")),
        "copies")

    banded = classes.where("rep is not null").select("rep", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("n"))
    members = written(banded.join(hubs.where("n > 1"), "band").select("hub", "rep").distinct(),
                      "hubs")
    blocks = (members.groupBy("hub").count()
              .select("hub", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    wanted = (members.join(blocks, "hub").groupBy("rep")
              .agg(F.collect_list(F.struct("hub", "blocks")).alias("hubs"))
              .join(classes.select("rep", "copies", "high", "low"), "rep"))
    sets = (docs.join(wanted, docs.id == wanted.rep)
            .withColumn("own", signature("text"))
            .where("own.high = high and own.low = low")  # another row may repeat the id
            .select("id", "copies", "hubs", _run_sets(words)("text").alias("runs")))
    own = F.pmod(F.xxhash64("id"), F.col("h.blocks")).cast("int")
    spread = (sets.select("id", "copies", "runs", F.col("hubs.hub").alias("hubs"),
                          F.explode("hubs").alias("h"))
              .select("id", "copies", "runs", "hubs", F.col("h.hub").alias("hub"),
                      own.alias("block"),
                      F.explode(F.sequence(F.lit(0), F.col("h.blocks") - 1)).alias("other"))
              .select("id", "copies", "runs", "hubs", "hub", "block",
                      F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    compared = written(spread.groupBy("hub", "i", "j")
                       .applyInArrow(_compare(threshold), "id long, links long, root long"),
                       "compared")
    roots = components(compared.select(F.col("id").alias("u"), F.col("root").alias("v")))
    links = compared.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))
    found = (classes.select("high", "low", "rep", "copies").join(links, "rep", "left")
             .join(roots.select(F.col("u").alias("rep"), F.col("v").alias("root")), "rep", "left")
             .select("high", "low", F.coalesce("root", "rep").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    alone = (signed.where(~has_words)
             .select(F.col("id").alias("doc_id"), F.col("id").alias("class_id"),
                     F.lit(0).cast("long").alias("n_links")))
    return (signed.where(has_words).join(found, ["high", "low"])
            .select(F.col("id").alias("doc_id"), "class_id", "n_links").union(alone))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class of near duplicates, the one with the least id, columns unchanged.

    Rows that repeat a kept id are dropped too. Rows without an id are kept.
    """
    found = written(near_duplicates(docs, doc_id, text), "near")
    dropped = found.where("doc_id <> class_id").select(F.col("doc_id").alias(doc_id)).distinct()
    kept = docs.join(dropped, doc_id, "left_anti").select(docs.columns)
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return (kept.where(F.col(doc_id).isNotNull()).dropDuplicates([doc_id])
            .union(kept.where(F.col(doc_id).isNull())))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates(load(spark, data_dir, "documents"))
