"""Importance resampling: draw the documents that read most like a target collection.

Words are hashed into buckets. A bucket's gain says how much more common it is in the target
than in the corpus; a document's weight is its mean gain, looked up for whole arrays of words.
Seeded Gumbel noise on the weights turns the highest scores into a weighted draw.

The lowest score that is still drawn is found by quickselect over the whole cluster: random
pivot keys split what is left into keys above, equal and below, counted exactly, until the
wanted key itself is a pivot. Only the drawn documents are then sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.llm import flat
from estately.llm.tables import written
from estately.plans.common import load
from estately.session import ship_package

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: Pivot keys of one round of the selection.
PIVOTS = 24

#: Letters, digits and everything beyond ASCII make words; only A-Z are lower-cased.
_WORD = flat.byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_LOWER = bytes(range(256)).lower()


def _crc_table() -> np.ndarray:
    """The remainder of each byte in the reflected CRC-32, polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table.astype(np.uint32)


_CRC = _crc_table()
_LONG_WORD = 64


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of each slice, one byte of all slices at a time."""
    size = ends - starts
    out = np.zeros(len(size), np.uint32)
    order = np.argsort(-size, kind="stable")
    long = int((size > _LONG_WORD).sum())
    for k in order[:long]:
        out[k] = zlib.crc32(data[starts[k]:ends[k]])
    order = order[long:]
    at, left = starts[order], -size[order]
    value = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k in range(-int(left[0]) if len(left) else 0):
        active = np.searchsorted(left, -k)
        part = value[:active]
        value[:active] = _CRC[(part ^ data[at[:active] + k]) & 0xFF] ^ (part >> 8)
    out[order] = ~value
    return out


def word_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words of a chunk of texts, and where those of each text begin."""
    data = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
    starts, ends = flat.pieces(flat.marked(data, _WORD) > 0, offsets)
    return crc32(data, starts, ends) % np.uint32(buckets), np.searchsorted(starts, offsets)


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket; tasks send one sum per bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in flat.chunks(batch.column(0)):
                total += np.bincount(word_buckets(*chunk, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    ship_package(docs.sparkSession)
    rows = (docs.select(F.col(text).cast("string")).mapInArrow(counted, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(buckets, np.int64)
    for row in rows:
        out[row.bucket] = row.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log of each bucket's smoothed share in the target over that in the source."""
    s, t, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def _weighed(gain: np.ndarray):
    """A column function: the number of words of a text and their mean gain, rounded down."""
    kind = T.StructType().add("n_features", "long").add("weight", "long")

    def weighed(texts: pa.Array) -> pa.Array:
        counts, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for chunk in flat.chunks(texts):
            bucket, bounds = word_buckets(*chunk, len(gain))
            counts.append(np.diff(bounds))
            weights.append(flat.sums(gain[bucket], bounds) // np.maximum(counts[-1], 1))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (counts, weights)],
                                          kind.names)

    return F.arrow_udf(weighed, kind)


def _noise(doc_id: Column, seed: int) -> Column:
    """1,000 times a Gumbel number drawn from the digest of a document's id, rounded down."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def kth_greatest(rows: DataFrame, columns: list[str], k: int, seed: int = SEED,
                 pivots: int = PIVOTS) -> Column | None:
    """The key, a struct of long ``columns``, that the ``k``-th of ``rows`` has in falling order.

    Null if there are fewer rows. Each round takes random keys of those left as pivots, counts
    the rows above and equal to each, and goes on between the two pivots around the ``k``-th.
    """
    key = F.struct(*columns)
    literal = lambda row: F.struct(*[F.lit(row[c]).cast("long").alias(c) for c in columns])
    above, left, turn = 0, rows, 0
    while True:
        turn += 1
        drawn = (left.select(*columns).orderBy(F.xxhash64(F.lit(seed + turn), *columns))
                 .limit(pivots).distinct().collect())
        if not drawn:
            return None
        counts = left.agg(*[count for row in drawn for count in (
            F.count_if(key > literal(row)), F.count_if(key == literal(row)))]).first()
        low = high = None
        for row, more, same in zip(drawn, counts[::2], counts[1::2]):
            if above + more < k <= above + more + same:
                return literal(row)
            if above + more >= k:
                low = max(low or (more, row), (more, row), key=lambda x: -x[0])
            else:
                high = max(high or (more + same, row), (more + same, row), key=lambda x: x[0])
        if low:
            left = left.where(key > literal(low[1]))
        if high:
            left, above = left.where(key < literal(high[1])), above + high[0]


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
             percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS,
             seed: int = SEED) -> DataFrame:
    """One row ``doc_id, n_features, weight, score, rank`` per row of ``docs``.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down, and
    ranked from 1 by falling score, ties by rising id; the others have no rank. Null and
    wordless texts have weight 0. ``target`` is a table with a column of the same name as
    ``text``; without words in it, rare words weigh most. Rows that repeat an id are documents
    of their own with the same noise. Rows without an id rank behind their ties.
    """
    ship_package(docs.sparkSession)
    gain = gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    key = F.col(doc_id).cast("long")
    rows = written(
        docs.select(key.alias("doc_id"), _weighed(gain)(F.col(text)).alias("w"),
                    _noise(key, seed).alias("noise"))
        .select("doc_id", "w.*", (F.col("w.weight") + F.col("noise")).alias("score"),
                F.bitwise_not("doc_id").alias("before")), "weights")
    long_enough = F.col("n_features") >= min_words
    wanted = rows.where(long_enough).count() * percent // 100
    # the last two columns only part rows that repeat an id
    columns = ["score", "before", "n_features", "weight"]
    least = kth_greatest(rows.where(long_enough), columns, wanted, seed) if wanted else None
    drawn = F.lit(False) if least is None else long_enough & (F.struct(*columns) >= least)
    result = ["doc_id", "n_features", "weight", "score"]
    others = rows.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank"))
    if least is None:
        return others
    order = [F.desc_nulls_last(c) for c in columns]
    ranges = written(rows.where(drawn).repartitionByRange(*order)
                     .withColumn("range", F.spark_partition_id()), "drawn")
    before = (ranges.groupBy("range").count()
              .select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count"))
                      .alias("ahead")))
    rank = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("ahead")
    ranked = ranges.join(before, "range").withColumn("rank", rank)
    # rows equal to the last one drawn may be too many
    return ranked.select(*result, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")) \
        .union(others)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw towards the benchmark texts."""
    return resample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
