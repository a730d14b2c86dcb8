"""Remove long strings that occur more than once in the corpus, found with suffix arrays.

The unit is a window of 200 bytes. Each window has a least short substring by hash, its anchor,
so windows that are equal have equal anchors; neighbouring windows with one anchor form a
stretch. Stretches whose anchor is found nowhere else are done with. Equal stretches are
recognised by their digest. What remains, stretches that share an anchor but differ, is
collected by anchor, and suffix arrays of these texts tell which of their windows are equal.

So only text around the ends of repeated passages is sorted, in bags of bounded size. Where
very many different stretches share one anchor, their windows are counted by digest instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.llm import flat
from estately.llm.suffix_groups import suffix_array
from estately.llm.tables import written
from estately.plans.common import load
from estately.session import ship_package

WINDOW = 200
ANCHOR = 24
#: Bytes of a text looked at together; stretches end there.
PIECE = 1 << 17
#: Bytes of stretches sorted together, and most bytes of one anchor's stretches among them.
BAG_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.append(np.uint64(1), np.full(PIECE + WINDOW, _BASE, np.uint64)))
_INVERSE = np.cumprod(np.append(np.uint64(1), np.full(PIECE + WINDOW, pow(_BASE, -1, 1 << 64), np.uint64)))
_VALUES = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64)


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and anchor hashes of the runs of windows with one anchor in a piece.

    Of equal hashes in a window the last is its anchor, so a text that repeats itself closely
    has many runs with one hash.
    """
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * _POWERS[:n], out=total[1:])
    hashes = least = flat.mix((total[ANCHOR:] - total[:-ANCHOR]) * _INVERSE[:n - ANCHOR + 1])
    width, have = WINDOW - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    cut = np.flatnonzero((least[1:] != least[:-1]) | (hashes[width:] == least[1:])) + 1
    starts = np.append(0, cut)
    return starts, np.append(cut, len(least)), least[starts]


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, held = [], 0
        for key, text in zip(batch["key"].to_pylist(), batch["text"]):
            whole = memoryview(text.as_buffer())
            for first in range(0, max(len(whole) - WINDOW + 1, 0), PIECE):
                piece = whole[first:first + PIECE + WINDOW - 1]
                starts, ends, anchor = stretches(np.frombuffer(piece, np.uint8))
                digest = [xxhash.xxh3_64_intdigest(piece[a:b + WINDOW - 1])
                          for a, b in zip(starts.tolist(), ends.tolist())]
                rows.append((np.full(len(starts), key), starts + first, ends - starts,
                             anchor.view(np.int64), np.array(digest, np.uint64).view(np.int64)))
                held += len(starts)
                if held > 100_000:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)],
                                      names=["key", "at", "n", "anchor", "digest"])


def _boundaries(data: np.ndarray) -> np.ndarray:
    """Starts of symbols: after a space that follows one of some letters.

    A symbol is a few words, so there are few to sort. Whether one begins somewhere depends on
    the two bytes before only.
    """
    ends = (data[1:] <= 32) & (data[:-1] > 32) & (data[:-1] % 4 == 1)
    return np.flatnonzero(ends) + 2


def equal_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  counts: np.ndarray) -> np.ndarray:
    """For each byte, whether a window starts there that starts at another place as well.

    Stretches reach from ``starts`` to ``ends``; only the first ``counts`` windows of each are
    looked at. A window is known by the bytes up to the next symbol, and by how the suffix that
    begins there compares with its neighbours in the suffix array.
    """
    symbols, heads, order_of = [], [], {}
    raw = data.tobytes()
    for a, b in zip(starts.tolist(), ends.tolist()):
        cuts = [*(_boundaries(data[a:b]) + a).tolist(), b]
        heads += cuts
        symbols += [raw[x:y] for x, y in zip(cuts, cuts[1:])] + [b""]
    for rank, symbol in enumerate(sorted(set(symbols))):
        order_of[symbol] = rank
    order = np.array(suffix_array([order_of[s] for s in symbols]), np.int64)
    heads = np.array(heads, np.int64)
    stretch = np.searchsorted(starts, heads, "right") - 1
    stretch -= heads == starts[stretch]  # an end may be the start of the next stretch
    room = ends[stretch] - heads
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))

    padded = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(WINDOW, np.uint8)), WINDOW)
    shared = np.zeros(len(order), np.int64)
    for k in range(1, len(order), 1 << 14):
        a, b = order[k - 1:k - 1 + (1 << 14)], order[k:k + (1 << 14)]
        a = a[:len(b)]
        differ = padded[heads[a]] != padded[heads[b]]
        common = np.where(differ.any(1), differ.argmax(1), WINDOW)
        shared[k:k + len(b)] = np.minimum(common, np.minimum(room[a], room[b]))

    found = np.zeros(len(data), bool)
    seen = np.zeros(len(data), bool)
    previous = np.append(-WINDOW, heads[:-1])
    previous[np.append(True, stretch[1:] != stretch[:-1])] = -WINDOW
    low, high = starts[stretch], starts[stretch] + counts[stretch]
    tail = np.zeros(len(heads), np.uint64)
    factors = flat.odd_factors(WINDOW)
    live = np.flatnonzero(np.append(stretch[1:] == stretch[:-1], False))  # without the ends
    for d in range(1, WINDOW + 1):
        # windows that begin d bytes before a symbol, with no other symbol two bytes on or later
        live = live[(heads[live] - d >= low[live]) & (previous[live] < heads[live] - d + 2)]
        if not len(live):
            break
        tail[live] += _VALUES[data[heads[live] - d]] * factors[d - 1]
        if d == 1:
            continue
        now = live[heads[live] - d < high[live]]
        interval = np.cumsum(shared < WINDOW - d)[rank[now]]
        key = flat.mix(tail[now]) + flat.mix(interval.astype(np.uint64))
        _, back, often = np.unique(key, return_inverse=True, return_counts=True)
        seen[heads[now] - d] = True
        found[heads[now[often[back] > 1]] - d] = True

    rest = np.zeros(len(data) + 1, np.int64)
    rest[starts] += 1
    np.subtract.at(rest, starts + counts, 1)
    rest = np.flatnonzero((np.cumsum(rest[:-1]) > 0) & ~seen).tolist()  # inside a long symbol
    often = Counter(raw[s:s + WINDOW] for s in rest)
    found[[s for s in rest if often[raw[s:s + WINDOW]] > 1]] = True
    return found


def _compare(bag: pa.Table) -> pa.Table:
    """Spans of the repeated windows of a bag of stretches."""
    data = np.frombuffer(b"".join(bag["bytes"].to_pylist()), np.uint8)
    counts = bag["n"].to_numpy().astype(np.int64)
    ends = np.cumsum(counts + WINDOW - 1)
    starts = ends - counts - WINDOW + 1
    found = equal_windows(data, starts, ends, counts)
    first, last = flat.pieces(found, np.append(starts, len(data)))
    own = np.searchsorted(starts, first, "right") - 1
    shift = bag["at"].to_numpy()[own] - starts[own]
    return pa.table({"key": bag["key"].to_numpy()[own], "start": first + shift,
                     "end": last + shift + WINDOW - 1})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of every window of stretches."""
    for batch in batches:
        for key, at, n, data in zip(*(batch[c].to_pylist() for c in ("key", "at", "n", "bytes"))):
            digests = b"".join(xxhash.xxh3_128_digest(data[k:k + WINDOW]) for k in range(n))
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, key)), pa.array(np.arange(at, at + n)), pa.array(high), pa.array(low)],
                names=["key", "start", "high", "low"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans ``key, start, end`` (bytes, end exclusive, they may overlap) that together cover
    what equal windows cover, for ``docs`` with a ``key`` and a ``text`` without nulls."""
    ship_package(docs.sparkSession)
    found = written(docs.select("key", "text").mapInArrow(
        _find_stretches, "key long, at long, n long, anchor long, digest long"), "stretches")
    again = found.groupBy("anchor").count().where("count > 1").select("anchor")
    found = written(found.join(again, "anchor", "left_semi"), "shared-anchors")
    kinds = written(found.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "at", "n")).alias("one")), "kinds")
    size = F.col("one.n") + WINDOW - 1
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum(size).alias("bytes")) \
        .where("kinds > 1")
    total = anchors.agg(F.sum("bytes")).first()[0] or 0
    wanted = (kinds.join(anchors, "anchor").groupBy("one.key")
              .agg(F.collect_list(F.struct("anchor", "one.at", "one.n", (F.col("bytes") > BAG_BYTES).alias("many")))
                   .alias("parts")))
    part = F.col("part")
    texts = written(
        docs.select("key", F.col("text").cast("binary").alias("text")).join(wanted, "key")
        .select("key", F.explode(F.transform("parts", lambda p: p.withField("bytes", F.substring(
            F.col("text"), p["at"].cast("int") + 1, (p["n"] + WINDOW - 1).cast("int"))))).alias("part"))
        .select("key", part.anchor.alias("anchor"), part["at"].alias("at"), part.n.alias("n"),
                part.many.alias("many"), part.bytes.alias("bytes"))
        .dropDuplicates(["key", "at"]), "ends")
    bags = max(1, -(-total // BAG_BYTES))
    spans = "key long, start long, end long"
    sorted_ = (texts.where("not many").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(bags)).alias("bag"))
               .applyInArrow(_compare, spans))
    windows = texts.where("many").select("key", "at", "n", "bytes") \
        .mapInArrow(_windows, "key long, start long, high long, low long")
    counted = (windows.join(windows.groupBy("high", "low").count().where("count > 1"), ["high", "low"])
               .select("key", "start", (F.col("start") + WINDOW).alias("end")))
    whole = (found.join(kinds.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"])
             .select("key", F.col("at").alias("start"), (F.col("at") + F.col("n") + WINDOW - 1).alias("end")))
    return whole.union(sorted_).union(counted)


_CUT = (T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
        .add("kept", "binary"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove spans from texts."""
    out = []
    for text, own in zip(texts, spans.to_pylist()):
        data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
        change = np.zeros(len(data) + 1, np.int64)
        for x in own or ():
            change[x["start"]] += 1
            change[x["end"]] -= 1
        gone = np.cumsum(change[:-1]) > 0
        first, _ = flat.pieces(gone, np.array([0, len(data)]))
        out.append((len(data), int(gone.sum()), len(first), data[~gone].tobytes()))
    columns = list(zip(*out)) or [[]] * 4
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(
        columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=_CUT.names)


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    Every byte inside a string of 200 bytes that starts anywhere else too, in the same text or
    another, is removed; ``kept`` holds the other bytes, which may end inside a character. Null
    texts are empty ones. Rows equal in id and text are copies like any others.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(docs).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = F.arrow_udf(_cut, _CUT)
    return (docs.join(spans, "key", "left")
            .select("doc_id", cut(F.col("text").cast("binary"), "spans").alias("cut"))
            .select("doc_id", "cut.*"))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings, as a digest."""
    kept = remove_repeated(load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
