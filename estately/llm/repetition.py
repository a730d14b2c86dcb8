"""Quality rules for documents, among them repetition found with suffix arrays.

Each text gets a suffix array over its words. The longest-common-prefix intervals of at
least ``window`` words are its maximal repeated passages; the union of their spans is the
repeated part of the text, and the longest of them its longest repeat. Texts are measured
one by one, so the job is a single pass without a shuffle, and nothing depends on how the
rows of a source or a group of copies are spread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.llm import flat
from estately.plans.common import load
from estately.session import ship_package

#: Fewest words of a kept text.
MIN_WORDS = 20
#: Most percent of a kept text's words that may lie in repeated passages.
MAX_REPEATED_PERCENT = 30
#: Most words of a single repeated passage in a kept text. Refrains and set phrases are
#: shorter; a longer passage was pasted twice, however little of a long text it covers.
MAX_LONGEST_REPEAT = 100
#: Fewest words of a repeated passage.
WINDOW = 8

_SYMBOL = flat.byte_table(b"#*$%&|<>")

FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``ids`` in order, and the length that each shares with the one before.

    Prefixes are doubled: suffixes ordered by their first h symbols are ordered by 2h, using
    the rank of the suffix that starts h further on. Only suffixes that are still tied take
    part in the next step. Ranks of each step are kept and give the shared lengths.
    """
    n = len(ids)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(ids)
    slots = np.arange(n)
    key = ids[order]
    rank = np.empty(n, np.int64)
    ranks, step, tied = [], 1, order
    while True:
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        head = np.maximum.accumulate(np.where(new, slots, 0))
        rank[tied] = head
        ranks.append(rank.copy())
        alone = new.copy()
        alone[:-1] &= new[1:]
        slots, head, tied = slots[~alone], head[~alone], tied[~alone]
        if not len(slots):
            break
        ahead = tied + step
        key = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0) + head * (n + 1)
        by = np.argsort(key)
        key, tied = key[by], tied[by]
        order[slots] = tied
        step *= 2
    shared = np.zeros(n, np.int64)
    pairs, at_least = np.arange(1, n), []
    for known in ranks:
        pairs = pairs[known[order[pairs - 1]] == known[order[pairs]]]
        at_least.append(pairs)
    for level in range(len(ranks) - 1, -1, -1):
        pairs, known = at_least[level], ranks[level]
        a, b = order[pairs - 1] + shared[pairs], order[pairs] + shared[pairs]
        same = np.maximum(a, b) < n
        same[same] = known[a[same]] == known[b[same]]
        shared[pairs[same]] += 1 << level
    return order, shared


def repeats(ids: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the words inside passages of ``window`` words or more that occur more
    than once in it, and the length of its longest repeated passage."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # a word is another symbol in another text, so no passage is matched across texts
    own = flat.mix(ids + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order, shared = suffix_array(own)
    longest = np.zeros(len(ids) + 1, np.int64)
    longest[:-1][order] = np.maximum(shared, np.append(shared[1:], 0))
    found = np.flatnonzero(longest >= window)
    change = np.zeros(len(ids) + 1, np.int64)
    change[found] += 1
    np.subtract.at(change, found + longest[found], 1)
    covered = np.cumsum(change[:-1]) > 0
    most = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(most, texts[found], longest[found])
    return flat.sums(covered, bounds), most


def measure(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """The values of ``FIELDS`` for a chunk of texts."""
    starts, ends, bounds = flat.words(data, offsets)
    ids = flat.hash_slices(data, starts, ends)
    chars = (flat.marked(data, flat.SPACE) == 0) & ((data & 0xC0) != 0x80)
    lines, line_ends = flat.pieces(data != 10, offsets)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, lines)
    lines, line_ends = lines[worded], line_ends[worded]
    text = np.searchsorted(offsets, lines, "right") - 1
    seen = np.stack([text.astype(np.uint64), flat.hash_slices(data, lines, line_ends)], 1)
    distinct = np.unique(seen, axis=0)[:, 0].astype(np.int64) if len(seen) else text
    count = len(offsets) - 1
    repeated, longest = repeats(ids, bounds, window)
    return [np.diff(bounds), flat.sums(chars, offsets), flat.sums(flat.marked(data, _SYMBOL), offsets),
            np.bincount(text, minlength=count) - np.bincount(distinct, minlength=count),
            repeated, longest]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in FIELDS]))
def _measured(texts: pa.Array) -> pa.Array:
    parts = [measure(*chunk) for chunk in flat.chunks(texts)]
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [[] for _ in FIELDS]
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], names=FIELDS)


def add_quality(docs: DataFrame, text: str = "text", into: str = "quality",
                min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
                max_longest_repeat: int = MAX_LONGEST_REPEAT) -> DataFrame:
    """Add a struct column ``into`` with the measures of ``text`` and two verdicts.

    ``base_failed``: under ``min_words`` words, or more than ``max_repeated_percent`` of them
    in repeated passages. ``kept``: not that, and no passage over ``max_longest_repeat`` words
    occurs twice. A null text counts as an empty one and fails. Other columns, repeated rows
    and their order are left alone; a column already named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    m = F.col(into)
    failed = (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeated_percent * m.n_words)
    return (docs.withColumn(into, _measured(F.col(text)))
            .withColumn(into, m.withField("base_failed", failed)
                        .withField("kept", ~failed & (m.longest_repeat <= max_longest_repeat))))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the quality rules, with their own columns."""
    mark = "_quality"
    while mark in docs.columns:
        mark += "_"
    return add_quality(docs, text, mark).where(F.col(mark).kept).drop(mark)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return add_quality(docs).select("doc_id", "quality.*")
