"""Benchmark passages against a matcher that compares word by word."""

from __future__ import annotations

import random
import re

from corpus import SCHEMA, frame, words
from pyspark.sql import functions as F

from estately.llm import decontaminate

UNSPACED = "[぀-ヿ一-鿿฀-๿]"


def _words(text: str | None) -> list[str]:
    apart = re.sub(f"({UNSPACED})", r" \1 ", (text or "").lower())
    return re.sub(r"[!-/:-@\[-`{-~\x00-\x20]+", " ", apart).split(" ")[0:] if apart.strip() else []


def _leaks(docs, items) -> set[tuple[int, int]]:
    """Every placement of every item in every document, compared word by word."""
    out = set()
    for d, text in enumerate(docs):
        a = [w for w in _words(text) if w]
        for k, item in enumerate(items):
            b = [w for w in _words(item) if w]
            width = min(len(b), 13)
            for shift in range(-len(b), len(a)) if b else ():
                same = [0 <= shift + i < len(a) and a[shift + i] == w for i, w in enumerate(b)]
                if any(sum(same[i:i + width]) >= 0.8 * width for i in range(len(b) - width + 1)):
                    out.add((d, k))
    return out


def test_leaks_equal_a_word_by_word_matcher(spark):
    rng = random.Random(12)
    spaced, chinese, thai = words(3, 500), "".join(map(chr, range(0x4E00, 0x4F00))), \
        "".join(map(chr, range(0x0E01, 0x0E2F)))
    draw = {0: lambda n: " ".join(rng.sample(spaced, n)), 1: lambda n: "".join(rng.sample(chinese, n)),
            2: lambda n: "".join(rng.sample(thai, n))}
    items = [draw[k % 3](n) for k, n in enumerate([*range(3, 24), 13, 13, 40, 40, 40])] \
        + ["Onlyhere", "两あ", "two onlies", "", None, " ?! "]
    docs = [None, "", "x", "said onlyhere!", "两 あ", "two other onlies", "two\nONLIES."]
    for k in range(150):
        item = rng.choice(items[:26])
        parts = item.split(" ") if " " in item else list(item)
        for i in rng.sample(range(len(parts)), min(len(parts), rng.choice([0, 1, 1, 2, 2, 3]))):
            parts[i] = "0"
        cut = parts[rng.choice([0, 0, len(parts) // 3]):]
        docs.append(f"{draw[k % 3](12)} {' '.join(cut)}, {draw[(k + 1) % 3](9)}")
    got = decontaminate.benchmark_overlaps(
        frame(spark, docs), frame(spark, items).withColumnRenamed("doc_id", "item_id")).collect()
    want = _leaks(docs, items)
    assert {(r.doc_id, r.item_id) for r in got} == want and 60 < len(want) < 2000


def test_rows_without_an_id_are_judged_by_their_text(spark):
    a, b = " ".join(words(1, 20)), " ".join(words(2, 20))
    rows = [(None, a, "x", "", ""), (None, b, "x", "", ""), (5, a, "x", "", ""), (5, b, "x", "", ""), (6, b, "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("_row", F.lit(1))
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, a)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, b), (5, b), (6, b)]
    assert kept.columns == docs.columns
