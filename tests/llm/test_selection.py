"""Top-k search, importance resampling and infilling, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus import frame, words
from pyspark.sql import functions as F

from estately.llm import infill, resample, top_k


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, score string, id string")


def test_search_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(k, [rng.choice([0, 0, 1, -2, 3]) for _ in range(rng.randint(0, 6))], "x", None)
            for k in range(300)]
    rows += [(1000 + k, [3, 3, 3, 3], "x", None) for k in range(200)]  # copies tie
    usable = [r for r in rows]
    rows += [(2000, None, "x", None), (2001, [1, None], "x", None)]
    df = _vectors(spark, rows).repartition(5)
    got = top_k.top_k(df.where("vec_id % 50 = 0"), df).collect()
    expected = set()
    for q, a, *_ in usable:
        if q % 50 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b, *_ in usable if v != q)
            expected |= {(q, rank, v, -s) for rank, (s, v) in enumerate(scored[:5], 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_search_in_many_parts_and_few_rows(spark, monkeypatch):
    rng = random.Random(4)
    df = _vectors(spark, [(k, [rng.randrange(-9, 9) for _ in range(8)], None, None) for k in range(90)])
    whole = top_k.top_k(df, df).collect()
    monkeypatch.setattr(top_k, "PART_VALUES", 50)
    assert sorted(top_k.top_k(df, df).collect()) == sorted(whole)
    few = df.where("vec_id < 3")
    assert len(top_k.top_k(few, few).collect()) == 6
    none = df.where("false")
    assert top_k.top_k(none, df).count() == top_k.top_k(df, none).count() == 0


def test_search_with_odd_rows(spark):
    big = 2**62
    df = _vectors(spark, [(1, [big, big], None, None), (2, [big, big], None, None), (3, [-big], None, None),
                          (None, [5], None, None), (4, [5], None, None), (4, [5], None, None)])
    got = top_k.top_k(df.where("vec_id = 1"), df, k=9).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got if r.vec_id is not None) == [
        (1, 2, 2**63 - 1), (2, 4, 2**63 - 1), (3, 4, 2**63 - 1), (5, 3, -2**63)]
    assert [r["rank"] for r in got if r.vec_id is None] == [4]


def test_whole_numbers(spark):
    rows = [([0.5, -0.001, 0.0],), ([1.0, float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r.w for r in df.select(top_k.whole_numbers(F.col("v")).alias("w")).collect()] == [
        [128, -1, 0], None, None, None, None, []]


TEXTS = [None, "", "  .. ", "Ärger über ÄRGER", "x" * 100 + " é", "The CAT's 3 hats\x00\x7f~b"]


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def _drawn(docs, target):
    """The whole draw, one document after the other."""
    s, t = Counter(), Counter()
    for text in docs:
        s.update(_features(text))
    for text in target:
        t.update(_features(text))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000))))
    rows = []
    for k, text in enumerate(docs):
        own = _features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        rows.append((k, len(own), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(long[:10 * len(long) // 100], 1)}
    return {(*r, rank.get(r[0])) for r in rows}


def test_resampling_equals_brute_force(spark):
    rng = random.Random(6)
    pool = words(8, 400)
    texts = TEXTS + [" ".join(rng.choices(pool[rng.choice([0, 200]):][:200], k=rng.randint(1, 60)))
                     for _ in range(600)]
    target = [None, " ".join(pool[:150]), " ".join(pool[50:200])]
    got = resample.resample(frame(spark, texts), frame(spark, target)).collect()
    assert {tuple(r) for r in got} == _drawn(texts, target) and len(got) == len(texts)


def test_resampling_of_few_and_repeated_rows(spark):
    docs, empty = frame(spark, [" ".join(words(1, 30))] * 3), frame(spark, ["x"]).where("false")
    assert {r["rank"] for r in resample.resample(docs, docs).collect()} == {None}
    assert resample.resample(empty, empty).count() == 0
    same = docs.withColumn("doc_id", F.lit(7)).crossJoin(spark.range(20))
    ranks = [r["rank"] for r in resample.resample(same, docs).collect()]
    assert len(ranks) == 60 and sorted(filter(None, ranks)) == [1, 2, 3, 4, 5, 6]
    nobody = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert len(resample.resample(nobody, docs, percent=100).where("rank is not null").collect()) == 3


@pytest.mark.parametrize("k", [1, 2, 50, 333, 1000, 1001])
def test_kth_greatest_key(spark, k):
    rng = random.Random(k)
    rows = [(rng.choice([5, rng.randrange(-40, 40)]), rng.choice([None, 1, 2])) for _ in range(1000)]
    found = resample.kth_greatest(spark.createDataFrame(rows, "a long, b long"), ["a", "b"], k, pivots=3)
    order = sorted(((a, -1 if b is None else b) for a, b in rows), reverse=True)
    if k > 1000:
        assert found is None
    else:
        a, b = spark.range(1).select(found.alias("k")).first().k
        assert (a, -1 if b is None else b) == order[k - 1]


def test_crc_of_words():
    parts = [b"", b"a", b"abc" * 40, bytes(range(200, 256)), b"123456789"]
    ends = np.cumsum([len(p) for p in parts])
    starts = ends - [len(p) for p in parts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    assert resample.crc32(data, starts, ends).tolist() == [zlib.crc32(p) for p in parts]


def _infilled(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_plain_python(spark, monkeypatch):
    texts = TEXTS + ["a<S>b", "<P", "S>\n<", "é\U0001f600\r\n x"] \
        + [" ".join(words(k, k % 40)) + "<" for k in range(120)] + ["ab\U0001f600" * 200_000]
    docs = infill.add_infill(frame(spark, texts))
    got = docs.withColumn("back", infill.restored(F.col("infill.output"), F.col("infill.form"))).collect()
    assert len(got) == len(texts) and {r.infill.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r.infill) == _infilled(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "") and r.quality is None
    assert infill.add_infill(docs.where("false")).count() == 0
    twice = infill.add_infill(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert twice.select(F.count("infill")).first()[0] == len(texts)


def test_marks_that_could_be_mistaken_are_refused(spark):
    for marks in (("<P>", "<P>", "<M>"), ("ab", "ba", "c"), ("", "x", "y"), ("<", "<S>", "<M>")):
        with pytest.raises(ValueError):
            infill.add_infill(frame(spark, ["a"]), marks=marks)
