"""Near duplicates and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from corpus import SCHEMA, frame, words
from pyspark.sql import functions as F

from estately.llm import near, repeated_text, suffix_groups


def _near_texts() -> list[str | None]:
    rng = random.Random(2)
    base = words(1, 120)
    texts = [None, "", "one", "one", "one two", " ".join(base), "  ".join(base)]
    for k in range(40):  # between one and nine replaced words, so around the threshold
        own = list(base)
        for at in rng.sample(range(len(own)), 1 + k % 9):
            own[at] = f"w{k}x{at}"
        texts.append(" ".join(own))
    return texts + [" ".join(words(100 + k, 60)) for k in range(10)]


def _expected(texts):
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set())
    root, links = list(range(len(texts))), [0] * len(texts)
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 5 * both >= 4 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return {k: (root[k], links[k]) for k in range(len(texts))}


def test_near_duplicates_equal_brute_force_in_blocks_of_any_size(spark):
    texts = _near_texts()
    for block in (512, 7):
        got = near.near_duplicates(frame(spark, texts), block=block).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in got} == _expected(texts)


def test_one_document_of_each_class_stays(spark):
    texts = _near_texts()
    docs = frame(spark, texts)
    docs = docs.union(docs.where("doc_id in (5, 50)"))  # repeated rows
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in _expected(texts).values()})


def test_banding_reaches_its_recall():
    bands, rows = near.banding(0.8, 0.998)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.998


def test_grouped_suffix_sorting():
    rng = random.Random(3)
    for _ in range(3000):
        s = [rng.randrange(rng.choice((1, 2, 4)) + 1) for _ in range(rng.randint(0, 14))]
        expected = sorted(range(len(s)), key=lambda i: s[i:])
        assert not s or suffix_groups.suffix_array(s) == expected


def _without_repeats(texts):
    texts = [(t or "").encode() for t in texts]
    often = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if often[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_strings_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    base, solid = text(700, "abcde  \n"), text(900, "ab")
    texts = [None, "", text(199, "ab "), base, base[:450] + text(30, "xyz"), base, "é" * 150, "é" * 150,
             text(40, "x ") + base[100:420] + text(20, "q") + base[90:400], "a" * 1000, "a" * 200,
             "a" * 199, solid, text(9, "z") + solid[50:300], solid[60:260],
             solid[60:259] + "k" + solid[100:299]]
    for size in (repeated_text.BAG_BYTES, 2000):  # the second leaves large anchors to counting
        monkeypatch.setattr(repeated_text, "BAG_BYTES", size)
        got = repeated_text.remove_repeated(frame(spark, texts)).withColumn("kept", F.sha2("kept", 256))
        got = {r.doc_id: tuple(r)[1:] for r in got.collect()}
        assert got == dict(enumerate(_without_repeats(texts)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeated(none).count() == 0
