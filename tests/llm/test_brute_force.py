"""Secrets, source mix and site posteriors beside plain Python versions, on random small tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from corpus import frame

from estately.llm import mixing, secrets, site_quality

_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)")


def _base_spans(text: str) -> list[tuple[int, int, str, int]]:
    found = [(m.start(), 0, "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for place, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text)
                  if m.end() - m.start() >= least]
    return sorted(found)


def test_secrets_equal_a_search_in_plain_python(spark, work_dir):
    # pieces of credentials made up for this test, joined at random
    pieces = ["token", "Secret", "API_KEY", "apikey", "passwd", "ſecret", "=", ":", ": ", " = ", '"', "'", " ",
              "\n", "é", "😀", "AKIA", "AKIAABCDEFGH", "0123456789ABCDEF", "deadbeef", "0af" * 8, "abc", "x/y+z="]
    rng = random.Random(4)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(600)]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "'own' as found", "'own' as blob")
    docs = docs.union(docs.limit(40))
    ledger = f"{work_dir}/ledger"
    got = secrets.findings(secrets.scan(docs, ledger, rules=secrets.BASE_RULES), ledger,
                           secrets.BASE_RULES).select("doc_id", "found").collect()
    assert len(got) == 640
    for r in got:
        assert [tuple(s) for s in r.found] == _base_spans(texts[r.doc_id]), texts[r.doc_id]


@pytest.mark.parametrize("seed", range(3))
def test_source_mix_equals_water_filling_in_plain_python(spark, seed):
    rng = random.Random(seed)
    names = [None, "", "B", "a", "é", "😀", "z"]
    rows = [(k, rng.choice([None, "", "w " * rng.randint(1, 30)]), name)
            for k, name in enumerate(rng.choices(names, [60, 1, 2, 90, 5, 20, 3], k=400))]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, source string")
    size = defaultdict(int)
    for _, text, source in rows + rows[:5]:
        size[source] += len((text or "").split())
    order = sorted((s for s in size if s is not None), key=lambda s: s.encode("utf-8"))
    weight = {s: k % 3 + 1 for k, s in enumerate(order + [None] * (None in size))}
    target, free, words = {}, set(size), float(sum(size.values()))
    while True:
        share = {s: words * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * size[s]}
        if not full:
            target |= share
            break
        target |= {s: 3.0 * size[s] for s in full}
        words -= sum(target[s] for s in full)
        free -= full
    got = mixing.mix(docs).collect()
    source, taken = {k: s for k, _, s in rows}, defaultdict(int)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == size[s] and r.target == pytest.approx(target[s])
        assert 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
    assert len(got) == 405 and all(abs(taken[s] - target[s]) <= 1 for s in size)
    assert sorted(got) == sorted(mixing.mix(docs.repartition(7)).collect())


def _pull(groups: list[tuple[int, float, float]]) -> float:
    """Prior weight for groups of (size, sum of evidence, share of the parent)."""
    groups = [g for g in groups if g[0] > 1]
    noise = sum(p * (1 - p) for _, _, p in groups)
    most = sum(n * p * (1 - p) for n, _, p in groups)
    if most <= 0:
        return site_quality.MOST_PULL
    real = max((sum(n * (good / n - p) ** 2 for n, good, p in groups) - noise) / most, 1e-9)
    return min(max(1 / real - 1, site_quality.LEAST_PULL), site_quality.MOST_PULL)


def test_site_posteriors_equal_plain_python(spark):
    rng = random.Random(6)
    rows = []
    for k in range(500):
        host = rng.choice(["a", "a", "b", "c", None])
        rows.append((k, host, rng.choice(["x", "y", None]),
                     min(0.99, rng.random() * (0.4 if host == "a" else 1.0)), "own"))
    docs = spark.createDataFrame(rows, "doc_id long, site string, path string, evidence double, score string")
    sites, sections = defaultdict(list), defaultdict(list)
    for _, host, path, evidence, _ in rows:
        sites[host].append(evidence)
        sections[host, path].append(evidence)
    base = sum(r[3] for r in rows) / len(rows)
    pull = _pull([(len(v), sum(v), base) for v in sites.values()])
    site = {h: (sum(v) + pull * base) / (len(v) + pull) for h, v in sites.items()}
    pull = _pull([(len(v), sum(v), site[h]) for (h, _), v in sections.items()])
    got = site_quality.add_posteriors(docs, "site", "path")
    assert got.columns == ["doc_id", "site", "path", "evidence", "score", "section"]
    odds = lambda p: p / (1 - p)
    for r in got.collect():
        _, host, path, evidence, _ = rows[r.doc_id]
        v = sections[host, path]
        section = (sum(v) + pull * site[host]) / (len(v) + pull)
        combined = odds(evidence) * odds(section) / odds(base)
        assert (r.site, r.section, r.score) == pytest.approx((site[host], section, combined / (1 + combined)))
