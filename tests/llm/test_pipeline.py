"""The corpus pipeline: what each stage leaves, and going on after a failure."""

from __future__ import annotations

import corpus_pipeline
import pytest

from estately.plans.common import load
from estately.sources import versioned


def test_a_failed_run_goes_on_from_the_last_finished_stage(spark, small_dir, work_dir, monkeypatch):
    ran = []

    def noted(name, stage, fails=False):
        def run(*args):
            ran.append(name)
            if fails:
                raise RuntimeError("broken off for the test")
            return stage(*args)
        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [
        noted(*s, fails=k == 3) for k, s in enumerate(stages)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, small_dir, work_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in stages])
    shards = corpus_pipeline.run(spark, small_dir, work_dir)
    names = [name for name, _ in stages]
    assert ran == names[:4] + names[3:]

    docs = load(spark, small_dir, "documents")
    sizes, ids = [docs.count()], {r.doc_id for r in docs.collect()}
    for name in names[:3]:
        kept = versioned.read_current(spark, f"{work_dir}/{name.replace(' ', '-')}")
        assert kept.columns == docs.columns
        left = [r.doc_id for r in kept.collect()]
        assert len(left) == len(set(left)) and set(left) < ids
        ids = set(left)
        sizes.append(len(left))
    assert sizes[-1] > sizes[0] / 2
    placed = [r.doc_id for r in shards.collect()]
    assert placed and set(placed) <= ids
