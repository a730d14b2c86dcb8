"""Prompts and batch completion: contacts never sent, failures stay in their rows."""

from __future__ import annotations

import hashlib
import os
import sys
import tempfile

import pytest

from pyspark import cloudpickle
from pyspark.sql import functions as F

from estately.operators import advice as AD
from estately.plans import advice as PA
from helpers import listing, listings_df


class Flaky:
    """A stand-in client for the tests: fails on prompts containing 'boom'."""

    def complete(self, prompt, **params):
        if "boom" in prompt:
            raise RuntimeError("model unavailable")
        return f"  ok {len(prompt)} {params.get('max_tokens')}  "


def flaky():
    return Flaky()


# Workers cannot import this test module, so its client travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_failing_prompt_affects_only_its_row(spark):
    df = spark.createDataFrame([(1, "hello"), (2, "boom"), (3, "hello"), (4, None)],
                               "id long, prompt string")
    got = {r.id: (r.response, r.error) for r in
           AD.complete(df, "prompt", flaky, max_tokens=5).collect()}
    assert got[1] == ("ok 5 5", None) and got[3] == got[1]
    assert got[2][0] is None and "model unavailable" in got[2][1]
    assert got[4] == (None, None)


def test_recommendation_prompts_hide_contacts(spark, small_dir):
    prompts = PA.shortlist_prompts(spark, small_dir)
    rows = prompts.collect()
    assert all((r.prompt is None) == (r.listings_in_prompt == 0) for r in rows)
    assert all(0 <= r.listings_in_prompt <= 10 for r in rows)
    text = " ".join(r.prompt for r in rows if r.prompt)
    assert "owner_email" not in text and "owner_phone" not in text and "owner_name" not in text
    assert "@" not in text


def test_valuation_prompts_carry_fields_and_value(spark, small_dir):
    rows = PA.valued_prompts(spark, small_dir).collect()
    assert {r.mode for r in rows} <= {"sale", "rent"}
    sample = rows[0].prompt
    assert "locality: " in sample and "₹" in sample


def test_recommendations_without_matches_make_no_call(spark, small_dir):
    out = PA.recommendations(spark, small_dir).filter(F.col("listings_in_prompt") == 0).collect()
    assert all(r.response == PA.NO_MATCH_MESSAGE and r.error is None for r in out)


class Counting:
    """A stand-in client for the tests: notes every call in a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def complete(self, prompt, **params):
        with tempfile.NamedTemporaryFile("w", dir=self.folder, delete=False) as f:
            f.write(prompt)
        return prompt.upper()


def test_answered_prompts_are_sent_once_over_actions_and_runs(spark, work_dir):
    sent = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, None)], "id long, prompt string")
    for _ in range(2):
        done = AD.complete(df, "prompt", lambda: Counting(sent), store=f"{work_dir}/replies")
        for _ in range(2):
            got = {r.id: (r.response, r.calls) for r in done.collect()}
            assert got == {1: ("A", 1), 2: ("B", 1), 3: ("A", 1), 4: (None, 0)}
    assert len(os.listdir(sent)) == 2


def test_only_failed_calls_are_repeated(spark, small_dir, work_dir):
    got = PA.answered_after_outage(spark, small_dir, work_dir).collect()
    assert {r.calls for r in got if r.prompt} == {1, 2}
    for r in got:
        digest = r.prompt and hashlib.sha256(r.prompt.encode()).hexdigest()
        assert r.reply == (digest or PA.NO_DATA_MESSAGE)
        assert r.calls == (0 if r.prompt is None else 2 if digest.startswith("0") else 1)


class Dying(Counting):
    """A stand-in client that takes its whole worker process down at the eighth call."""

    def complete(self, prompt, **params):
        if len(os.listdir(self.folder)) == 7:
            os._exit(1)
        return super().complete(prompt, **params)


def test_a_broken_run_keeps_the_replies_of_finished_waves(spark, work_dir):
    sent, store = tempfile.mkdtemp(prefix="run-"), f"{work_dir}/replies"
    df = spark.createDataFrame([(k, f"prompt {k}") for k in range(12)], "id long, prompt string")
    with pytest.raises(Exception):
        AD.complete(df, "prompt", lambda: Dying(sent), partitions=1, store=store, wave_calls=3)
    kept = spark.read.parquet(store).count()
    assert 0 < kept <= 7
    done = AD.complete(df, "prompt", lambda: Counting(sent), partitions=1, store=store, wave_calls=3)
    assert {(r.response, r.calls) for r in done.collect()} == {(f"PROMPT {k}", 1) for k in range(12)}
    assert len(os.listdir(sent)) == 12 + 7 - kept


def test_each_wave_reads_only_its_own_prompts(spark, work_dir, monkeypatch):
    store, write, read, sizes = f"{work_dir}/replies", AD.write_table, [], []

    def noted(df, uri, **options):
        write(df, uri, **options)
        if uri == store:
            read.append(set(df.inputFiles()))
            sizes.append(spark.read.parquet(store).count())

    monkeypatch.setattr(AD, "write_table", noted)
    df = spark.createDataFrame([(k, f"prompt {k}") for k in range(60)], "id long, prompt string")
    AD.complete(df, "prompt", flaky, store=store, wave_calls=8)
    assert sizes[-1] == 60 and all(b - a <= 8 for a, b in zip([0, *sizes], sizes))
    assert len(set().union(*read)) == sum(map(len, read))


@pytest.fixture
def asked_alike(spark, work_dir):
    """A folder with made-up listings and 30 requests that ask for two different things."""
    listings_df(spark, [listing(property_id=f"P{k:02d}") for k in range(40)]).write.parquet(
        f"{work_dir}/listings.parquet")
    spark.createDataFrame([(k, "buy", None, None, 4 if k % 2 else None, None) for k in range(30)],
                          "request_id long, property_purpose string, locality string, "
                          "house_type string, bhk int, property_age int").write.parquet(
        f"{work_dir}/search_requests.parquet")
    return work_dir


def test_shortlisted_rows_are_found_without_a_shuffle_of_all_listings(spark, asked_alike):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "50k")
    try:
        prompts = PA.shortlist_prompts(spark, asked_alike)
        plan = prompts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    joins = [line for line in plan.splitlines() if "_id#" in line and "LeftSemi" in line
             and "property_id#" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


@pytest.mark.parametrize("job", [
    PA.completed_prompts,
    PA.recommendations,
])
def test_requests_that_ask_the_same_share_a_prompt_before_it_is_sent(spark, asked_alike, monkeypatch, job):
    given, complete = [], AD.complete
    monkeypatch.setattr(AD, "complete",
                        lambda df, *rest, **more: given.append(df.count()) or complete(df, *rest, **more))
    rows = job(spark, asked_alike).collect()
    assert sorted(r.request_id for r in rows) == list(range(30))
    assert all(r.response and r.error is None for r in rows)
    assert given == [2]
