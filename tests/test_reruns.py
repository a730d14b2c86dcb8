"""Jobs that run again on a store, and ids and seqs that must not depend on how they run."""

from __future__ import annotations

import pytest

from conftest import rows
from estately.operators import ingest as I
from estately.operators import listing_store as LS
from estately.plans import forms, market, models
from estately.operators import model as M
from estately.plans.common import load


def test_second_ingest_keeps_the_first_and_repeats_append_nothing(spark, small_dir, mid_dir, work_dir):
    store = f"{work_dir}/store"
    count = lambda: LS.read_store(spark, store).filter("submission_id is not null").count()
    accepted = forms.ingested_submissions(spark, small_dir, store).filter("status = 'accepted'").count()
    assert accepted > 0 and count() == accepted
    more = forms.ingested_submissions(spark, mid_dir, store).filter("status = 'accepted'").count()
    assert more > 0 and count() == accepted + more
    for folder in (small_dir, mid_dir):
        assert forms.ingested_submissions(spark, folder, store).filter("status = 'accepted'").isEmpty()
    assert count() == accepted + more


def test_last_free_id_is_found_and_a_full_space_fails(spark):
    taken = spark.createDataFrame([(f"PROP-{k:02X}",) for k in range(256) if k != 77], "id string")
    new = spark.createDataFrame([(1, "a"), (2, "b")], "submission_id long, x string")
    got = I.assign_ids(new.limit(1), taken, width=2).collect()
    assert [r.property_id for r in got] == ["PROP-4D"]
    with pytest.raises(ValueError):
        I.assign_ids(new, taken, width=2)


def test_prompt_fields_keep_their_spelling(spark, small_dir):
    requests = models._requests(spark, small_dir)
    prepared = models.prepared_requests(requests, M.SALE).select("request_id", "fields")
    typed = requests.select("request_id", "locality").filter("locality rlike '[A-Z]'")
    both = prepared.join(typed, "request_id").collect()
    assert both and all(r.locality in r.fields for r in both)


def test_second_valuation_uses_the_stored_model(spark, small_dir, work_dir, monkeypatch):
    first = rows(models.sale_request_values(spark, small_dir, work_dir).collect())
    monkeypatch.setattr(models, "train", None)  # fitting again would fail
    assert rows(models.sale_request_values(spark, small_dir, work_dir).collect()) == first


def test_valuations_without_a_folder_fit_once_for_the_same_listings(spark, small_dir, mid_dir, monkeypatch):
    first = rows(models.rent_request_values(spark, small_dir).collect())
    monkeypatch.setattr(models, "train", None)
    assert rows(models.rent_request_values(spark, small_dir).collect()) == first
    with pytest.raises(TypeError):  # other listings need a model of their own
        models.rent_request_values(spark, mid_dir)


def test_stale_date_itself_is_not_stale(spark, small_dir):
    dates = [r.availability_date for r in market.stale_availability(spark, small_dir).collect()]
    assert dates and max(dates).isoformat() < "2024-10-01"


def test_ingested_submissions_get_the_ids_assigned_to_new_ones(spark, small_dir):
    assigned = {r.submission_id: r.property_id
                for r in forms.new_property_ids(spark, small_dir).collect()}
    ingested = {r.submission_id: r.property_id
                for r in forms.ingested_submissions(spark, small_dir).collect() if r.property_id}
    shared = assigned.keys() & ingested.keys()
    assert shared and all(assigned[k] == ingested[k] for k in shared)
