"""Stored tables: purpose partitions, quarantines and the CSV text itself."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import rows
from estately import schema as S
from estately.operators import clean as C
from estately.plans import forms
from estately.plans.common import load
from estately.sources import csv as CSV
from estately.sources import tables as ST
from estately.sources import versioned as VT
from helpers import listing, listings_df


def test_purpose_partition_equals_filter(spark, small_dir, work_dir):
    stored = forms.listing_store(spark, small_dir, f"{work_dir}/table")
    folder = VT.current_version(spark, f"{work_dir}/table")
    part = spark.read.schema(S.LISTING_SCHEMA).option("basePath", folder).parquet(
        f"{folder}/property_purpose=rent").select(*S.LISTING_COLUMNS)
    want = C.conform_legacy_listings(C.clean_listings(load(spark, small_dir, "listings")))
    assert rows(part.collect()) == rows(want.filter(F.col("property_purpose") == "rent")
                                        .collect())
    assert stored.count() == want.count()
    again = forms.listing_store(spark, small_dir, f"{work_dir}/table")
    assert again.count() == want.count()


def test_quarantine_holds_exactly_the_violating_rows(spark, small_dir, work_dir):
    checked = forms.listing_violations(spark, small_dir, f"{work_dir}/quarantine")
    bad = VT.read_current(spark, f"{work_dir}/quarantine")
    assert bad.count() == checked.filter(F.size("violations") > 0).count()
    assert bad.filter(F.size("violations") == 0).count() == 0


def test_export_writes_null_empty_and_blank_quoted(spark, work_dir):
    df = listings_df(spark, [listing(property_id="a", view="", photos=None,
                                     owner_name=" padded ", address="1 Main Road")])
    CSV.write_csv(df.coalesce(1), f"{work_dir}/csv")
    text = open(glob.glob(f"{work_dir}/csv/*.csv")[0], encoding="utf-8").read()
    header, record = text.split("\n")[:2]
    assert header.split(",")[:3] == ["property_id", "city", "locality"]
    fields = record.split(",")
    names = header.split(",")
    assert fields[names.index("view")] == '""'
    assert fields[names.index("photos")] == ""
    assert " padded " in record


def test_missing_and_empty_folders_read_as_no_rows(spark, work_dir):
    for schema in ("a long, b string", T.StructType().add("a", "long").add("b", "string")):
        for path in (work_dir, f"{work_dir}/missing"):
            got = ST.read_or_empty(spark, path, schema)
            assert got.dtypes == [("a", "bigint"), ("b", "string")] and got.isEmpty()
    with open(f"{work_dir}/broken.parquet", "w") as f:
        f.write("made up for the test: no Parquet")
    with pytest.raises(Exception):
        ST.read_or_empty(spark, work_dir, "a long").collect()
    with pytest.raises(Exception, match="no-such-format"):
        ST.read_or_empty(spark, work_dir, "a long", fmt="no-such-format")


def test_merged_batches_keep_every_version(spark, work_dir):
    root, schema = f"{work_dir}/t", T.StructType().add("a", "long")
    expected = {}

    def write(batch, *values):
        VT.write_batch(spark.createDataFrame([(v,) for v in values], schema), root, batch)
        expected[batch] = list(values)

    def check():
        for v in VT.versions(spark, root):
            got = VT.read_batches(spark, root, schema, before=v + 1).collect()
            assert sorted((r.batch, r.a) for r in got) == sorted(
                (b, x) for b, values in expected.items() if b <= v for x in values)

    for batch in range(12):
        write(batch, batch, batch, 100 + batch)
    reader = VT.read_batches(spark, root, schema)
    VT.merge_batches(spark, root, schema, keep=5)
    assert VT.versions(spark, root) == [7, 8, 9, 10, 11]
    assert len(VT.read_batches(spark, root, schema).inputFiles()) == 1
    check()
    assert reader.count() == 36  # began before the merge
    VT.merge_batches(spark, root, schema, keep=5)
    assert len(glob.glob(f"{root}/_merges/_versions/*")) == 1  # nothing new, nothing written
    write(3, 7, 8)  # a batch that is run again after it was merged
    write(12, 1)
    check()
    VT.merge_batches(spark, root, schema, keep=5)
    check()
    assert VT.versions(spark, root) == [8, 9, 10, 11, 12]
    used = {os.path.relpath(os.path.dirname(f.removeprefix("file://")), root)
            for f in VT.read_batches(spark, root, schema).inputFiles()}
    left = VT.replaced_folders(spark, root)
    assert len(left) == 15 and not used & set(left)


def test_large_parts_are_not_merged_again(spark, work_dir):
    root, schema = f"{work_dir}/t", T.StructType().add("a", "long")
    VT.write_batch(spark.range(200_000).toDF("a"), root, 0)
    VT.merge_batches(spark, root, schema)
    for batch in range(1, 9):
        VT.write_batch(spark.range(10).toDF("a"), root, batch)
        VT.merge_batches(spark, root, schema)
    files = VT.read_batches(spark, root, schema).inputFiles()
    assert len(files) == 2 and VT.read_batches(spark, root, schema).count() == 200_080


def test_a_merge_that_breaks_off_changes_nothing(spark, work_dir, monkeypatch):
    root, schema = f"{work_dir}/t", T.StructType().add("a", "long")
    for batch in range(3):
        VT.write_batch(spark.range(batch + 1).toDF("a"), root, batch)

    def broken(*args):
        raise OSError("broken off")

    with monkeypatch.context() as m:
        m.setattr(VT, "write_version", broken)
        with pytest.raises(OSError):
            VT.merge_batches(spark, root, schema, keep=1)
    assert VT.versions(spark, root) == [0, 1, 2] and VT.read_batches(spark, root, schema).count() == 6
    VT.merge_batches(spark, root, schema, keep=1)
    assert VT.versions(spark, root) == [2] and VT.read_batches(spark, root, schema).count() == 6


@pytest.mark.parametrize("keep", [30, 10_000])
def test_totals_of_kept_store_versions(spark, small_dir, keep):
    got = {r.version_date: (r.rows, r.price_sum)
           for r in forms.compacted_listing_store(spark, small_dir, keep).collect()}
    listings = load(spark, small_dir, "listings").collect()
    price = lambda column, found: sum(r[column] or 0 for r in found)
    subs = {r.submission_id: r for r in load(spark, small_dir, "submissions").collect()}
    accepted = [subs[r.submission_id] for r in forms.ingested_submissions(spark, small_dir)
                .filter("status = 'accepted'").collect()]
    conformed = {r.submission_id: r for r in forms.conformed_submissions(spark, small_dir).collect()}
    days = sorted({r.submitted_at.date() for r in accepted})
    want = {None: (len(listings), price("owner_price_per_sqft", listings))}
    for day in days:
        then = [conformed[r.submission_id] for r in accepted if r.submitted_at.date() <= day]
        want[day] = (len(listings) + len(then), want[None][1] + price("owner_price_per_sqft", then))
    assert got == dict(list(want.items())[-keep:])


def test_partition_folders_are_written_side_by_side(spark, work_dir, monkeypatch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, during, save = spark.conf.get(name), [], DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *args: (
        during.append(int(spark.conf.get(name))), save(self, *args))[1])
    df = spark.range(0, 100, 1, 1).selectExpr("id", "id % 20 AS kind")
    VT.replace_table(df, f"{work_dir}/table", partition_by=["kind"])
    assert during == [VT.OPEN_FOLDERS] and spark.conf.get(name) == before
    back = VT.read_current(spark, f"{work_dir}/table")
    assert sorted((r.id, r.kind) for r in back.collect()) == [(i, i % 20) for i in range(100)]
