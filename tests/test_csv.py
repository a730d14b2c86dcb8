"""CSV export and import keep text exactly; unparsable records are quarantined."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from estately import schema as S
from estately.plans import forms
from estately.sources import csv as CSV
from estately.sources import versioned as VT
from helpers import listing, listings_df


def test_round_trip_keeps_quotes_newlines_spaces_and_blanks(spark, work_dir):
    rows = [listing(property_id="a", address='12 "Lotus", 3rd St\nAdyar', owner_name="  X  "),
            listing(property_id="b", address="", photos=None, state="NA", view="None"),
            listing(property_id="c", address="சென்னை\t", availability_date=None,
                    hoa_fees=1e7)]
    df = listings_df(spark, rows)
    CSV.write_csv(df.repartition(2), f"{work_dir}/csv")
    back = CSV.read_csv(spark, f"{work_dir}/csv", S.LISTING_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_an_export_has_parts_of_bounded_size(spark, work_dir):
    df = spark.range(0, 450_000, 1, 1)
    CSV.write_csv(df, f"{work_dir}/csv")
    parts = CSV.read_csv(spark, f"{work_dir}/csv", df.schema).groupBy(F.input_file_name()).count()
    assert sorted(r["count"] for r in parts.collect()) == [50_000, 200_000, 200_000]


def test_import_reads_a_packed_export_and_packs_its_copies(spark, work_dir):
    df = listings_df(spark, [listing(property_id=f"P{k}", address=f'{k} "Lotus",\nAdyar') for k in range(50)])
    CSV.write_csv(df.toDF(*S.DISPLAY_HEADERS), f"{work_dir}/in", compression="gzip")
    assert all(f.endswith(".csv.gz") for f in spark.read.text(f"{work_dir}/in").inputFiles())
    out = forms.import_listings_csv(spark, f"{work_dir}/in", f"{work_dir}/store")
    assert sorted(out.drop("violations").collect()) == sorted(df.collect())
    staged = VT.read_current(spark, f"{work_dir}/store/_staged")
    assert all(f.endswith(".zstd.parquet") for f in [*out.inputFiles(), *staged.inputFiles()])


def test_import_quarantines_bad_records_and_reruns_replace(spark, work_dir):
    df = listings_df(spark, [listing(property_id="a", bhk=0), listing(property_id="b")])
    CSV.write_csv(df.toDF(*S.DISPLAY_HEADERS).coalesce(1), f"{work_dir}/in")
    # A made-up broken record in a second file of the export: bhk is not a number.
    with open(f"{work_dir}/in/part-broken.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(f'"{h}"' for h in S.DISPLAY_HEADERS) + "\n")
        fh.write("c,chennai,adyar,buy,villa,not-a-number" + ",x" * 37 + "\n")
    out = forms.import_listings_csv(spark, f"{work_dir}/in", f"{work_dir}/store")
    got = {r.property_id: r.violations for r in out.collect()}
    assert got == {"a": ["bhk"], "b": []}
    bad = VT.read_current(spark, f"{work_dir}/store/_quarantine").collect()
    assert len(bad) == 1 and bad[0][0].startswith("c,chennai")
    again = forms.import_listings_csv(spark, f"{work_dir}/in", f"{work_dir}/store")
    assert again.count() == 2
    assert datetime.date(2025, 4, 10) in {r.availability_date for r in out.collect()}
