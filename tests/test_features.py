"""Derived features, money rounding and text forms on worked examples."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from estately import functions as EF
from estately.operators import clean as C
from estately.operators import features as FT
from helpers import listing, listings_df


def test_sale_example_features(spark):
    df = C.clean_listings(listings_df(spark, [listing()]))
    r = FT.add_features(df).first()
    assert r.bhk_sqft == 12800
    assert abs(r.months_to_availability - 9 / 31) < 1e-8
    assert (r.has_photos, r.amenity_score, r.near_it_hub) == (1, 2, 1)


def test_rent_example_features(spark):
    row = listing(bhk=2, square_feet=1700, gym="yes", swimming_pool="no",
                  availability_date=datetime.date(2025, 4, 15))
    r = FT.add_features(C.clean_listings(listings_df(spark, [row]))).first()
    assert r.bhk_sqft == 3400 and abs(r.months_to_availability - 14 / 31) < 1e-8
    assert (r.has_photos, r.amenity_score, r.near_it_hub) == (1, 2, 1)


def test_filled_blanks_count_as_present_unless_strict(spark):
    row = listing(security=None, it_hub_present="", photos=None, gym=None)
    cleaned = C.clean_listings(listings_df(spark, [row]))
    loose = FT.add_features(cleaned).first()
    strict = FT.add_features(cleaned, strict=True).first()
    assert (loose.has_photos, loose.near_it_hub, loose.amenity_score) == (1, 1, 2)
    assert (strict.has_photos, strict.near_it_hub, strict.amenity_score) == (0, 0, 1)


def test_whole_months_and_missing_dates(spark):
    rows = [listing(availability_date=datetime.date(2025, 6, 1)),
            listing(availability_date=datetime.date(2025, 3, 31)),
            listing(availability_date=None)]
    got = [r.months_to_availability for r in FT.add_features(listings_df(spark, rows)).collect()]
    assert got[0] == 2.0 and abs(got[1] - (-1 + 30 / 31)) < 1e-8 and got[2] is None


def test_total_is_multiplied_before_rounding_half_even(spark):
    df = spark.createDataFrame([(20715.184733821, 3200), (2.5, 1), (3.5, 1), (-2.5, 1)],
                               "rate double, sqft int")
    got = [r[0] for r in df.select(EF.total_price("rate", "sqft")).collect()]
    assert got == [66288591, 2, 4, -2]


def test_money_display(spark):
    df = spark.createDataFrame([(66288591,), (-1234,), (0,), (999,)], "x long")
    got = [r[0] for r in df.select(EF.format_money("x")).collect()]
    assert got == ["₹66,288,591", "₹-1,234", "₹0", "₹999"]


def test_submission_totals_do_not_overflow(spark):
    df = spark.createDataFrame(
        [(1, 1000, 5000, 2, ["CCTV", "Gated Community"]), (2, 2000000000, 2000000000, 3, [])],
        "submission_id long, square_feet int, cost_per_sqft int, maintenance_per_sqft int, "
        "security array<string>")
    got = {r.submission_id: r for r in FT.submission_totals(df).collect()}
    assert (got[1].total_sqft_cost, got[1].maintenance_fee) == (5000000, 2000)
    assert got[1].security_text == "CCTV, Gated Community" and got[2].security_text == ""
    assert got[2].total_sqft_cost == 4000000000000000000


def test_descriptions_keep_order_and_show_none(spark):
    row = listing(availability_date=None, address="line one\nline two")
    df = C.redact_contacts(listings_df(spark, [row]))
    text = FT.describe_record(df, df.columns).first().description
    lines = text.split("\n")
    assert lines[0] == "property_id: PROP-0000000001"
    assert "availability_date: None" in lines and "hoa_fees: 1500.0" in lines
    assert "address: line one" in lines and "line two" in lines
    assert "owner_email" not in text and not text.endswith("\n")


def test_split_is_a_stable_hash(spark):
    import hashlib
    ids = ["prop-0000000000", "abc", "prop-00179464b0", "தமிழ்"]
    df = spark.createDataFrame([(i,) for i in ids], "property_id string")
    want = {i: int(hashlib.md5(f"{i}:split".encode()).hexdigest()[:8], 16) % 100 < 80
            for i in ids}
    for d in (df, df.repartition(3)):
        got = {r.property_id: r.t for r in d.select("property_id",
                                                    EF.is_train("property_id").alias("t"))
               .collect()}
        assert got == want
    assert df.select(EF.hash_bucket(F.lit("x"), "split")).first()[0] in range(100)
