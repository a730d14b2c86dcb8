"""Cleaning laws on literal rows: order of steps, idempotence, what stays untouched."""

from __future__ import annotations

import datetime

import pytest

from estately.operators import clean as C
from helpers import listing, listings_df


def test_whitespace_only_text_ends_as_unknown(spark):
    df = listings_df(spark, [listing(furnishing="   ", security="", it_hub_present=None)])
    r = C.clean_listings(df).first()
    assert (r.furnishing, r.security, r.it_hub_present) == ("unknown", "unknown", "unknown")


def test_only_u0020_spaces_are_trimmed_and_text_is_lower_cased(spark):
    df = listings_df(spark, [listing(address="\t12 Main Road   ", locality="  OMR  ")])
    r = C.clean_listings(df).first()
    assert r.address == "\t12 main road  "
    assert r.locality == "omr"


def test_numbers_fill_zero_and_dates_stay_null(spark):
    df = listings_df(spark, [listing(balcony=None, hoa_fees=None, availability_date=None,
                                     rent_monthly_cost=None)])
    r = C.clean_listings(df).first()
    assert (r.balcony, r.hoa_fees, r.rent_monthly_cost) == (0, 0.0, 0)
    assert r.availability_date is None


def test_cleaning_is_idempotent_and_keeps_rows(spark):
    rows = [listing(property_id="PROP-A", locality=" Anna Nagar "), listing(property_id="PROP-A"),
            listing(property_id="x", gym="True", property_purpose="Sale", bhk=None)]
    once = C.clean_listings(listings_df(spark, rows))
    twice = C.clean_listings(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 3
    assert {r.property_purpose for r in once.collect()} == {"buy", "sale"}


def test_blank_to_null_leaves_spaces_and_numbers(spark):
    df = listings_df(spark, [listing(view="", roof_type="  ", bhk=None)])
    r = C.blank_to_null(df).first()
    assert r.view is None and r.roof_type == "  " and r.bhk is None


def test_median_fill_uses_one_value_per_column(spark):
    rows = [listing(property_id=str(i), bathrooms=b) for i, b in enumerate([1, 2, 3, None, None])]
    out = C.fill_numeric(listings_df(spark, rows), "median").select("bathrooms").collect()
    assert sorted(r.bathrooms for r in out) == [1, 2, 2, 2, 3]


def test_median_fill_leaves_all_null_column(spark):
    rows = [listing(property_id=str(i), deposit_cost=None) for i in range(3)]
    out = C.fill_numeric(listings_df(spark, rows), "median")
    assert all(r.deposit_cost is None for r in out.collect())


def test_legacy_conform_maps_form_spellings_only(spark):
    rows = [listing(property_purpose="sale", gym="true", swimming_pool="false",
                    convention_hall="true", it_hub_present="false", security="cctv, gated")]
    r = C.conform_legacy_listings(C.clean_listings(listings_df(spark, rows))).first()
    assert (r.property_purpose, r.gym, r.swimming_pool, r.convention_hall, r.it_hub_present,
            r.security) == ("buy", "yes", "no", "yes", "none", "cctv, gated")


def test_normalize_names_fixes_headers_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3.0)], "`Property_ID` int, `rent_montly_cost` int, "
                                              "`HOA Fees ` double")
    assert C.normalize_names(df).columns == ["property_id", "rent_monthly_cost", "hoa_fees"]
    clash = spark.createDataFrame([(1, 2)], "`Owner Email` int, `owner_email` int")
    with pytest.raises(ValueError):
        C.normalize_names(clash)


def test_purpose_splits_drop_the_other_purposes_prices(spark):
    rows = [listing(), listing(property_id="r", property_purpose="rent", rent_monthly_cost=9)]
    cleaned = C.clean_listings(listings_df(spark, rows))
    sale, rent = C.sale_listings(cleaned), C.rental_listings(cleaned)
    assert "rent_monthly_cost" not in sale.columns and "deposit_cost" not in sale.columns
    assert "owner_price_per_sqft" not in rent.columns
    assert [r.property_id for r in sale.collect()] == ["prop-0000000001"]
    assert [r.property_id for r in rent.collect()] == ["r"]
    assert datetime.date(2025, 4, 10) == sale.first().availability_date
