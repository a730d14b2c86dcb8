"""Derived model features and per-row text forms of listings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estately import functions as EF
from estately import schema as S


def add_features(df: DataFrame, as_of: _dt.date = S.DEFAULT_AS_OF, strict: bool = False
                 ) -> DataFrame:
    """Add bhk_sqft, months_to_availability, has_photos, amenity_score and near_it_hub.

    ``as_of`` fixes the date months are counted from, so results do not drift
    with the clock. With ``strict``, 'unknown' (a filled blank) and 'no' count
    as absent photos, and 'unknown' security or hub earns nothing.
    """
    return df.withColumns({
        "bhk_sqft": EF.bhk_sqft("bhk", "square_feet"),
        "months_to_availability": EF.months_to_availability("availability_date", as_of),
        "has_photos": EF.has_photos("photos", strict=strict),
        "amenity_score": EF.amenity_score("gym", "swimming_pool", "security",
                                          "convention_hall", strict=strict),
        "near_it_hub": EF.near_it_hub("it_hub_present", strict=strict),
    })


def describe_record(df: DataFrame, cols: list[str], out: str = "description") -> DataFrame:
    """One 'column: value' line per field, in the given order, joined by newlines."""
    lines = [F.concat(F.lit(f"{c}: "), EF.value_text(c)) for c in cols]
    return df.withColumn(out, F.concat_ws("\n", *lines))


def asking_totals(sales: DataFrame) -> DataFrame:
    """Whole-rupee asking total of sale listings and its display text."""
    total = EF.long_product("owner_price_per_sqft", "square_feet")
    return sales.select("property_id", total.alias("total_price")).withColumn(
        "display", EF.format_money("total_price"))


def submission_totals(submissions: DataFrame) -> DataFrame:
    """Total asking cost, maintenance fee and joined security text of form posts."""
    return submissions.select(
        "submission_id",
        EF.long_product("square_feet", "cost_per_sqft").alias("total_sqft_cost"),
        EF.long_product("square_feet", "maintenance_per_sqft").alias("maintenance_fee"),
        EF.join_choices("security").alias("security_text"),
    )
