"""Builders of small literal listing frames for the unit tests."""

from __future__ import annotations

import datetime

from estately import schema as S

BASE = {
    "property_id": "PROP-0000000001", "city": "chennai", "locality": "Adyar",
    "property_purpose": "buy", "house_type": "villa", "bhk": 4, "house_floor": 1,
    "building_floor": 2, "property_age": 5, "facing": "north", "square_feet": 3200,
    "rent_monthly_cost": None, "owner_price_per_sqft": 20000, "gov_price_per_sqft": 9000,
    "security": "cctv", "gym": "no", "convention_hall": "no", "parking": "car",
    "water_supply": "both", "bathrooms": 3, "balcony": 2,
    "availability_date": datetime.date(2025, 4, 10), "deposit_cost": None,
    "furnishing": "full", "hoa_fees": 1500.0, "flooring_type": "marble",
    "roof_type": "concrete", "property_style": "modern", "view": "sea view",
    "nearby_schools": 2, "nearby_hospitals": 1, "nearby_supermarkets": 2,
    "it_hub_present": "tcs", "swimming_pool": "yes", "lot_shape": "square",
    "sewer_system": "public", "address": "1 Main Road, Adyar", "owner_name": "Owner One",
    "owner_email": "owner1@example.com", "owner_phone": "000-1", "pincode": 600001,
    "state": "Tamil Nadu", "photos": "yes",
}


def listing(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def listings_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in S.LISTING_COLUMNS) for r in rows],
                                 S.LISTING_SCHEMA)
