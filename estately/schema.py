"""Table schemas, value domains and form defaults of the listing service.

Everything the operators need to know about the shape of the data lives here,
so a change of vocabulary is one edit.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Date from which months to availability are counted unless a caller passes another.
DEFAULT_AS_OF = _dt.date(2025, 4, 1)

LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("property_id", T.StringType()),
    ("city", T.StringType()),
    ("locality", T.StringType()),
    ("property_purpose", T.StringType()),
    ("house_type", T.StringType()),
    ("bhk", T.IntegerType()),
    ("house_floor", T.IntegerType()),
    ("building_floor", T.IntegerType()),
    ("property_age", T.IntegerType()),
    ("facing", T.StringType()),
    ("square_feet", T.IntegerType()),
    ("rent_monthly_cost", T.IntegerType()),
    ("owner_price_per_sqft", T.IntegerType()),
    ("gov_price_per_sqft", T.IntegerType()),
    ("security", T.StringType()),
    ("gym", T.StringType()),
    ("convention_hall", T.StringType()),
    ("parking", T.StringType()),
    ("water_supply", T.StringType()),
    ("bathrooms", T.IntegerType()),
    ("balcony", T.IntegerType()),
    ("availability_date", T.DateType()),
    ("deposit_cost", T.IntegerType()),
    ("furnishing", T.StringType()),
    ("hoa_fees", T.DoubleType()),
    ("flooring_type", T.StringType()),
    ("roof_type", T.StringType()),
    ("property_style", T.StringType()),
    ("view", T.StringType()),
    ("nearby_schools", T.IntegerType()),
    ("nearby_hospitals", T.IntegerType()),
    ("nearby_supermarkets", T.IntegerType()),
    ("it_hub_present", T.StringType()),
    ("swimming_pool", T.StringType()),
    ("lot_shape", T.StringType()),
    ("sewer_system", T.StringType()),
    ("address", T.StringType()),
    ("owner_name", T.StringType()),
    ("owner_email", T.StringType()),
    ("owner_phone", T.StringType()),
    ("pincode", T.IntegerType()),
    ("state", T.StringType()),
    ("photos", T.StringType()),
]

LISTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_FIELDS])
LISTING_COLUMNS = [n for n, _ in LISTING_FIELDS]

# Display headers of the original listings export, in column order. Note the
# trailing space of "HOA Fees " and the misspelt "rent_montly_cost": files in
# the wild carry them.
DISPLAY_HEADERS = [
    "Property_ID", "City", "Locality", "Property Purpose", "House Type", "BHK",
    "House Floor", "Building Floor", "Property Age", "Facing", "Square Feet",
    "rent_montly_cost", "Owner Price per Sqft", "GOV Price per Sqft", "Security",
    "Gym", "Convention Hall", "Parking", "Water Supply", "Bathrooms", "Balcony",
    "Availability Date", "Deposit Cost", "Furnishing", "HOA Fees ", "Flooring Type",
    "Roof Type", "Property Style", "View", "Nearby Schools", "Nearby Hospitals",
    "Nearby Supermarkets", "IT Hub Present", "Swimming Pool", "Lot Shape",
    "Sewer System", "Address", "owner_name", "owner_email", "Owner Phone",
    "Pincode", "State", "Photos",
]

# Header spellings that normalise to something other than the canonical name.
NAME_FIXES = {"rent_montly_cost": "rent_monthly_cost"}

CONTACT_COLUMNS = ["owner_name", "owner_email", "owner_phone"]

ACCOUNT_FIELDS = [("seq", T.LongType()), ("name", T.StringType()),
                  ("email", T.StringType()), ("password", T.StringType())]
ACCOUNT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACCOUNT_FIELDS])
ROLES = ("customer", "owner")

# The city's localities, as the entry and valuation forms list them.
LOCALITIES = [
    "Adyar", "Anna Nagar", "T. Nagar", "Velachery", "OMR", "Tambaram", "Porur", "Guindy",
    "Mylapore", "Kilpauk", "Perambur", "Vadapalani", "Kodambakkam", "Royapettah", "Egmore",
    "Pallavaram", "Avadi", "Chromepet", "Sholinganallur", "Ambattur",
]

# Choice lists of the valuation form; the first item of each is its default.
FORM_CHOICES: dict[str, list[str]] = {
    "property_purpose": ["buy", "rent"],
    "city": ["chennai"],
    "locality": LOCALITIES,
    "house_type": ["apartment", "individual house", "villa", "gated community"],
    "facing": ["north", "south", "east", "west", "north-east", "north-west", "south-east",
               "south-west"],
    "security": ["none", "cctv", "guards", "gated"],
    "gym": ["yes", "no"],
    "convention_hall": ["yes", "no"],
    "parking": ["car", "bike", "both", "no parking"],
    "water_supply": ["corporation", "borewell", "both"],
    "furnishing": ["full", "semi", "unfurnished"],
    "flooring_type": ["marble", "wood", "tiles", "vinyl", "laminate"],
    "roof_type": ["concrete", "tile", "metal", "slate"],
    "property_style": ["modern", "traditional", "victorian", "contemporary"],
    "view": ["sea view", "city view", "garden view", "lake view", "none"],
    "it_hub_present": ["none", "tcs", "infosys", "cts", "zoho", "accenture", "wipro"],
    "swimming_pool": ["yes", "no"],
    "lot_shape": ["rectangular", "irregular", "square"],
    "sewer_system": ["public", "septic"],
    "photos": ["yes", "no"],
}

# Numeric ranges (inclusive) of the valuation form, with its default values.
FORM_RANGES: dict[str, tuple[float, float]] = {
    "bhk": (1, 10),
    "house_floor": (0, 50),
    "building_floor": (1, 50),
    "property_age": (0, 100),
    "square_feet": (100, 10000),
    "bathrooms": (1, 5),
    "balcony": (0, 5),
    "hoa_fees": (0, 100000),
    "nearby_schools": (0, 5),
    "nearby_hospitals": (0, 5),
    "nearby_supermarkets": (0, 5),
    "deposit_cost": (0, 1000000),
}

FORM_DEFAULTS: dict[str, object] = {
    "bhk": 2,
    "house_floor": 1,
    "building_floor": 5,
    "property_age": 5,
    "square_feet": 1000,
    "bathrooms": 2,
    "balcony": 1,
    "hoa_fees": 1500.0,
    "nearby_schools": 2,
    "nearby_hospitals": 1,
    "nearby_supermarkets": 2,
}
RENT_DEPOSIT_DEFAULT = 50000

# The categorical columns of the sale model, in encoding order; the rent model
# uses the same list without the purpose.
SALE_CATEGORICALS = [
    "city", "locality", "property_purpose", "house_type", "facing", "security", "gym",
    "convention_hall", "parking", "water_supply", "furnishing", "flooring_type", "roof_type",
    "property_style", "view", "it_hub_present", "swimming_pool", "lot_shape", "sewer_system",
]
RENT_CATEGORICALS = [c for c in SALE_CATEGORICALS if c != "property_purpose"]

# Raw numeric inputs of the two models, in vector order.
SALE_NUMERICS = [
    "bhk", "house_floor", "building_floor", "property_age", "square_feet", "bathrooms",
    "balcony", "hoa_fees", "nearby_schools", "nearby_hospitals", "nearby_supermarkets",
]
RENT_NUMERICS = [
    "bhk", "house_floor", "building_floor", "property_age", "square_feet", "bathrooms",
    "balcony", "deposit_cost", "hoa_fees", "nearby_schools", "nearby_hospitals",
    "nearby_supermarkets",
]

# Derived features appended after the raw numerics, in vector order.
SALE_DERIVED = ["bhk_sqft", "months_to_availability", "amenity_score", "has_photos",
                "near_it_hub"]
RENT_DERIVED = ["bhk_sqft", "months_to_availability", "has_photos", "amenity_score",
                "near_it_hub"]

# The five listing fields a customer search filters on by default.
SEARCH_KEYS = ["property_purpose", "locality", "house_type", "bhk", "property_age"]

# Identity of a listing for duplicate detection: the fields a re-post repeats.
IDENTITY_COLUMNS = ["property_purpose", "locality", "house_type", "bhk", "square_feet",
                    "address", "owner_email"]

PROPERTY_ID_PREFIX = "PROP-"


def string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType,
                                       T.ShortType, T.ByteType))]
