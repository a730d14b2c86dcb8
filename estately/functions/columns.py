"""Scalar column expressions shared by the operators.

Each function returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from estately import schema as S


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col: str | Column) -> Column:
    """Trim U+0020 spaces, lower-case, and treat an empty result as NULL."""
    return F.nullif(F.lower(F.trim(_c(col))), F.lit(""))


def fold(col: str | Column) -> Column:
    """Trim U+0020 spaces and lower-case, keeping '' and NULL as they are."""
    return F.lower(F.trim(_c(col)))


def bhk_sqft(bhk: str | Column = "bhk", sqft: str | Column = "square_feet") -> Column:
    """Bedroom count times area, widened to long so large areas cannot overflow."""
    return _c(bhk).cast("long") * _c(sqft).cast("long")


def months_to_availability(date: str | Column = "availability_date",
                           as_of: _dt.date = S.DEFAULT_AS_OF) -> Column:
    """Signed months from ``as_of`` to the date, fractional days over 31, 8 decimals."""
    return F.months_between(_c(date), F.lit(as_of), roundOff=True)


def has_photos(photos: str | Column = "photos", strict: bool = False) -> Column:
    """1 when photos are present; strict also treats 'unknown' and 'no' as absent."""
    p = _c(photos)
    cond = p.isNotNull()
    if strict:
        cond = cond & ~F.lower(p).isin("unknown", "no")
    return F.when(cond, 1).otherwise(0)


def amenity_score(gym: str | Column = "gym", pool: str | Column = "swimming_pool",
                  security: str | Column = "security", hall: str | Column = "convention_hall",
                  strict: bool = False) -> Column:
    """0 to 4: a point each for gym, pool and hall 'yes' and for security other than 'none'."""
    sec = F.lower(_c(security))
    sec_ok = sec != "none"
    if strict:
        sec_ok = sec_ok & (sec != "unknown")

    def point(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0)

    return (point(F.lower(_c(gym)) == "yes") + point(F.lower(_c(pool)) == "yes")
            + point(sec_ok) + point(F.lower(_c(hall)) == "yes"))


def near_it_hub(hub: str | Column = "it_hub_present", strict: bool = False) -> Column:
    """1 when an IT hub is named (anything but 'none'); NULL gives 0."""
    h = F.lower(_c(hub))
    cond = h != "none"
    if strict:
        cond = cond & (h != "unknown")
    return F.when(cond, 1).otherwise(0)


def round_money(x: str | Column) -> Column:
    """Whole rupees, rounded half to even, as long."""
    return F.bround(_c(x), 0).cast("long")


def total_price(rate: str | Column, sqft: str | Column = "square_feet") -> Column:
    """Predicted rate times area, multiplied before rounding to whole rupees."""
    return round_money(_c(rate) * _c(sqft).cast("double"))


def format_money(x: str | Column) -> Column:
    """'₹' then the whole-rupee amount with commas every three digits."""
    return F.concat(F.lit("₹"), F.format_number(_c(x).cast("long"), 0))


def long_product(a: str | Column, b: str | Column) -> Column:
    """Product of two int columns as long, so it cannot overflow."""
    return _c(a).cast("long") * _c(b).cast("long")


def join_choices(arr: str | Column, sep: str = ", ") -> Column:
    """A multi-select joined in selection order; '' for an empty list."""
    return F.array_join(_c(arr), sep)


def digest(s: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text (unsalted: for matching stored digests)."""
    return F.sha2(_c(s), 256)


def hash_bucket(key: str | Column, tag: str, buckets: int = 100) -> Column:
    """First 8 hex digits of md5(key || ':' || tag) as an unsigned integer, mod buckets."""
    h = F.conv(F.substring(F.md5(F.concat(_c(key), F.lit(":" + tag))), 1, 8), 16, 10)
    return (h.cast("long") % buckets).cast("int")


def is_train(key: str | Column = "property_id", train_percent: int = 80) -> Column:
    """Deterministic training-side flag: the key's split bucket is below ``train_percent``."""
    return hash_bucket(key, "split") < train_percent


def value_text(col: str | Column) -> Column:
    """Plain text form of a value for prompts: ISO dates, Spark's number text, NULL as 'None'."""
    return F.coalesce(_c(col).cast("string"), F.lit("None"))
