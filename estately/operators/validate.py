"""Rule checks and form defaults for listings, submissions and valuation requests.

A check adds a ``violations`` array naming the failed rules in a fixed order,
empty when none fail; nothing is dropped. It is one projection: each rule is a
``when`` that yields its name or NULL, and ``array_compact`` removes the NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estately import schema as S

Rule = tuple[str, Column]


def violations(rules: Sequence[Rule]) -> Column:
    """Names of the rules whose condition does not hold (NULL counts as failing)."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(ok, F.lit(False)), F.lit(None).cast("string")).otherwise(F.lit(name))
        for name, ok in rules]))


def add_violations(df: DataFrame, rules: Sequence[Rule], out: str = "violations"
                   ) -> DataFrame:
    return df.withColumn(out, violations(rules))


def _between(c: str, lo, hi) -> Column:
    return F.col(c).between(lo, hi)


def listing_rules() -> list[Rule]:
    """Ranges and allowed values of the entry forms, applied to cleaned listings."""
    localities = [x.lower() for x in S.LOCALITIES]
    purpose = F.col("property_purpose")
    return [
        ("bhk", _between("bhk", 1, 10)),
        ("house_floor", _between("house_floor", 0, 50)),
        ("building_floor", _between("building_floor", 1, 50)),
        ("house_floor_le_building_floor", F.col("house_floor") <= F.col("building_floor")),
        ("property_age", _between("property_age", 0, 100)),
        ("square_feet", _between("square_feet", 100, 10000)),
        ("bathrooms", _between("bathrooms", 1, 5)),
        ("balcony", _between("balcony", 0, 5)),
        ("deposit_cost", (purpose != "rent") | _between("deposit_cost", 0, 1000000)),
        ("hoa_fees", _between("hoa_fees", 0, 100000)),
        ("nearby_schools", _between("nearby_schools", 0, 5)),
        ("nearby_hospitals", _between("nearby_hospitals", 0, 5)),
        ("nearby_supermarkets", _between("nearby_supermarkets", 0, 5)),
        ("property_purpose", purpose.isin("buy", "rent")),
        ("locality", F.lower(F.col("locality")).isin(localities)),
        ("house_type", F.col("house_type").isin(*S.FORM_CHOICES["house_type"])),
    ]


def _count_text_ok(c: str) -> Column:
    t = F.trim(F.col(c))
    return (t == "") | t.rlike(r"\A[0-9]+\z")


def submission_rules() -> list[Rule]:
    """The listing-entry form's rules, applied to raw submissions."""
    purpose = F.lower(F.trim(F.col("property_purpose")))
    return [
        ("property_purpose", purpose.isin("rent", "sale")),
        ("bhk", _between("bhk", 1, 6)),
        ("house_floor", _between("house_floor", 1, 15)),
        ("building_floor", _between("building_floor", 1, 15)),
        ("square_feet", F.col("square_feet") >= 100),
        ("cost_per_sqft", F.col("cost_per_sqft") >= 1000),
        ("property_age", F.col("property_age") >= 0),
        ("bathrooms", F.col("bathrooms") >= 1),
        ("balcony", F.col("balcony") >= 0),
        ("deposit_cost", F.col("deposit_cost") >= 1000),
        ("maintenance_per_sqft", F.col("maintenance_per_sqft") >= 1),
        ("hoa_fees", F.col("hoa_fees") >= 0),
        ("nearby_schools", _count_text_ok("nearby_schools")),
        ("nearby_hospitals", _count_text_ok("nearby_hospitals")),
        ("nearby_supermarkets", _count_text_ok("nearby_supermarkets")),
        ("pincode", F.trim(F.col("pincode")).rlike(r"\A[0-9]{6}\z")),
        ("owner_email", F.trim(F.col("owner_email")) != ""),
    ]


def valuation_rules(columns: Sequence[str]) -> list[Rule]:
    """The valuation form's ranges and choices, in the order of ``columns``.

    Choices compare trimmed and case-folded; the date must be a real ISO date.
    """
    rules: list[Rule] = []
    for c in columns:
        if c == "deposit_cost":
            lo, hi = S.FORM_RANGES[c]
            rules.append((c, (F.col("property_purpose") != "rent") | _between(c, lo, hi)))
        elif c in S.FORM_RANGES:
            lo, hi = S.FORM_RANGES[c]
            rules.append((c, _between(c, lo, hi)))
        elif c in S.FORM_CHOICES:
            allowed = [x.lower() for x in S.FORM_CHOICES[c]]
            rules.append((c, F.lower(F.trim(F.col(c))).isin(allowed)))
        elif c == "availability_date":
            rules.append((c, iso_date(F.col(c)).isNotNull()))
    return rules


def iso_date(text: Column) -> Column:
    """The date an ISO 'YYYY-MM-DD' text names, or NULL when it is not a real date."""
    t = F.trim(text)
    return F.when(t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(t, "yyyy-MM-dd"))


def apply_defaults(df: DataFrame) -> DataFrame:
    """Fill unset valuation-request fields with the form defaults.

    Numbers take the form's default, a choice its first item, and deposit
    defaults only for rentals. A NULL date stays NULL.
    """
    fills: dict[str, Column] = {}
    cols = set(df.columns)
    for c, v in S.FORM_DEFAULTS.items():
        if c in cols:
            fills[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
    for c, choices in S.FORM_CHOICES.items():
        if c in cols and c not in ("property_purpose", "city"):
            fills[c] = F.coalesce(F.col(c), F.lit(choices[0]))
    if "deposit_cost" in cols:
        fills["deposit_cost"] = F.when(
            F.col("property_purpose") == "rent",
            F.coalesce(F.col("deposit_cost"), F.lit(S.RENT_DEPOSIT_DEFAULT))
        ).otherwise(F.col("deposit_cost"))
    return df.withColumns(fills)
