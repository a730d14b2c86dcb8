"""Cleaning, projection and purpose split of listing tables.

Every operator is a single projection or filter over the input, so chains of
them collapse into one narrow stage with no shuffle; filters on plain columns
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately import schema as S


def _string_cols(df: DataFrame, cols: list[str] | None) -> list[str]:
    return cols if cols is not None else S.string_columns(df.schema)


def normalize_name(name: str) -> str:
    """Strip, lower-case and underscore one header, fixing known misspellings."""
    n = name.strip().lower().replace(" ", "_")
    return S.NAME_FIXES.get(n, n)


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its snake_case form; fail if two names collide."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def normalize_strings(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Trim U+0020 spaces from and lower-case every string column (NULL stays NULL)."""
    cols = _string_cols(df, cols)
    return df.withColumns({c: F.lower(F.trim(F.col(c))) for c in cols})


def blank_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exactly-empty strings become NULL; other columns are not touched."""
    cols = _string_cols(df, cols)
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def fill_numeric(df: DataFrame, strategy: str = "zero", cols: list[str] | None = None,
                 relative_error: float = 1e-4) -> DataFrame:
    """Fill NULL in int and double columns with 0, or with the column's approximate median.

    The median strategy costs one aggregation over the table (a partial
    aggregate per partition, then one merge); its single result row of
    per-column values comes back to the driver and becomes literals.
    """
    cols = cols if cols is not None else S.numeric_columns(df.schema)
    if strategy == "zero":
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
                               for c in cols})
    if strategy != "median":
        raise ValueError(f"unknown fill strategy {strategy!r}")
    accuracy = max(1, int(round(1.0 / relative_error)))
    medians = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols]).first()
    fills = {}
    for c in cols:
        v = medians[c]
        if v is None:
            continue
        dtype = df.schema[c].dataType
        lit = F.bround(F.lit(float(v)), 0).cast(dtype) if isinstance(
            dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) else F.lit(v).cast(dtype)
        fills[c] = F.coalesce(F.col(c), lit)
    return df.withColumns(fills) if fills else df


def fill_strings(df: DataFrame, value: str = "unknown", cols: list[str] | None = None
                 ) -> DataFrame:
    """NULL in string columns becomes ``value``; '' and spaces stay."""
    cols = _string_cols(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def clean_listings(df: DataFrame, numeric_fill: str = "zero", cols: list[str] | None = None
                   ) -> DataFrame:
    """Trim and lower-case text, blanks to NULL, NULL numbers to 0, NULL text to 'unknown'.

    The order matters: whitespace-only text trims to '', becomes NULL, and
    ends as 'unknown'. Dates are never filled. ``cols`` limits the cleaning
    to some columns and leaves the others as they are.
    """
    cols = cols if cols is not None else df.columns
    strings = [c for c in S.string_columns(df.schema) if c in cols]
    numbers = [c for c in S.numeric_columns(df.schema) if c in cols]
    return (df.transform(normalize_strings, strings)
              .transform(blank_to_null, strings)
              .transform(fill_numeric, numeric_fill, numbers)
              .transform(fill_strings, "unknown", strings))


def cleaned_column(df: DataFrame, c: str, fill: str = "unknown"):
    """The cleaned value of one column as an expression, leaving the column itself alone."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, T.StringType):
        return F.coalesce(F.nullif(F.lower(F.trim(col)), F.lit("")), F.lit(fill))
    if c in S.numeric_columns(df.schema):
        return F.coalesce(col, F.lit(0).cast(dtype))
    return col


def conform_legacy_listings(df: DataFrame) -> DataFrame:
    """Rewrite entry-form spellings in cleaned listings to the model vocabulary.

    'sale' becomes 'buy'; 'true'/'false' flags become 'yes'/'no'; an IT hub
    'true'/'false' becomes 'yes'/'none'. Everything else is left alone.
    """
    def flag(c: str, yes: str, no: str):
        col = F.col(c)
        return F.when(col == "true", yes).when(col == "false", no).otherwise(col)

    return df.withColumns({
        "property_purpose": F.when(F.col("property_purpose") == "sale", "buy")
                             .otherwise(F.col("property_purpose")),
        "gym": flag("gym", "yes", "no"),
        "swimming_pool": flag("swimming_pool", "yes", "no"),
        "convention_hall": flag("convention_hall", "yes", "no"),
        "it_hub_present": flag("it_hub_present", "yes", "none"),
    })


def sale_listings(df: DataFrame) -> DataFrame:
    """Cleaned listings offered for sale ('buy'), without rent and deposit."""
    return df.filter(F.col("property_purpose") == "buy").drop("rent_monthly_cost",
                                                              "deposit_cost")


def rental_listings(df: DataFrame) -> DataFrame:
    """Cleaned listings offered for rent, without owner and government price."""
    return df.filter(F.col("property_purpose") == "rent").drop("owner_price_per_sqft",
                                                               "gov_price_per_sqft")


def redact_contacts(df: DataFrame) -> DataFrame:
    """Drop owner name, email and phone before anything is shown or sent outside."""
    return df.drop(*S.CONTACT_COLUMNS)
