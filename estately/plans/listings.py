"""Jobs over the listing table: cleaning steps, purpose splits, features and text forms.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately import functions as EF
from estately import schema as S
from estately.operators import clean as C
from estately.operators import features as FT
from estately.plans.common import load

_STR = [n for n, t in S.LISTING_FIELDS if t.typeName() == "string"]
_INT = [n for n, t in S.LISTING_FIELDS if t.typeName() == "integer"]
_DBL = [n for n, t in S.LISTING_FIELDS if t.typeName() == "double"]


def _select_sql(exprs: dict[str, str], table: str = "listings", where: str = "",
                cols: list[str] | None = None) -> str:
    cols = cols or S.LISTING_COLUMNS
    body = ",\n  ".join(f"{exprs.get(c, c)} AS {c}" for c in cols)
    return f"SELECT\n  {body}\nFROM {table}" + (f"\nWHERE {where}" if where else "")


def _clean_expr(c: str) -> str:
    if c in _STR:
        return f"coalesce(nullif(lower(trim({c}, ' ')), ''), 'unknown')"
    if c in _INT:
        return f"coalesce({c}, 0)::INTEGER"
    if c in _DBL:
        return f"coalesce({c}, 0.0)::DOUBLE"
    return c


CLEAN_EXPRS = {c: _clean_expr(c) for c in S.LISTING_COLUMNS}

# Cleaned listings as a DuckDB subquery, for the SQL of other jobs.
CLEANED_LISTINGS_SQL = _select_sql(CLEAN_EXPRS)

CLEAN_LISTINGS_SQL = CLEANED_LISTINGS_SQL
NORMALIZE_STRINGS_SQL = _select_sql({c: f"lower(trim({c}, ' '))" for c in _STR})
BLANK_TO_NULL_SQL = _select_sql({c: f"nullif({c}, '')" for c in _STR})
FILL_NUMERIC_ZERO_SQL = _select_sql(
    {**{c: f"coalesce({c}, 0)::INTEGER" for c in _INT},
     **{c: f"coalesce({c}, 0.0)::DOUBLE" for c in _DBL}})
FILL_STRINGS_UNKNOWN_SQL = _select_sql({c: f"coalesce({c}, 'unknown')" for c in _STR})
SALE_LISTINGS_SQL = _select_sql(
    {}, table=f"({CLEANED_LISTINGS_SQL}) AS c", where="property_purpose = 'buy'",
    cols=[c for c in S.LISTING_COLUMNS if c not in ("rent_monthly_cost", "deposit_cost")])
RENTAL_LISTINGS_SQL = _select_sql(
    {}, table=f"({CLEANED_LISTINGS_SQL}) AS c", where="property_purpose = 'rent'",
    cols=[c for c in S.LISTING_COLUMNS
          if c not in ("owner_price_per_sqft", "gov_price_per_sqft")])
REDACT_CONTACTS_SQL = _select_sql(
    {}, cols=[c for c in S.LISTING_COLUMNS if c not in S.CONTACT_COLUMNS])


def _flag_sql(c: str, yes: str, no: str) -> str:
    return f"CASE {c} WHEN 'true' THEN '{yes}' WHEN 'false' THEN '{no}' ELSE {c} END"


CONFORM_LEGACY_LISTINGS_SQL = _select_sql({
    "property_purpose": "CASE property_purpose WHEN 'sale' THEN 'buy' ELSE property_purpose END",
    "gym": _flag_sql("gym", "yes", "no"),
    "swimming_pool": _flag_sql("swimming_pool", "yes", "no"),
    "convention_hall": _flag_sql("convention_hall", "yes", "no"),
    "it_hub_present": _flag_sql("it_hub_present", "yes", "none"),
}, table=f"({CLEANED_LISTINGS_SQL}) AS c")

# Spark's months_between for dates against 2025-04-01 (a first of the month,
# never a month end): whole months when the days agree, else days over 31,
# rounded half up to 8 decimals.
_MONTHS_SQL = (
    "CASE WHEN availability_date IS NULL THEN NULL "
    "WHEN day(availability_date) = 1 THEN "
    "(12 * (year(availability_date) - 2025) + month(availability_date) - 4)::DOUBLE "
    "ELSE floor(((12 * (year(availability_date) - 2025) + month(availability_date) - 4)"
    "::DOUBLE + ((day(availability_date) - 1) * 86400)::DOUBLE / 2678400.0) * 1e8 + 0.5)"
    " / 1e8 END")


def _features_sql(strict: bool) -> str:
    sec = "security <> 'none'" + (" AND security <> 'unknown'" if strict else "")
    hub = "it_hub_present <> 'none'" + (" AND it_hub_present <> 'unknown'" if strict else "")
    photos = ("photos IS NOT NULL" + (" AND photos NOT IN ('unknown', 'no')" if strict else ""))
    return f"""SELECT
  property_id,
  bhk::BIGINT * square_feet::BIGINT AS bhk_sqft,
  {_MONTHS_SQL} AS months_to_availability,
  (CASE WHEN {photos} THEN 1 ELSE 0 END)::INTEGER AS has_photos,
  ((CASE WHEN gym = 'yes' THEN 1 ELSE 0 END) + (CASE WHEN swimming_pool = 'yes' THEN 1 ELSE 0 END)
   + (CASE WHEN {sec} THEN 1 ELSE 0 END)
   + (CASE WHEN convention_hall = 'yes' THEN 1 ELSE 0 END))::INTEGER AS amenity_score,
  (CASE WHEN {hub} THEN 1 ELSE 0 END)::INTEGER AS near_it_hub
FROM ({CLEANED_LISTINGS_SQL}) AS c"""


LISTING_FEATURES_SQL = _features_sql(strict=False)
LISTING_FEATURES_STRICT_SQL = _features_sql(strict=True)

ASKING_TOTALS_SQL = f"""SELECT
  property_id,
  owner_price_per_sqft::BIGINT * square_feet::BIGINT AS total_price,
  '₹' || format('{{:,}}', owner_price_per_sqft::BIGINT * square_feet::BIGINT) AS display
FROM ({CLEANED_LISTINGS_SQL}) AS c
WHERE property_purpose = 'buy'"""

SUBMISSION_TOTALS_SQL = """SELECT DISTINCT
  submission_id,
  square_feet::BIGINT * cost_per_sqft::BIGINT AS total_sqft_cost,
  square_feet::BIGINT * maintenance_per_sqft::BIGINT AS maintenance_fee,
  array_to_string(security, ', ') AS security_text
FROM submissions"""

TRAIN_TEST_SPLIT_SQL = f"""SELECT
  property_id,
  (('0x' || substr(md5(property_id || ':split'), 1, 8))::BIGINT % 100) < 80 AS is_train
FROM ({CLEANED_LISTINGS_SQL}) AS c"""

PREVIEW_LISTINGS_SQL = "SELECT * FROM listings ORDER BY property_id LIMIT 5"

DEDUPE_LISTINGS_SQL = f"""WITH c AS ({CLEANED_LISTINGS_SQL}),
g AS (
  SELECT min(property_id) AS property_id, list_sort(list(DISTINCT property_id)) AS ids,
         count(*)::BIGINT AS copies
  FROM c
  GROUP BY {", ".join(c for c in S.LISTING_COLUMNS if c != "property_id")}
)
SELECT property_id,
       list_filter(ids, lambda x: x <> property_id) AS other_ids,
       copies
FROM g"""


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "listings")


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing table cleaned: trimmed lower-case text, no NULL text or numbers."""
    return C.clean_listings(_listings(spark, data_dir))


def normalized_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with every string trimmed of spaces and lower-cased, nothing else."""
    return C.normalize_strings(_listings(spark, data_dir))


def blanks_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with exactly-empty strings turned into NULL."""
    return C.blank_to_null(_listings(spark, data_dir))


def numbers_filled_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with NULL int and double values replaced by 0."""
    return C.fill_numeric(_listings(spark, data_dir), "zero")


def numbers_filled_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with NULL int and double values replaced by the column's approximate median."""
    return C.fill_numeric(_listings(spark, data_dir), "median")


def strings_filled_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with NULL strings replaced by 'unknown'."""
    return C.fill_strings(_listings(spark, data_dir))


def sale_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings for sale, without rent and deposit."""
    return C.sale_listings(cleaned_listings(spark, data_dir))


def rental_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings for rent, without owner and government price."""
    return C.rental_listings(cleaned_listings(spark, data_dir))


def legacy_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings with entry-form spellings rewritten to the model vocabulary."""
    return C.conform_legacy_listings(cleaned_listings(spark, data_dir))


def contacts_redacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings without owner name, email and phone."""
    return C.redact_contacts(_listings(spark, data_dir))


def _feature_columns(df: DataFrame) -> DataFrame:
    return df.select("property_id", "bhk_sqft", "months_to_availability", "has_photos",
                     "amenity_score", "near_it_hub")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five derived model features of every cleaned listing."""
    return _feature_columns(FT.add_features(cleaned_listings(spark, data_dir)))


def features_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived features where 'unknown' and 'no' count as absent."""
    return _feature_columns(FT.add_features(cleaned_listings(spark, data_dir), strict=True))


def sale_asking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking total in whole rupees and its display text, per cleaned sale listing."""
    sales = cleaned_listings(spark, data_dir).filter(F.col("property_purpose") == "buy")
    return FT.asking_totals(sales)


def form_submission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost, maintenance fee and security text per distinct form submission."""
    subs = load(spark, data_dir, "submissions").dropDuplicates(["submission_id"])
    return FT.submission_totals(subs)


def descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'column: value' text block per cleaned listing, owner contacts removed."""
    df = C.redact_contacts(cleaned_listings(spark, data_dir))
    return FT.describe_record(df, df.columns).select("property_id", "description")


def split_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-side flag of every cleaned listing, from a hash of its id."""
    return cleaned_listings(spark, data_dir).select(
        "property_id", EF.is_train("property_id").alias("is_train"))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` listings by property id, unmodified."""
    return _listings(spark, data_dir).orderBy("property_id").limit(n)


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings collapsed over identical content, with the ids folded away."""
    from estately.operators.ingest import dedupe_listings
    return dedupe_listings(cleaned_listings(spark, data_dir))



def _description_sql() -> str:
    cols = [c for c in S.LISTING_COLUMNS if c not in S.CONTACT_COLUMNS]
    # Values in the table are integers, short texts, ISO dates and doubles below
    # 1e7, whose DuckDB text equals Spark's (e.g. '1500.0').
    lines = ", ".join(f"'{c}: ' || coalesce({c}::VARCHAR, 'None')" for c in cols)
    return (f"SELECT property_id, concat_ws(chr(10), {lines}) AS description\n"
            f"FROM ({CLEANED_LISTINGS_SQL}) AS c")


LISTING_DESCRIPTIONS_SQL = _description_sql()
