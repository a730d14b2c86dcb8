"""Entry-form jobs: validation, conforming, duplicate checks, ids, ingestion, stores, CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately import schema as S
from estately.operators import clean as C
from estately.operators import ingest as I
from estately.operators import listing_store as LS
from estately.operators import validate as V
from estately.plans.common import distinct_by, load, sql_list, whole_rows_by
from estately.plans.listings import CLEAN_EXPRS, CLEANED_LISTINGS_SQL
from estately.session import new_run_dir
from estately.sources import csv as CSV
from estately.sources import versioned as VT
from estately.sources.tables import table_path


def _rules_sql(rules: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN NULL ELSE '{name}' END"
                      for name, cond in rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)::VARCHAR[]"


_LOCALITIES = sql_list([x.lower() for x in S.LOCALITIES])

_LISTING_RULES_SQL = [
    ("bhk", "bhk BETWEEN 1 AND 10"),
    ("house_floor", "house_floor BETWEEN 0 AND 50"),
    ("building_floor", "building_floor BETWEEN 1 AND 50"),
    ("house_floor_le_building_floor", "house_floor <= building_floor"),
    ("property_age", "property_age BETWEEN 0 AND 100"),
    ("square_feet", "square_feet BETWEEN 100 AND 10000"),
    ("bathrooms", "bathrooms BETWEEN 1 AND 5"),
    ("balcony", "balcony BETWEEN 0 AND 5"),
    ("deposit_cost", "property_purpose <> 'rent' OR deposit_cost BETWEEN 0 AND 1000000"),
    ("hoa_fees", "hoa_fees BETWEEN 0 AND 100000"),
    ("nearby_schools", "nearby_schools BETWEEN 0 AND 5"),
    ("nearby_hospitals", "nearby_hospitals BETWEEN 0 AND 5"),
    ("nearby_supermarkets", "nearby_supermarkets BETWEEN 0 AND 5"),
    ("property_purpose", "property_purpose IN ('buy', 'rent')"),
    ("locality", f"lower(locality) IN ({_LOCALITIES})"),
    ("house_type", f"house_type IN ({sql_list(S.FORM_CHOICES['house_type'])})"),
]

VALIDATE_LISTINGS_SQL = f"""SELECT property_id, {_rules_sql(_LISTING_RULES_SQL)} AS violations
FROM ({CLEANED_LISTINGS_SQL}) AS c"""

_CLEANED_WITH_ROW = ", ".join(f"{e} AS {n}" for n, e in CLEAN_EXPRS.items())

# Listings as stored, each with the failed rules of its cleaned form.
IMPORT_LISTINGS_CSV_SQL = f"""WITH r AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, * FROM listings),
v AS (SELECT rid, {_rules_sql(_LISTING_RULES_SQL)} AS violations
      FROM (SELECT rid, {_CLEANED_WITH_ROW} FROM r) AS c)
SELECT {", ".join(S.LISTING_COLUMNS)}, violations FROM r JOIN v USING (rid)"""


def _count_ok(c: str) -> str:
    return f"(trim({c}, ' ') = '' OR regexp_full_match(trim({c}, ' '), '[0-9]+'))"


_DISTINCT_SUBMISSIONS = "(SELECT DISTINCT ON (submission_id) * FROM submissions)"

VALIDATE_SUBMISSIONS_SQL = f"""SELECT submission_id, {_rules_sql([
    ("property_purpose", "lower(trim(property_purpose, ' ')) IN ('rent', 'sale')"),
    ("bhk", "bhk BETWEEN 1 AND 6"),
    ("house_floor", "house_floor BETWEEN 1 AND 15"),
    ("building_floor", "building_floor BETWEEN 1 AND 15"),
    ("square_feet", "square_feet >= 100"),
    ("cost_per_sqft", "cost_per_sqft >= 1000"),
    ("property_age", "property_age >= 0"),
    ("bathrooms", "bathrooms >= 1"),
    ("balcony", "balcony >= 0"),
    ("deposit_cost", "deposit_cost >= 1000"),
    ("maintenance_per_sqft", "maintenance_per_sqft >= 1"),
    ("hoa_fees", "hoa_fees >= 0"),
    ("nearby_schools", _count_ok("nearby_schools")),
    ("nearby_hospitals", _count_ok("nearby_hospitals")),
    ("nearby_supermarkets", _count_ok("nearby_supermarkets")),
    ("pincode", "regexp_full_match(trim(pincode, ' '), '[0-9]{6}')"),
    ("owner_email", "trim(owner_email, ' ') <> ''"),
])} AS violations
FROM {_DISTINCT_SUBMISSIONS} AS s"""

VALUATION_COLUMNS = [
    "property_purpose", "city", "locality", "house_type", "bhk", "house_floor",
    "building_floor", "property_age", "facing", "square_feet", "security", "gym",
    "convention_hall", "parking", "water_supply", "bathrooms", "balcony", "availability_date",
    "furnishing", "hoa_fees", "flooring_type", "roof_type", "property_style", "view",
    "nearby_schools", "nearby_hospitals", "nearby_supermarkets", "it_hub_present",
    "swimming_pool", "lot_shape", "sewer_system", "photos", "deposit_cost",
]


def _defaults_sql() -> str:
    exprs = {}
    for c, v in S.FORM_DEFAULTS.items():
        cast = "DOUBLE" if isinstance(v, float) else "INTEGER"
        exprs[c] = f"coalesce({c}, {v})::{cast}"
    for c, choices in S.FORM_CHOICES.items():
        if c not in ("property_purpose", "city"):
            exprs[c] = f"coalesce({c}, '{choices[0]}')"
    exprs["deposit_cost"] = (f"CASE WHEN property_purpose = 'rent' THEN coalesce(deposit_cost, "
                             f"{S.RENT_DEPOSIT_DEFAULT}) ELSE deposit_cost END::INTEGER")
    cols = ["request_id", "requested_at", *VALUATION_COLUMNS]
    body = ",\n  ".join(f"{exprs.get(c, c)} AS {c}" for c in cols)
    return f"SELECT\n  {body}\nFROM (SELECT DISTINCT ON (request_id) * FROM valuation_requests)"


# Valuation requests with the form defaults filled in, as a DuckDB subquery.
DEFAULTED_REQUESTS_SQL = _defaults_sql()

APPLY_REQUEST_DEFAULTS_SQL = f"""SELECT request_id, bhk, square_feet, hoa_fees, deposit_cost,
  locality, gym, availability_date
FROM ({DEFAULTED_REQUESTS_SQL}) AS d"""


def _valuation_rules_sql() -> list[tuple[str, str]]:
    rules = []
    for c in VALUATION_COLUMNS:
        if c == "deposit_cost":
            rules.append((c, "property_purpose <> 'rent' OR deposit_cost BETWEEN 0 AND 1000000"))
        elif c in S.FORM_RANGES:
            lo, hi = S.FORM_RANGES[c]
            rules.append((c, f"{c} BETWEEN {lo} AND {hi}"))
        elif c in S.FORM_CHOICES:
            allowed = sql_list([x.lower() for x in S.FORM_CHOICES[c]])
            rules.append((c, f"lower(trim({c}, ' ')) IN ({allowed})"))
        elif c == "availability_date":
            rules.append((c, "regexp_full_match(trim(availability_date, ' '), "
                             "'[0-9]{4}-[0-9]{2}-[0-9]{2}') AND "
                             "try_strptime(trim(availability_date, ' '), '%Y-%m-%d') IS NOT NULL"))
    return rules


VALIDATE_VALUATION_REQUESTS_SQL = f"""SELECT request_id, {_rules_sql(_valuation_rules_sql())}
  AS violations
FROM ({DEFAULTED_REQUESTS_SQL}) AS d"""


def _text(c: str) -> str:
    return f"nullif(lower(trim({c}, ' ')), '')"


def _flag(c: str, no: str = "no") -> str:
    return f"CASE WHEN {c} THEN 'yes' WHEN NOT {c} THEN '{no}' END"


def _conform_sql() -> str:
    purpose = f"CASE WHEN {_text('property_purpose')} = 'sale' THEN 'buy' " \
              f"ELSE {_text('property_purpose')} END"
    special = {
        "property_id": "NULL::VARCHAR",
        "property_purpose": purpose,
        "rent_monthly_cost": "NULL::INTEGER",
        "owner_price_per_sqft": f"CASE WHEN ({purpose}) = 'buy' THEN cost_per_sqft END::INTEGER",
        "gov_price_per_sqft": "NULL::INTEGER",
        "security": "CASE WHEN len(security) = 0 THEN 'none' "
                    "ELSE lower(array_to_string(security, ', ')) END",
        "gym": _flag("gym"),
        "convention_hall": _flag("convention_hall"),
        "swimming_pool": _flag("swimming_pool"),
        "it_hub_present": _flag("it_hub_present", "none"),
        "owner_phone": "NULL::VARCHAR",
    }
    for c in ("nearby_schools", "nearby_hospitals", "nearby_supermarkets", "pincode"):
        special[c] = f"TRY_CAST(trim({c}, ' ') AS INTEGER)"
    exprs = []
    for c, t in S.LISTING_FIELDS:
        if c in special:
            e = special[c]
        elif t.typeName() == "string":
            e = _text(c)
        else:
            e = c
        exprs.append(f"{e} AS {c}")
    return ("SELECT submission_id, submitted_at,\n  " + ",\n  ".join(exprs)
            + f"\nFROM {_DISTINCT_SUBMISSIONS} AS s")


CONFORM_SUBMISSIONS_SQL = _conform_sql()

APPEND_LISTINGS_SQL = f"""SELECT *, NULL::BIGINT AS submission_id,
  NULL::TIMESTAMPTZ AS submitted_at FROM listings
UNION ALL
SELECT {", ".join(S.LISTING_COLUMNS)}, submission_id, submitted_at
FROM ({CONFORM_SUBMISSIONS_SQL}) AS c"""


def _identity_sql(alias: str) -> str:
    out = []
    for c in S.IDENTITY_COLUMNS:
        if c in ("bhk", "square_feet"):
            out.append(f"{alias}.{c}::BIGINT AS id_{c}")
        elif c == "property_purpose":
            t = f"nullif(lower(trim({alias}.{c}, ' ')), '')"
            out.append(f"CASE WHEN {t} = 'sale' THEN 'buy' ELSE {t} END AS id_{c}")
        else:
            out.append(f"nullif(lower(trim({alias}.{c}, ' ')), '') AS id_{c}")
    return ", ".join(out)


_ID = [f"id_{c}" for c in S.IDENTITY_COLUMNS]


def _same(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in _ID)


FIND_DUPLICATE_SUBMISSIONS_SQL = f"""WITH si AS (
  SELECT s.submission_id, s.submitted_at, {_identity_sql('s')} FROM {_DISTINCT_SUBMISSIONS} AS s
), li AS (SELECT l.property_id, {_identity_sql('l')} FROM listings AS l),
st AS (SELECT {", ".join(_ID)}, min(property_id) AS m FROM li GROUP BY ALL),
f AS (SELECT {", ".join(_ID)},
             first(submission_id ORDER BY submitted_at, submission_id) AS first_id
      FROM si GROUP BY ALL)
SELECT si.submission_id,
       CASE WHEN st.m IS NOT NULL THEN 'stored'
            WHEN f.first_id <> si.submission_id THEN 'repeat' ELSE 'new' END AS status,
       st.m AS matched_property_id, f.first_id::BIGINT AS first_submission_id
FROM si LEFT JOIN st ON {_same('si', 'st')} LEFT JOIN f ON {_same('si', 'f')}"""


def _submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_by(load(spark, data_dir, "submissions"), "submission_id")


def listing_violations(spark: SparkSession, data_dir: str, quarantine: str | None = None
                       ) -> DataFrame:
    """Failed form rules of every cleaned listing; violating rows go to a quarantine table."""
    listings = load(spark, data_dir, "listings")
    checked = V.add_violations(C.clean_listings(listings), V.listing_rules())
    quarantine = quarantine or new_run_dir(spark, "listing-quarantine")
    VT.replace_table(checked.filter(F.size("violations") > 0), quarantine)
    return checked.select("property_id", "violations")


def submission_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed entry-form rules of every distinct submission."""
    return V.add_violations(_submissions(spark, data_dir), V.submission_rules()).select(
        "submission_id", "violations")


def defaulted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valuation requests with unset fields filled by the form defaults."""
    return V.apply_defaults(distinct_by(load(spark, data_dir, "valuation_requests"),
                                        "request_id"))


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The defaulted fields of each valuation request."""
    return defaulted_requests(spark, data_dir).select(
        "request_id", "bhk", "square_feet", "hoa_fees", "deposit_cost", "locality", "gym",
        "availability_date")


def request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed valuation-form rules of every defaulted valuation request."""
    df = defaulted_requests(spark, data_dir)
    return V.add_violations(df, V.valuation_rules(VALUATION_COLUMNS)).select(
        "request_id", "violations")


def conformed_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct submissions mapped onto cleaned listing columns and vocabulary."""
    return I.conform_submissions(_submissions(spark, data_dir))


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each distinct submission is new, already stored, or a repeat in the batch."""
    return I.find_duplicates(_submissions(spark, data_dir), load(spark, data_dir, "listings")
                             ).select("submission_id", "status", "matched_property_id",
                                      "first_submission_id")


def new_property_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh property ids for the submissions that are new."""
    subs = _submissions(spark, data_dir)
    listings = load(spark, data_dir, "listings")
    dup = I.find_duplicates(subs, listings)
    new = subs.join(dup.filter(F.col("status") == "new").select("submission_id"),
                    "submission_id", "left_semi")
    conformed = I.conform_submissions(new).drop("property_id", "submitted_at")
    return I.assign_ids(conformed, listings.select("property_id"))


def appended_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listings and conformed submissions in one table, matched by column name."""
    return I.append_listings(load(spark, data_dir, "listings"),
                             I.conform_submissions(_submissions(spark, data_dir)))


def seeded_listing_store(spark: SparkSession, data_dir: str, store: str | None = None) -> str:
    """A new listing store under the storage root that starts from a data folder's listings.

    The listing table is referenced, not copied: the store keeps only what
    is appended to it.
    """
    store = store or new_run_dir(spark, "listing-store")
    LS.create_store(spark, store, table_path(data_dir, "listings"))
    return store


def ingested_submissions(spark: SparkSession, data_dir: str, store: str | None = None
                         ) -> DataFrame:
    """Ingest the submissions into a listing store; status, reasons and id per submission.

    A store that exists keeps what it holds, and the submissions become its next batch;
    those it has accepted before are reported as duplicates.
    """
    if store is None or not LS.store_exists(spark, store):
        store = seeded_listing_store(spark, data_dir, store)
    subs = whole_rows_by(load(spark, data_dir, "submissions"), "submission_id")
    return LS.ingest_batch(spark, subs, store, LS.next_batch(spark, store))


def compacted_listing_store(spark: SparkSession, data_dir: str, keep: int = 30) -> DataFrame:
    """Totals of the versions of a listing store that are left after its daily batches are merged.

    The accepted submissions are appended day by day, so the store has a version for each day.
    """
    accepted = seeded_listing_store(spark, data_dir)
    subs = whole_rows_by(load(spark, data_dir, "submissions"), "submission_id")
    LS.ingest_batch(spark, subs, accepted, LS.next_batch(spark, accepted))
    rows = LS.read_store(spark, accepted, with_batch=True).filter(F.col("batch") > LS.INITIAL_BATCH)
    store = seeded_listing_store(spark, data_dir)
    LS.append_days(rows, store)
    LS.compact(spark, store, keep)
    return LS.version_totals(spark, store)


def listing_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned, conformed listings as a Parquet table partitioned by purpose, read back."""
    listings = load(spark, data_dir, "listings")
    df = C.conform_legacy_listings(C.clean_listings(listings))
    root = root or new_run_dir(spark, "listing-table")
    VT.replace_table(df, root, partition_by=["property_purpose"])
    return VT.read_current(spark, root, schema=S.LISTING_SCHEMA).select(*S.LISTING_COLUMNS)


def exported_csv(spark: SparkSession, data_dir: str, uri: str | None = None) -> DataFrame:
    """Write the listings as headered CSV and return the export read back."""
    uri = uri or new_run_dir(spark, "listings-csv")
    CSV.write_csv(load(spark, data_dir, "listings"), uri)
    return CSV.read_csv(spark, uri, S.LISTING_SCHEMA)


def import_listings_csv(spark: SparkSession, uri: str, store: str,
                        headers: list[str] = S.DISPLAY_HEADERS) -> DataFrame:
    """Load a headered listings CSV export into a purpose-partitioned Parquet table.

    The file is read once with the declared schema (header names checked,
    nothing inferred) and staged; records that do not parse go to the
    store's quarantine, the rest are stored with the failed rules of their
    cleaned form, partitioned by cleaned purpose. A rerun publishes a new
    version that replaces the old one. Returns the stored rows.

    Both copies, staged and stored, are packed with Zstandard, as their texts are most of what
    an import writes.
    """
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(h, f.dataType, True)
                           for h, f in zip(headers, S.LISTING_SCHEMA.fields)])
    raw = CSV.read_csv(spark, uri, schema, quarantine=True)
    staged = f"{store.rstrip('/')}/_staged"
    VT.replace_table(raw, staged, compression="zstd")
    parsed = VT.read_current(spark, staged)
    bad = parsed.filter(F.col(CSV.CORRUPT_COLUMN).isNotNull())
    VT.replace_table(bad.select(CSV.CORRUPT_COLUMN), f"{store.rstrip('/')}/_quarantine")
    good = C.normalize_names(parsed.filter(F.col(CSV.CORRUPT_COLUMN).isNull())
                             .drop(CSV.CORRUPT_COLUMN))
    cols = S.LISTING_COLUMNS
    tmp = good.select(*[F.col(c).alias(f"_raw_{c}") for c in cols], *cols)
    cleaned = C.clean_listings(tmp, cols=cols)
    checked = V.add_violations(cleaned, V.listing_rules())
    out = checked.select(*[F.col(f"_raw_{c}").alias(c) for c in cols], "violations",
                         F.col("property_purpose").alias("purpose"))
    table = f"{store.rstrip('/')}/listings"
    VT.replace_table(out, table, partition_by=["purpose"], compression="zstd")
    return VT.read_current(spark, table).select(*cols, "violations")
