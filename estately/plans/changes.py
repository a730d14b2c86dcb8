"""Jobs over the change feed of listings, and appraisal by comparable listings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately import schema as S
from estately.operators import changes as CH
from estately.operators import clean as C
from estately.operators import comparables as CP
from estately.operators.ingest import grouped_by_content
from estately.plans.common import load
from estately.plans.forms import defaulted_requests
from estately.plans.listings import CLEANED_LISTINGS_SQL
from estately.session import new_run_dir

MARKET_UNTIL = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)

UPDATED_LISTINGS_SQL = """WITH f AS (SELECT DISTINCT * FROM listing_changes),
s AS (
  SELECT property_id,
    arg_max(price, (changed_at, change_id)) FILTER (action = 'update' AND price IS NOT NULL) AS price,
    arg_max(availability_date, (changed_at, change_id))
      FILTER (action = 'update' AND availability_date IS NOT NULL) AS available,
    arg_max(action, (changed_at, change_id)) FILTER (action IN ('list', 'withdraw')) AS market,
    min(changed_at) FILTER (action = 'list') AS listed_at,
    max(changed_at) FILTER (action IN ('list', 'update')) AS updated_at
  FROM f GROUP BY property_id
)
SELECT l.property_id,
  CASE WHEN lower(trim(property_purpose, ' ')) = 'rent' AND s.price IS NOT NULL THEN s.price
       ELSE rent_monthly_cost END AS rent_monthly_cost,
  CASE WHEN lower(trim(property_purpose, ' ')) IN ('buy', 'sale') AND s.price IS NOT NULL
       THEN s.price ELSE owner_price_per_sqft END AS owner_price_per_sqft,
  coalesce(s.available, l.availability_date) AS availability_date,
  coalesce(s.market, '') <> 'withdraw' AS on_market, s.listed_at, s.updated_at
FROM listings AS l LEFT JOIN s USING (property_id)"""

_CONTENT = ", ".join(c for c in S.LISTING_COLUMNS if c != "property_id")

DAYS_ON_MARKET_SQL = f"""WITH c AS ({CLEANED_LISTINGS_SQL}),
g AS (SELECT row_number() OVER () AS g, min(property_id) AS property_id,
             list(DISTINCT property_id) AS ids
      FROM c GROUP BY {_CONTENT}),
m AS (SELECT g, property_id, unnest(ids) AS id FROM g),
f AS (SELECT DISTINCT change_id, changed_at, action,
             coalesce(nullif(lower(trim(property_id, ' ')), ''), 'unknown') AS id
      FROM listing_changes
      WHERE changed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND action IN ('list', 'withdraw')),
e AS (SELECT *, coalesce(min(CASE WHEN action = 'withdraw' THEN changed_at END) OVER (
               PARTITION BY id ORDER BY changed_at, change_id
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
             TIMESTAMPTZ '2026-01-01 00:00:00+00') AS gone_at FROM f),
s AS (SELECT m.g, m.property_id, e.*, max(gone_at) OVER (
               PARTITION BY m.g ORDER BY changed_at, change_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
      FROM m JOIN e USING (id) WHERE action = 'list')
SELECT property_id, arg_max(id, (changed_at, change_id)) AS latest_id,
       min(changed_at) AS first_listed_at,
       sum(greatest(0, epoch_us(gone_at) - greatest(epoch_us(changed_at),
           coalesce(epoch_us(covered), epoch_us(changed_at)))))::DOUBLE / 86400000000 AS market_days
FROM s GROUP BY g, property_id"""


def change_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The listing table brought up to date with the change feed, all columns."""
    return CH.apply_changes(spark, store or new_run_dir(spark, "listing-changes"),
                            load(spark, data_dir, "listings"),
                            load(spark, data_dir, "listing_changes"))


def updated_listings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Current price, availability and market state of every stored listing."""
    return change_store(spark, data_dir, store).select(
        "property_id", "rent_monthly_cost", "owner_price_per_sqft", "availability_date",
        "on_market", "listed_at", "updated_at")


def days_on_market(spark: SparkSession, data_dir: str, until: _dt.datetime = MARKET_UNTIL
                   ) -> DataFrame:
    """Time each property has been on the market, counted across re-listings under new ids."""
    return CH.market_time(C.clean_listings(load(spark, data_dir, "listings")),
                          load(spark, data_dir, "listing_changes"), until)


def appraised_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valuation request with the ten most similar listings and their median price."""
    used = (*CP.SAME, "square_feet", "owner_price_per_sqft", "rent_monthly_cost")
    requests = C.clean_listings(
        defaulted_requests(spark, data_dir).select("request_id", *CP.SAME, "square_feet"))
    purpose = F.col("property_purpose")
    flags = ("gym", "swimming_pool", "convention_hall", "it_hub_present")
    listings = (grouped_by_content(C.clean_listings(load(spark, data_dir, "listings")),
                                   keep=(*used, *flags))
                .transform(C.conform_legacy_listings)
                .withColumn("price", F.when(purpose == "buy", F.col("owner_price_per_sqft"))
                            .when(purpose == "rent", F.col("rent_monthly_cost"))))
    return CP.nearest_listings(requests, listings)
