"""Market views of the listing table: per-locality price levels and suspect asking prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.operators import clean as C
from estately.plans.common import load
from estately.plans.listings import CLEANED_LISTINGS_SQL

# A sale rate this far from the government reference rate is taken for a typo.
OUTLIER_FACTOR = 10

LOCALITY_MARKET_SUMMARY_SQL = f"""WITH c AS ({CLEANED_LISTINGS_SQL}),
r AS (
  SELECT 'buy' AS purpose, locality, owner_price_per_sqft::BIGINT AS price FROM c
  WHERE property_purpose = 'buy' AND owner_price_per_sqft > 0
  UNION ALL
  SELECT 'rent', locality, rent_monthly_cost::BIGINT FROM c
  WHERE property_purpose = 'rent' AND rent_monthly_cost > 0
)
SELECT purpose, locality, count(*)::BIGINT AS listings, min(price) AS min_price,
       max(price) AS max_price, round(avg(price), 2) AS avg_price
FROM r GROUP BY purpose, locality"""

PRICE_OUTLIERS_SQL = f"""WITH c AS ({CLEANED_LISTINGS_SQL})
SELECT property_id, locality, owner_price_per_sqft, gov_price_per_sqft,
       round(owner_price_per_sqft / gov_price_per_sqft, 4) AS ratio,
       CASE WHEN owner_price_per_sqft * {OUTLIER_FACTOR} < gov_price_per_sqft THEN 'low'
            ELSE 'high' END AS kind
FROM c
WHERE property_purpose = 'buy' AND owner_price_per_sqft > 0 AND gov_price_per_sqft > 0
  AND (owner_price_per_sqft::BIGINT * {OUTLIER_FACTOR} < gov_price_per_sqft
       OR owner_price_per_sqft > gov_price_per_sqft::BIGINT * {OUTLIER_FACTOR})"""


STALE_AS_OF = "2025-04-01"
STALE_MONTHS = 6

STALE_AVAILABILITY_SQL = f"""SELECT DISTINCT property_id, property_purpose, availability_date,
       owner_name, owner_email, owner_phone
FROM listings
WHERE availability_date < (DATE '{STALE_AS_OF}' - INTERVAL {STALE_MONTHS} MONTH)::DATE"""


def stale_availability(spark: SparkSession, data_dir: str, as_of: str = STALE_AS_OF,
                       months: int = STALE_MONTHS) -> DataFrame:
    """Listings available since more than ``months`` months before ``as_of``, for follow-up.

    Rows equal in all returned columns appear once; a NULL date is never stale.
    """
    limit = F.add_months(F.lit(as_of).cast("date"), -months)
    return (load(spark, data_dir, "listings").filter(F.col("availability_date") < limit)
            .select("property_id", "property_purpose", "availability_date", "owner_name",
                    "owner_email", "owner_phone").distinct())


def locality_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purpose and cleaned locality: listings with a price, and min, max and mean price.

    Prices are the sale rate per square foot for 'buy' and the monthly rent for
    'rent'; listings without a positive price are left out. One aggregation,
    combined per partition before the shuffle, so a dominant locality costs no
    more than the others.
    """
    c = C.clean_listings(load(spark, data_dir, "listings"))
    buy = c.filter((F.col("property_purpose") == "buy") & (F.col("owner_price_per_sqft") > 0)) \
        .select(F.lit("buy").alias("purpose"), "locality",
                F.col("owner_price_per_sqft").cast("long").alias("price"))
    rent = c.filter((F.col("property_purpose") == "rent") & (F.col("rent_monthly_cost") > 0)) \
        .select(F.lit("rent").alias("purpose"), "locality",
                F.col("rent_monthly_cost").cast("long").alias("price"))
    return buy.unionByName(rent).groupBy("purpose", "locality").agg(
        F.count(F.lit(1)).alias("listings"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.round(F.avg("price"), 2).alias("avg_price"))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = OUTLIER_FACTOR
                   ) -> DataFrame:
    """Sale listings whose asking rate is over ``factor`` times off the government rate.

    These are the likely typos (a rate typed tiny, or a hundred times too
    large) that would distort the sale model; a filter, no shuffle.
    """
    c = C.clean_listings(load(spark, data_dir, "listings"))
    own, gov = F.col("owner_price_per_sqft"), F.col("gov_price_per_sqft")
    low = own.cast("long") * factor < gov
    high = own > gov.cast("long") * factor
    return c.filter((F.col("property_purpose") == "buy") & (own > 0) & (gov > 0) & (low | high)
                    ).select("property_id", "locality", "owner_price_per_sqft",
                             "gov_price_per_sqft", F.round(own / gov, 4).alias("ratio"),
                             F.when(low, "low").otherwise("high").alias("kind"))


OWNER_PORTFOLIOS_SQL = f"""WITH c AS ({CLEANED_LISTINGS_SQL})
SELECT owner_email, count(*)::BIGINT AS listings,
       count(*) FILTER (WHERE property_purpose = 'buy')::BIGINT AS sale_listings,
       count(*) FILTER (WHERE property_purpose = 'rent')::BIGINT AS rental_listings,
       count(DISTINCT locality)::BIGINT AS localities
FROM c WHERE owner_email <> 'unknown'
GROUP BY owner_email"""

RENT_YIELD_SQL = f"""WITH c AS ({CLEANED_LISTINGS_SQL}),
s AS (SELECT locality, house_type, avg(owner_price_per_sqft) AS sale_rate,
             count(*) AS sales
      FROM c WHERE property_purpose = 'buy' AND owner_price_per_sqft > 0
      GROUP BY ALL),
r AS (SELECT locality, house_type, avg(rent_monthly_cost / square_feet) AS rent_rate,
             count(*) AS rentals
      FROM c WHERE property_purpose = 'rent' AND rent_monthly_cost > 0 AND square_feet > 0
      GROUP BY ALL)
SELECT locality, house_type, sales::BIGINT AS sales, rentals::BIGINT AS rentals,
       round(sale_rate, 2) AS avg_sale_rate, round(rent_rate, 4) AS avg_rent_rate,
       round(12 * rent_rate / sale_rate, 6) AS gross_yield
FROM s JOIN r USING (locality, house_type)"""


def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner email: listings held, for sale, for rent, and distinct localities.

    Shows broker desks holding a large share of the stock. The counts are one
    aggregation combined per partition; the distinct count first reduces to
    (owner, locality) pairs, so a desk with very many listings is cheap.
    """
    c = C.clean_listings(load(spark, data_dir, "listings")).filter(
        F.col("owner_email") != "unknown")
    purpose = F.col("property_purpose")
    return c.groupBy("owner_email").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(purpose == "buy", 1)).alias("sale_listings"),
        F.count(F.when(purpose == "rent", 1)).alias("rental_listings"),
        F.countDistinct("locality").alias("localities"))


def rent_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross rental yield per locality and house type: 12 x mean rent per sqft / mean sale rate.

    Only pairs with both priced sales and priced rentals appear. Two
    aggregations over the cleaned table and one join of their small results.
    """
    c = C.clean_listings(load(spark, data_dir, "listings"))
    keys = ["locality", "house_type"]
    s = c.filter((F.col("property_purpose") == "buy") & (F.col("owner_price_per_sqft") > 0)) \
        .groupBy(*keys).agg(F.avg("owner_price_per_sqft").alias("sale_rate"),
                            F.count(F.lit(1)).alias("sales"))
    r = c.filter((F.col("property_purpose") == "rent") & (F.col("rent_monthly_cost") > 0)
                 & (F.col("square_feet") > 0)) \
        .groupBy(*keys).agg(F.avg(F.col("rent_monthly_cost") / F.col("square_feet"))
                            .alias("rent_rate"), F.count(F.lit(1)).alias("rentals"))
    return s.join(r, keys).select(
        *keys, "sales", "rentals", F.round("sale_rate", 2).alias("avg_sale_rate"),
        F.round("rent_rate", 4).alias("avg_rent_rate"),
        F.round(12 * F.col("rent_rate") / F.col("sale_rate"), 6).alias("gross_yield"))
