"""The change feed of stored listings: current values, and time on the market.

What a feed says about a listing is folded into one small row of latest and earliest entries.
Such rows combine by maximum and minimum, so it makes no difference whether changes arrive in
one part or several, late or repeatedly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.operators.clean import cleaned_column
from estately.operators.ingest import grouped_by_content
from estately.sources import versioned as VT

ACTIONS = ("list", "update", "withdraw")


def fold_changes(changes: DataFrame) -> DataFrame:
    """One row per ``property_id`` with the entries of the feed that still count for it.

    ``price``, ``available`` and ``market`` hold the last new price, the last new availability
    date and the last time it was put on or taken off the market, each with its place in the
    feed; ``listed_at`` is the first 'list', ``updated_at`` the last 'list' or 'update'.
    """
    def last(value: str, counts: Column) -> Column:
        return F.max(F.when(counts, F.struct("changed_at", "change_id", F.col(value).alias("value"))))

    action, at = F.col("action"), F.col("changed_at")
    update = action == "update"
    return changes.groupBy("property_id").agg(
        last("price", update & F.col("price").isNotNull()).alias("price"),
        last("availability_date", update & F.col("availability_date").isNotNull()).alias("available"),
        last("action", action.isin("list", "withdraw")).alias("market"),
        F.min(F.when(action == "list", at)).alias("listed_at"),
        F.max(F.when(action.isin("list", "update"), at)).alias("updated_at"))


def merge_states(one: DataFrame, other: DataFrame) -> DataFrame:
    """The fold of two feeds together, from the folds of each."""
    return one.unionByName(other).groupBy("property_id").agg(
        *(F.max(c).alias(c) for c in ("price", "available", "market")),
        F.min("listed_at").alias("listed_at"), F.max("updated_at").alias("updated_at"))


def updated_listings(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Every listing row with its current price and availability date, and the columns
    ``on_market``, ``listed_at`` and ``updated_at``.

    A new price replaces the monthly rent of rentals and the rate per square foot of sales.
    """
    rows = listings.join(states.withColumnRenamed("property_id", "_id"),
                         F.col("property_id") == F.col("_id"), "left")
    purpose, price = F.lower(F.trim("property_purpose")), F.col("price.value")
    current = {
        "rent_monthly_cost": F.coalesce(F.when(purpose == "rent", price), "rent_monthly_cost"),
        "owner_price_per_sqft": F.coalesce(F.when(purpose.isin("buy", "sale"), price),
                                           "owner_price_per_sqft"),
        "availability_date": F.coalesce("available.value", "availability_date"),
    }
    return rows.select(*[current.get(c, F.col(c)).alias(c) for c in listings.columns],
                       (~F.col("market.value").eqNullSafe("withdraw")).alias("on_market"),
                       "listed_at", "updated_at")


def apply_changes(spark: SparkSession, store: str, listings: DataFrame, changes: DataFrame
                  ) -> DataFrame:
    """Bring the listing table in the folder ``store`` up to date with a part of the feed.

    ``listings`` are the rows that the store starts from. Three tables are replaced, each in
    full or not at all: ``states``, ``listings`` and ``rejects``, the changes of this part with
    an unknown id or action. A run that broke off is repeated with the same part.
    """
    states = fold_changes(changes)
    if VT.current_version(spark, f"{store}/states"):
        states = merge_states(VT.read_current(spark, f"{store}/states"), states)
    VT.replace_table(states, f"{store}/states")
    states = VT.read_current(spark, f"{store}/states")
    VT.replace_table(updated_listings(listings, states), f"{store}/listings")
    known = listings.select("property_id", F.lit(True).alias("_known")).distinct()
    rejects = (changes.dropDuplicates(["change_id"]).join(known, "property_id", "left")
               .filter(F.col("_known").isNull() | ~F.col("action").isin(*ACTIONS)
                       | F.col("action").isNull()))
    VT.replace_table(rejects.select(changes.columns), f"{store}/rejects")
    return VT.read_current(spark, f"{store}/listings")


def market_time(cleaned: DataFrame, changes: DataFrame, until: _dt.datetime) -> DataFrame:
    """Days on the market of each group of cleaned listings that differ only in their id.

    Columns: the group's least ``property_id``, ``latest_id`` (put on the market last),
    ``first_listed_at`` and ``market_days``, the time before ``until`` during which at least
    one id of the group was on the market. Groups that were never listed are left out.
    """
    end = F.lit(until)
    feed = (changes.filter((F.col("changed_at") < end) & F.col("action").isin("list", "withdraw"))
            .dropDuplicates(["change_id"])
            .select(cleaned_column(changes, "property_id").alias("id"), "changed_at", "change_id",
                    "action"))
    # from the latest change back, the last withdrawal met is the next one in time
    back = Window.partitionBy("id").orderBy(F.desc("changed_at"), F.desc("change_id"))
    gone = F.min(F.when(F.col("action") == "withdraw", F.col("changed_at"))).over(
        back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spells = feed.withColumn("gone_at", F.coalesce(gone, end)).filter("action = 'list'")

    groups = grouped_by_content(cleaned)
    members = groups.select("content", "property_id", F.explode(
        F.concat(F.array("property_id"), "other_ids")).alias("id"))
    start, stop = F.unix_micros("changed_at"), F.unix_micros("gone_at")
    before = (Window.partitionBy("content").orderBy("changed_at", "change_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.lit(0), stop - F.greatest(start, F.coalesce(F.max(stop).over(before), start)))
    return (members.join(spells, "id").withColumn("new", new)
            .groupBy("content", "property_id")
            .agg(F.max(F.struct("changed_at", "change_id", "id")).getField("id").alias("latest_id"),
                 F.min("changed_at").alias("first_listed_at"),
                 (F.sum("new") / F.lit(86_400_000_000)).alias("market_days"))
            .drop("content"))
