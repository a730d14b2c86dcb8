"""The change feed in parts and repeats, and comparable listings against brute force."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from conftest import rows
from estately.operators import changes as CH
from estately.operators import comparables as CP
from estately.plans import changes
from estately.plans.common import load
from estately.sources import versioned as VT


def test_feed_in_parts_late_and_twice_gives_the_same_store(spark, small_dir, work_dir):
    listings, feed = load(spark, small_dir, "listings"), load(spark, small_dir, "listing_changes")
    whole = rows(changes.change_store(spark, small_dir, f"{work_dir}/whole").collect())
    part = F.pmod(F.xxhash64("change_id"), F.lit(3))
    for wanted in (2, 0, 2, 1):
        got = CH.apply_changes(spark, f"{work_dir}/parts", listings, feed.filter(part == wanted))
    assert rows(got.collect()) == whole
    assert got.columns[:len(listings.columns)] == listings.columns


def test_changes_of_unknown_ids_and_actions_are_rejected(spark, small_dir, work_dir):
    listings = load(spark, small_dir, "listings")
    known = listings.first().property_id
    feed = spark.createDataFrame(
        [(1, known, "update"), (2, known, "paint"), (3, "PROP-NONE", "list"), (3, "PROP-NONE", "list"),
         (4, known, None)], "change_id long, property_id string, action string").select(
        "*", F.current_timestamp().alias("changed_at"), F.lit(5).alias("price"),
        F.lit(None).cast("date").alias("availability_date"))
    CH.apply_changes(spark, work_dir, listings, feed)
    rejects = VT.read_current(spark, f"{work_dir}/rejects")
    assert sorted(r.change_id for r in rejects.collect()) == [2, 3, 4]


def test_nearest_listings_match_brute_force(spark):
    # many listings of few areas, with repeated ids, prices and areas
    found = [("buy", "adyar", "villa", k % 2, 900 + 10 * (k * k % 23), f"P{k % 37:02}", k % 5)
             for k in range(400)]
    asked = [(k, "buy", "adyar", "villa", k % 3, 880 + 7 * k) for k in range(40)]
    same = "property_purpose string, locality string, house_type string, bhk int, square_feet int"
    got = CP.nearest_listings(
        spark.createDataFrame(asked, f"request_id long, {same}"),
        spark.createDataFrame(found, f"{same}, property_id string, price int"))
    want = []
    for key, *like, size in asked:
        best = sorted((abs(f[4] - size), *f[4:]) for f in found if list(f[:4]) == like and f[6] > 0)[:10]
        price = float(statistics.median(b[3] for b in best)) if best else None
        want.append((key, len(best), [b[2] for b in best], price))
    assert rows(got.collect()) == rows(want)
