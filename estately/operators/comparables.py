"""Appraisal of properties by what the most similar listings ask."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A listing is comparable if it agrees with the property in these columns.
SAME = ("property_purpose", "locality", "house_type", "bhk")


def nearest_listings(requests: DataFrame, listings: DataFrame, n: int = 10,
                     id_col: str = "request_id") -> DataFrame:
    """``comparables``, ``comparable_ids`` and ``median_price`` of each request.

    Of the listings equal in ``SAME`` with a positive ``price``, the ``n`` nearest in
    ``square_feet`` count; ties go to the smaller area, then id, then price.

    Only the first ``n`` listings of one area can be among the nearest, so each area keeps
    that many, also where one locality holds most listings. Areas are numbered in order, and
    a request looks at the ``n`` areas up to its own and the ``n`` above, found by number.
    """
    same = list(SAME)
    size = F.col("square_feet").cast("long").alias("size")
    first = Window.partitionBy(*same, "size").orderBy("property_id", "price")
    areas = (listings.filter("price > 0").select(*same, size, "property_id", "price")
             .withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= n)
             .groupBy(*same, "size")
             .agg(F.collect_list(F.struct("property_id", "price")).alias("found")))
    asked = requests.select(*same, size).distinct()
    placed = areas.unionByName(asked, allowMissingColumns=True).withColumn(
        "place", F.count("found").over(Window.partitionBy(*same).orderBy("size")))
    around = (placed.filter("found is null").drop("found")
              .withColumn("place", F.explode(F.sequence(F.col("place") - n + 1, F.col("place") + n))))
    near = placed.filter("found is not null").withColumnRenamed("size", "area")
    ranked = (around.join(near, [*same, "place"]).groupBy(*same, "size")
              .agg(F.flatten(F.collect_list(F.transform("found", lambda x: F.struct(
                  F.abs(F.col("area") - F.col("size")).alias("distance"), F.col("area").alias("area"),
                  x["property_id"].alias("id"), x["price"].alias("price"))))).alias("all"))
              .withColumn("best", F.slice(F.array_sort("all"), 1, n)).drop("all"))
    prices = F.array_sort(F.transform("best", lambda x: x["price"].cast("double")))
    middle = F.size("best") + 1
    median = (F.get(prices, F.floor(middle / 2).cast("int") - 1)
              + F.get(prices, F.ceil(middle / 2).cast("int") - 1)) / 2
    return (requests.select(id_col, *same, size).join(ranked, [*same, "size"], "left")
            .select(id_col, F.coalesce(F.size("best"), F.lit(0)).alias("_size"), "best",
                    median.alias("median_price"))
            .select(id_col, F.greatest("_size", F.lit(0)).cast("int").alias("comparables"),
                    F.coalesce(F.transform("best", lambda x: x["id"]),
                               F.array().cast("array<string>")).alias("comparable_ids"),
                    "median_price"))
