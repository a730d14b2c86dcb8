"""Mix sources to target weights by capped water-filling.

Every source gets a share of the words in proportion to its weight, but no more than a fixed
number of passes over its documents. What a source can't take is shared by the others until
nobody is above its limit. A source's documents are then repeated whole as often as its target
allows, and a seeded random part of them once more; at most one document is cut, so that the
source meets its target to the word.

The running sums this needs are taken over many small hashed buckets of each source, so a
source that holds most rows is still spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.llm.tables import written
from estately.plans.common import load

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
BUCKETS = 4096
SEED = 11

WORD = r"[^\x20\x09-\x0D]+"


def numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with a column ``number``: 0 for the least source by code point, null last.

    Rows are dealt out in ranges and numbered inside them, so no task sees all sources.
    """
    by = F.col("source").asc_nulls_last()
    ranges = written(sources.repartitionByRange(by).withColumn("range", F.spark_partition_id()),
                     "sources")
    before = (ranges.groupBy("range").count()
              .select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count"))
                      .alias("before")))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(by))
    return (ranges.withColumn("inside", inside).join(before, "range")
            .withColumn("number", F.col("inside") - 1 + F.col("before"))
            .drop("range", "inside", "before"))


def fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with its ``target`` words.

    All targets add up to all words, and none is over ``max_epochs`` times its source's size.
    The level, words for each unit of weight, rises as full sources hand on their excess.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        total, taken, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)),
            F.sum(F.when(~full, F.col("weight")))).first()
        risen = (total - (taken or 0.0)) / weight if weight else level
        if risen <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level = risen


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: Column | None = None, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: what the mix takes of it.

    Columns: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (its source's words in
    the mix), ``taken`` (words the mix takes of it, repeats counted) and ``pick``, a seeded
    hash of id and text that orders the documents of a source. ``weights`` is a column over
    ``source`` and ``number``, the place of the source in code-point order; by default 1, 2
    and 3 take turns. Null is a source of its own. Null and wordless texts have size 0.
    """
    if weights is None:
        weights = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                               (F.col("number") % len(WEIGHTS) + 1).cast("int"))
    sizes = written(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("pick")), "sizes")
    sources = numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = fill(written(sources.withColumn("weight", weights.cast("double")), "weights"),
                   max_epochs)
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("whole", whole)
               .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
               .select(F.col("source").alias("s"), "source_size", "target", "whole", "rest"))

    bucket = F.pmod("pick", F.lit(BUCKETS))
    sums = (sizes.groupBy(F.col("source").alias("b_source"), bucket.alias("b")).agg(F.sum("size").alias("n"))
            .withColumn("before", F.sum("n").over(Window.partitionBy("b_source").orderBy("b")) - F.col("n")))
    sums = sums.join(targets, F.col("b_source").eqNullSafe(F.col("s"))).drop("s", "n")
    inside = (Window.partitionBy("source", "bucket").orderBy("pick", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.col("rest") - F.col("before") - F.col("inside") + F.col("size")
    return (sizes.withColumn("bucket", bucket).withColumn("inside", F.sum("size").over(inside))
            .join(sums, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("bucket") == F.col("b")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("whole") * F.col("size")
                     + F.greatest(F.lit(0), F.least("size", left))).cast("long").alias("taken"), "pick"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    source: str = "source", seed: int = SEED) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged.

    The one document of a source that is taken in part appears with its first words only. Rows
    equal in id and text share what the mix takes of them.
    """
    taken = (mix(docs, doc_id, text, source, seed=seed).where("taken > 0").groupBy("pick")
             .agg((F.sum("taken") / F.count("*")).cast("long").alias("taken"),
                  F.first("size").alias("size")))
    rows = docs.select(F.struct("*").alias("row"),
                       F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("pick"))
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    words = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    parts = F.split(F.col("row")[text], r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    head = F.array_join(F.slice(parts, F.lit(1), words.cast("int")), "")
    return (rows.join(taken, "pick")
            .select("row", "taken", "size", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
            .select(F.col("row").withField(text, F.when(words >= F.col("size"), F.col("row")[text])
                                           .otherwise(head)).alias("row"))
            .select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix of all documents takes of each."""
    return mix(load(spark, data_dir, "documents")).drop("pick")
