"""A listing store that submission batches append to, replay-safely.

Layout: batch ``n`` of the table ``<root>/rows`` holds the listing rows that it
appended. The listings the store starts from are either referenced (the URI
of an existing Parquet table, kept in ``<root>/_base`` and never copied or
written) or copied in as batch -1. Rows appended from submissions
keep their ``submission_id`` and ``submitted_at``. Batch ``n`` is decided
against batches below ``n`` only, and a second run of it takes the place of
the first (rows, statuses, rejects), so a batch run twice, after a failure or
a stream restart, appends once. ``<root>/submissions`` keeps each batch as it came. Two small tables beside the rows spare a batch from reading all
of them: ``<root>/identities``, in folders by a hash of the identity, of which a batch reads
those that its submissions fall into, and ``<root>/ids-<width>``, the ids of that form in use. ``<root>/_last`` names the last finished batch, and
``next_batch`` the number for new submissions: an unfinished batch is repeated
under its own number. The store assumes one writer at a time.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately import schema as S
from estately.operators import ingest as I
from estately.sources import versioned as VT

INITIAL_BATCH = -1
STORE_FIELDS = S.LISTING_FIELDS + [("submission_id", T.LongType()),
                                   ("submitted_at", T.TimestampType())]
STORE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STORE_FIELDS])
STORE_COLUMNS = [n for n, _ in STORE_FIELDS]


def _dir(root: str, part: str) -> str:
    return f"{root.rstrip('/')}/{part}"


def create_store(spark: SparkSession, root: str, listings: DataFrame | str) -> None:
    """Start a store from existing listings: a table URI is referenced, a DataFrame copied."""
    if isinstance(listings, str):
        VT.write_text(spark, _dir(root, "_base"), listings)
        return
    seeded = I.append_listings(listings.select(*S.LISTING_COLUMNS),
                               spark.createDataFrame([], STORE_SCHEMA))
    VT.write_batch(seeded.select(*STORE_COLUMNS), _dir(root, "rows"), INITIAL_BATCH)


def store_exists(spark: SparkSession, root: str) -> bool:
    """Whether a store was started at ``root`` (base reference or any rows)."""
    return (VT.read_text(spark, _dir(root, "_base")) is not None
            or read_store(spark, root).limit(1).count() > 0)


def next_batch(spark: SparkSession, root: str) -> int:
    """The number for the next batch of submissions, above those of all finished ones."""
    return int(VT.read_text(spark, _dir(root, "_last")) or INITIAL_BATCH) + 1


def read_store(spark: SparkSession, root: str, before_batch: int | None = None,
               with_batch: bool = False) -> DataFrame:
    """Rows of the store, optionally only those of batches before ``before_batch``."""
    df = VT.read_batches(spark, _dir(root, "rows"), STORE_SCHEMA, before_batch)
    base = VT.read_text(spark, _dir(root, "_base"))
    if base:
        listed = spark.read.parquet(base).select(
            *S.LISTING_COLUMNS, F.lit(None).cast("long").alias("submission_id"),
            F.lit(None).cast("timestamp").alias("submitted_at"),
            F.lit(INITIAL_BATCH).cast("long").alias("batch"))
        df = listed.unionByName(df)
    return df if with_batch else df.drop("batch")


FIRST_DAY = datetime.date(1970, 1, 1)


def day_of(batch: int) -> datetime.date | None:
    """The day of a version of a store with one batch a day, numbered from ``FIRST_DAY``.

    The version that holds only the listings the store started from has none.
    """
    return None if batch == INITIAL_BATCH else FIRST_DAY + datetime.timedelta(batch)


def append_days(rows: DataFrame, root: str) -> None:
    """Append store rows as one batch for each UTC day of ``submitted_at``.

    Rows from before ``FIRST_DAY`` or without a time go into the batch of that day.
    """
    day = F.greatest(F.lit(0), F.floor(F.unix_timestamp("submitted_at") / 86400)).cast("long")
    VT.write_batches(rows.select(*STORE_COLUMNS, day.alias("batch")), _dir(root, "rows"))


def compact(spark: SparkSession, root: str, keep: int = 30) -> None:
    """Merge the small batches of the store's rows and expire all but the newest ``keep`` versions."""
    VT.merge_batches(spark, _dir(root, "rows"), STORE_SCHEMA, keep)


def versions(spark: SparkSession, root: str) -> list[int]:
    """The store's readable versions: the listings it started from, then one for each batch."""
    return VT.versions(spark, _dir(root, "rows"), INITIAL_BATCH)


def version_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and summed asking rates of every readable version of a store with one batch a day.

    The store is read once: each batch is summed up, and its sums count for all later versions.
    """
    kept = versions(spark, root)
    known = spark.createDataFrame([(v, day_of(v)) for v in kept], "version long, version_date date")
    later = F.filter(F.array(*map(F.lit, kept)).cast("array<long>"), lambda v: v >= F.col("batch"))
    totals = (read_store(spark, root, with_batch=True).groupBy("batch")
              .agg(F.count("*").alias("rows"), F.sum("owner_price_per_sqft").alias("price"))
              .select(F.explode(later).alias("version"), "rows", "price")
              .groupBy("version").agg(F.sum("rows").alias("rows"), F.sum("price").alias("price")))
    return known.join(totals, "version", "left").select(
        "version_date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.col("price").cast("long").alias("price_sum"))


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The store as it was after batch ``version``; an expired version raises ``LookupError``."""
    if version not in versions(spark, root):
        raise LookupError(f"version {version} of {root} has expired or never was")
    return read_store(spark, root, before_batch=version + 1)


def row_files(root: str) -> str:
    """A pattern of the folders that appended rows land in, for reading them as a stream.

    A batch that was run twice leaves its rows twice there, equal in ``submission_id``.
    """
    return f"{_dir(root, 'rows')}/batch=*/attempt=*"


STATUS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("property_id", T.StringType())])


def read_statuses(spark: SparkSession, root: str, before_batch: int | None = None
                  ) -> DataFrame:
    """Status, reasons and id of every submission decided so far."""
    return VT.read_batches(spark, _dir(root, "status"), STATUS_SCHEMA, before_batch).drop("batch")


def read_rejects(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Submissions that were not accepted, in their own ``schema``, with status and reasons."""
    fields = [*schema.fields, STATUS_SCHEMA["status"], STATUS_SCHEMA["reasons"]]
    return VT.read_batches(spark, _dir(root, "rejects"), T.StructType(fields)).drop("batch")


#: Stored identities in one folder, about, and the most folders.
BUCKET_ROWS = 100_000
MAX_BUCKETS = 4096
_IDENTITIES = T.StructType([
    T.StructField("identity", T.StringType()), T.StructField("property_id", T.StringType()),
    T.StructField("submission_id", T.LongType()), T.StructField("bucket", T.IntegerType())])
_IDS = T.StructType([T.StructField("property_id", T.StringType())])


def _write_identities(spark: SparkSession, root: str, rows: DataFrame, batch: int, buckets: int) -> None:
    """Add the identities of one batch of store rows, each once, in a file for each folder."""
    known = (I.identities(rows, F.col("submission_id")).groupBy("identity")
             .agg(F.min("property_id").alias("property_id"), F.min("submission_id").alias("submission_id"))
             .withColumn("bucket", F.pmod(F.xxhash64("identity"), F.lit(buckets)).cast("int")))
    VT.write_batch(known.repartition("bucket"), _dir(root, "identities"), batch, partition_by="bucket")


def _buckets(spark: SparkSession, root: str) -> int:
    """The number of folders of identities; the first call writes those of the initial rows."""
    known = VT.read_text(spark, _dir(root, "_buckets"))
    if known is None:
        initial = read_store(spark, root, before_batch=INITIAL_BATCH + 1)
        known = min(MAX_BUCKETS, 16 + initial.count() // BUCKET_ROWS)
        _write_identities(spark, root, initial, INITIAL_BATCH, known)
        VT.write_text(spark, _dir(root, "_buckets"), str(known))
    return int(known)


def known_identities(spark: SparkSession, subs: DataFrame, root: str, before_batch: int) -> DataFrame:
    """Stored identities in the folders that those of ``subs`` fall into."""
    bucket = F.pmod(F.xxhash64("identity"), F.lit(_buckets(spark, root))).cast("int")
    hit = I.identities(subs.withColumn("property_id", F.lit(None))).select(bucket.alias("b")).distinct()
    hit = [row.b for row in hit.collect()]
    known = VT.read_batches(spark, _dir(root, "identities"), _IDENTITIES, before_batch)
    return known.filter(F.col("bucket").isin(hit)).drop("bucket", "batch")


def _ids_in_use(spark: SparkSession, root: str, width: int, before_batch: int) -> DataFrame:
    """Ids of the form that ``assign_ids`` gives, upper-cased; the first call collects them."""
    table, marker = _dir(root, f"ids-{width}"), _dir(root, f"_ids-{width}")
    if VT.read_text(spark, marker) is None:
        used = F.upper("property_id")
        initial = read_store(spark, root, before_batch=before_batch).select(used.alias("property_id"))
        VT.write_batch(initial.filter(F.length("property_id") == len(S.PROPERTY_ID_PREFIX) + width)
                       .distinct(), table, INITIAL_BATCH)
        VT.write_text(spark, marker, "complete")
    return VT.read_batches(spark, table, _IDS, before_batch).drop("batch")


def ingest_batch(spark: SparkSession, subs: DataFrame, root: str, batch: int,
                 order: list[str] = ("submitted_at", "submission_id"),
                 id_width: int = 6) -> DataFrame:
    """Validate, deduplicate, give ids to and append one batch of distinct submissions.

    Returns ``submission_id, status, reasons, property_id`` read back from the
    batch's stored status partition. The submissions are stored first, as each step reads them
    and ``subs`` may be costly to compute.
    """
    subs = VT.write_batch(subs, _dir(root, "submissions"), batch)
    statuses = I.submission_statuses(subs, known_identities(spark, subs, root, batch), list(order))
    statuses = VT.write_batch(statuses, _dir(root, "decided"), batch)
    accepted = subs.join(statuses.filter(F.col("status") == "accepted")
                         .select("submission_id"), "submission_id", "left_semi")
    conformed = I.conform_submissions(accepted).drop("property_id")
    content = [c for c in S.LISTING_COLUMNS if c != "property_id"]
    ids = I.assign_ids(conformed, _ids_in_use(spark, root, id_width, batch), content_cols=content,
                       width=id_width)
    rows = conformed.join(ids, "submission_id", "inner")
    rows = VT.write_batch(rows.select(*STORE_COLUMNS), _dir(root, "rows"), batch)
    _write_identities(spark, root, rows, batch, _buckets(spark, root))
    VT.write_batch(ids.select("property_id"), _dir(root, f"ids-{id_width}"), batch)
    out = statuses.join(ids, "submission_id", "left").select(
        "submission_id", "status", "reasons", "property_id")
    out = VT.write_batch(out, _dir(root, "status"), batch)
    rejects = subs.join(statuses.filter(F.col("status") != "accepted"), "submission_id", "inner")
    VT.write_batch(rejects, _dir(root, "rejects"), batch)
    VT.write_text(spark, _dir(root, "_last"), str(max(batch, next_batch(spark, root) - 1)))
    return out
