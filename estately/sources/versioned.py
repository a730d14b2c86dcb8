"""Tables replaced atomically: each write is a new version folder, published by a marker.

A write lands in ``<root>/v=<version>/``; only when it is complete is an
empty marker ``<root>/_versions/<version>`` created. Readers take the newest
marker, so they see the previous version until the new one is whole, and a
failed run leaves no marker. Old versions stay until a retention job removes
them.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.session import small_methods


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(spark: SparkSession, root: str, write: "callable[[str], None]") -> str:
    """Run ``write(folder)`` for a fresh version folder, then publish it; returns its path."""
    version = new_version()
    folder = f"{root.rstrip('/')}/v={version}"
    write(folder)
    fs, marker = _fs(spark, f"{root.rstrip('/')}/_versions/{version}")
    fs.create(marker, False).close()
    return folder


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version, or None when there is none."""
    fs, d = _fs(spark, f"{root.rstrip('/')}/_versions")
    if not fs.exists(d):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(d))
    return f"{root.rstrip('/')}/v={names[-1]}" if names else None


#: Folders of a partitioned table that one task writes side by side.
OPEN_FOLDERS = 8


@contextmanager
def side_by_side(spark: SparkSession, folders: int = OPEN_FOLDERS) -> Iterator[None]:
    """Let tasks write up to ``folders`` partition folders at a time.

    Otherwise Spark sorts all rows of a task by folder first, and wide rows spill to disk.
    A task that meets more folders sorts the rest of its rows.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, folders)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the new current version of the table at ``root``."""
    def write(folder: str) -> None:
        w: DataFrameWriter = df.write.mode("errorifexists").format(fmt).options(**options)
        if partition_by:
            w = w.partitionBy(*partition_by)
        with side_by_side(df.sparkSession):
            w.save(folder)
    return write_version(df.sparkSession, root, write)


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None,
                 fmt: str = "parquet", **options) -> DataFrame:
    """The current version of the table at ``root``."""
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no published version under {root}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)


def write_batch(df: DataFrame, root: str, batch: int, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as batch ``batch`` of the table at ``root``, and read it back.

    A batch that is run again, after a failure or a restart, takes the place of its earlier
    attempt. Nothing is deleted: each attempt has a folder of its own, and a marker that names
    it is created when it is complete.
    """
    spark, attempt = df.sparkSession, new_version()
    folder = f"{root.rstrip('/')}/batch={batch}/attempt={attempt}"
    with small_methods(spark):
        df.write.parquet(folder, partitionBy=partition_by)
    fs, marker = _fs(spark, f"{root.rstrip('/')}/_batches/{batch}.{attempt}")
    fs.create(marker, False).close()
    return spark.read.schema(df.schema).parquet(folder)


def _attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """The last complete attempt of each batch."""
    fs, d = _fs(spark, f"{root.rstrip('/')}/_batches")
    names = sorted(s.getPath().getName() for s in fs.listStatus(d)) if fs.exists(d) else []
    return {int(batch): attempt for batch, attempt in (n.split(".") for n in names)}


def last_batch(spark: SparkSession, root: str) -> int | None:
    """The highest number of a complete batch, or None without any."""
    return max(_attempts(spark, root), default=None)


def write_batches(df: DataFrame, root: str) -> None:
    """Write a backlog: the rows of each number in the column ``batch`` as that batch, in one job."""
    spark, attempt = df.sparkSession, new_version()
    numbers = [row.batch for row in df.select("batch").distinct().orderBy("batch").collect()]
    (df.withColumn("attempt", F.lit(attempt)).repartition("batch", F.pmod(F.xxhash64(*df.columns), F.lit(4)))
     .write.mode("append").partitionBy("batch", "attempt").parquet(root))
    for number in numbers:
        fs, marker = _fs(spark, f"{root.rstrip('/')}/_batches/{number}.{attempt}")
        fs.create(marker, False).close()


def _merged(spark: SparkSession, root: str) -> dict:
    """What the last merge left: its parts by rising batches, the newest attempt that they
    hold, and the oldest batch that is still a version."""
    folder = current_version(spark, f"{root.rstrip('/')}/_merges")
    text = folder and read_text(spark, f"{folder}/parts.json")
    return json.loads(text) if text else {"parts": [], "newest": "", "oldest": None}


def _read_parts(spark: SparkSession, root: str, schema: T.StructType, parts: list[dict],
                single: dict[int, str]) -> DataFrame:
    """Rows and ``batch`` of merged parts and of single batches, which replace those in parts."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    df = None
    if parts:
        df = spark.read.schema(full).parquet(*(f"{root.rstrip('/')}/{p['folder']}" for p in parts))
        again = [b for b in single if b <= parts[-1]["last"]]
        df = df.filter(~F.col("batch").isin(again)) if again else df
    if single:
        folders = [f"{root.rstrip('/')}/batch={b}/attempt={a}" for b, a in single.items()]
        rows = spark.read.schema(schema).option("basePath", root).parquet(*folders)
        rows = rows.select(*schema.names, rows.batch.cast("long").alias("batch"))
        df = rows if df is None else df.unionByName(rows)
    return spark.createDataFrame([], full) if df is None else df


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None
                 ) -> DataFrame:
    """Rows of all complete batches, or of those below ``before``, and their ``batch``."""
    merged = _merged(spark, root)
    single = {b: a for b, a in _attempts(spark, root).items()
              if a > merged["newest"] and (before is None or b < before)}
    parts = [p for p in merged["parts"] if before is None or p["first"] < before]
    df = _read_parts(spark, root, schema, parts, single)
    return df if before is None or not parts else df.filter(F.col("batch") < before)


#: Bytes of a merged file, about.
FILE_BYTES = 256 << 20


def merge_batches(spark: SparkSession, root: str, schema: T.StructType, keep: int | None = None,
                  file_bytes: int = FILE_BYTES) -> None:
    """Merge small batches of the table at ``root`` into few files and expire old versions.

    Merged rows keep their batch number, so any version that is kept can be read from the same
    files. A merge takes the batches written since the last one and those older parts that are
    at most twice as large as what is merged so far: the number of parts grows with the
    logarithm of the table's size, and so does how often a row is written again. With ``keep``,
    versions before the newest ``keep`` batches expire.

    The result is published by one marker at the end. A merge that breaks off changes nothing,
    and readers that began earlier go on with the files they know, as none is deleted.
    ``replaced_folders`` lists those that a later clean-up of the storage may remove.
    """
    root = root.rstrip("/")
    merged, attempts = _merged(spark, root), _attempts(spark, root)
    single = {b: a for b, a in attempts.items() if a > merged["newest"]}
    expired = [merged["oldest"]] if merged["oldest"] is not None else []
    oldest = max(expired + (sorted(attempts)[-keep:-keep + 1 or None] if keep else []), default=None)
    parts = list(merged["parts"])
    if single:
        size = sum(_bytes(spark, f"{root}/batch={b}/attempt={a}") for b, a in single.items())
        taken = []
        while parts and (parts[-1]["last"] >= min(single) or parts[-1]["bytes"] <= 2 * size):
            taken.insert(0, parts.pop())
            size += taken[0]["bytes"]
        folder = f"merged/{new_version()}"
        (_read_parts(spark, root, schema, taken, single).coalesce(max(1, math.ceil(size / file_bytes)))
         .write.parquet(f"{root}/{folder}"))
        numbers = [*single, *(p[end] for p in taken for end in ("first", "last"))]
        parts.append({"folder": folder, "first": min(numbers), "last": max(numbers),
                      "bytes": _bytes(spark, f"{root}/{folder}")})
    new = {"parts": parts, "newest": max([merged["newest"], *single.values()]), "oldest": oldest}
    if new != merged:
        write_version(spark, f"{root}/_merges",
                      lambda folder: write_text(spark, f"{folder}/parts.json", json.dumps(new)))


def _bytes(spark: SparkSession, folder: str) -> int:
    fs, p = _fs(spark, folder)
    return fs.getContentSummary(p).getLength()


def versions(spark: SparkSession, root: str, initial: int | None = None) -> list[int]:
    """The batches up to which the table can be read, without those that a merge has expired.

    ``initial`` numbers a version from before all batches.
    """
    oldest = _merged(spark, root)["oldest"]
    known = {*_attempts(spark, root), *([] if initial is None else [initial])}
    return [b for b in sorted(known) if oldest is None or b >= oldest]


def replaced_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders that no new reader of the table opens: merged batches, old parts and attempts.

    They may be removed once all readers that began before the last merge are done.
    """
    root = root.rstrip("/")
    merged = _merged(spark, root)
    used = {p["folder"] for p in merged["parts"]} | {
        f"batch={b}/attempt={a}" for b, a in _attempts(spark, root).items() if a > merged["newest"]}
    out = []
    for pattern in ("merged/*", "batch=*/attempt=*"):
        fs, p = _fs(spark, f"{root}/{pattern}")
        for status in fs.globStatus(p) or []:
            folder = "/".join(status.getPath().toString().split("/")[-pattern.count("/") - 1:])
            out += [folder] if folder not in used else []
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (a pointer or marker), replacing any old one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
