"""Reading and writing tables on any Hadoop-compatible URI."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, uri: str, fmt: str = "parquet",
               schema: T.StructType | str | None = None, **options) -> DataFrame:
    """Scan a table of the given format; a declared schema skips inference."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)


def _is_missing_path(err: AnalysisException) -> bool:
    cond = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    return cond == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_or_empty(spark: SparkSession, uri: str, schema: T.StructType | str,
                  fmt: str = "parquet", **options) -> DataFrame:
    """The columns of ``schema`` in a table, or zero rows when the path is missing or has no files.

    ``schema`` may be a DDL string. Any other failure propagates.
    """
    try:
        df = read_table(spark, uri, fmt, schema, **options)
        df.schema  # resolves the relation, so a missing path fails here
        return df
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def ensure_table(spark: SparkSession, uri: str, schema: T.StructType,
                 fmt: str = "parquet", **options) -> None:
    """Create an empty table with ``schema`` at ``uri`` unless something is there."""
    (spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").format(fmt)
     .options(**options).save(uri))


def from_records(spark: SparkSession, records: Iterable[Mapping], schema: T.StructType
                 ) -> DataFrame:
    """Rows from Python mappings, fields missing from a record as NULL."""
    names = schema.names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def write_table(df: DataFrame, uri: str, fmt: str = "parquet", mode: str = "append",
                partition_by: list[str] | None = None, **options) -> None:
    """Write ``df``; CSV keeps values' leading and trailing spaces and a header."""
    if fmt == "csv":
        options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
                   "ignoreTrailingWhiteSpace": False, **options}
    writer = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(uri)
