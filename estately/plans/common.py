"""Shared helpers of the job entry points: loading the named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per key of a table whose rows equal in ``key`` are whole copies.

    Copies are identical, so which one survives does not matter; the
    aggregation is partial per partition before the shuffle on the key.
    """
    return df.dropDuplicates([key])


def whole_rows_by(df: DataFrame, key: str) -> DataFrame:
    """What ``distinct_by`` gives, for readers of all columns.

    Each row is kept as one value, which takes half the time of keeping every column by itself.
    Columns that aren't read are not left out, though.
    """
    rest = F.struct(*[c for c in df.columns if c != key])
    return df.groupBy(key).agg(F.first(rest).alias("_row")).select(
        *[F.col(c if c == key else f"_row.{c}") for c in df.columns])


def sql_list(values) -> str:
    """A SQL list literal of strings, quotes escaped."""
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)
