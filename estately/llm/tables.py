"""Helpers for jobs of several steps: written intermediate tables and row order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estately.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder, and read from there.

    This cuts the lineage: what follows re-reads the table instead of repeating the work,
    also after executors are lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
