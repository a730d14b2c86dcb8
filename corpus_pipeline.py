"""A training corpus from raw documents, in five stages.

Each stage takes what the one before it kept, and is written as Parquet before the next one
reads it, so a failed run can go on from the last finished stage: call ``run`` again with the
same ``work`` folder. The last stage returns the place of every document in the written token
shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estately.llm import decontaminate, mixing, near, repetition, tokens
from estately.plans.common import load
from estately.session import new_run_dir
from estately.sources import versioned


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return repetition.keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near.drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that every source has its target weight."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and list its documents in them."""
    return tokens.encode_and_read(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark leaks", remove_leaks),
    ("source mix", mix_sources),
    ("token shards", encode),
]


def run(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``.

    Stages that are complete in the folder ``work`` are read from there and not run again.
    """
    work = work or new_run_dir(spark, "corpus")
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = f"{work}/{name.replace(' ', '-')}"
        if versioned.current_version(spark, folder) is None:
            versioned.replace_table(stage(spark, docs, data_dir), folder)
        docs = versioned.read_current(spark, folder)
    return docs
