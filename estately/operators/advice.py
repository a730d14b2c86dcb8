"""Prompts for language-model advice, and batch completion through a caller's client.

Prompts are built with Spark's string functions. Completion is the one place
Python runs on the workers: ``mapInPandas`` builds one client per partition
from the caller's factory and sends each distinct prompt once; identical
prompts share the reply. Replies are stripped and written to a reply store, so
an answered prompt is not sent again, neither by later runs over the store nor
by reading a result twice. A failed call leaves the error text in ``error``,
affects only its own rows, and is tried again by the next run.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately import functions as EF
from estately.session import new_run_dir, ship_package
from estately.sources.tables import read_or_empty, read_table, write_table


class CompletionClient(Protocol):
    def complete(self, prompt: str, **params) -> str: ...


ClientFactory = Callable[[], CompletionClient]

VALUATION_PARAMS = {"max_tokens": 500, "temperature": 0.7}

RECOMMENDATION_HEAD = "A customer searched for a property and these listings matched:\n\n"
RECOMMENDATION_ASK = ("\n\nRecommend the best listing for the customer. Give the reasons for "
                      "the pick, any concerns, advice for negotiating, and final checks before "
                      "deciding.")


def field_lines(cols: list[str]) -> Column:
    """'column: value' lines in the given order, NULL shown as 'None'."""
    return F.concat_ws("\n", *[F.concat(F.lit(f"{c}: "), EF.value_text(c)) for c in cols])


def valuation_prompt(fields: Column, amount: Column, mode: Column) -> Column:
    """Ask whether an owner could raise the price, given the property and its valuation."""
    value_line = F.when(mode == "sale", F.concat(F.lit("Predicted price per square foot: "),
                                                 EF.format_money(amount)))\
        .otherwise(F.concat(F.lit("Estimated monthly rent: "), EF.format_money(amount)))
    return F.concat(
        F.lit("An owner described this property:\n"), fields,
        F.lit("\n\n"), value_line,
        F.lit("\n\nGiven current market conditions, could the owner raise the price? If so, "
              "suggest a figure and explain the expected gain; if not, explain why."))


def recommendation_prompts(requests: DataFrame, shortlisted: DataFrame,
                           id_col: str = "request_id", text_col: str = "description"
                           ) -> DataFrame:
    """One prompt per request presenting its shortlisted listings in rank order.

    ``shortlisted`` has ``id_col``, ``rank`` and ``text_col`` with at most a
    handful of rows per request, so gathering them per request is bounded.
    Requests without matches get no prompt (NULL) and 0 listings.
    """
    per = shortlisted.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("rank", text_col))).alias("_items"))
    body = F.array_join(F.transform("_items", lambda x: F.concat(
        F.lit("Listing "), x["rank"].cast("string"), F.lit(":\n"), x[text_col])), "\n\n")
    prompt = F.concat(F.lit(RECOMMENDATION_HEAD), body, F.lit(RECOMMENDATION_ASK))
    ids = requests.select(id_col).distinct()
    out = ids.join(per, id_col, "left")
    n = F.coalesce(F.size("_items"), F.lit(0))
    n = F.when(F.col("_items").isNull(), 0).otherwise(n).cast("int")
    return out.select(id_col, n.alias("listings_in_prompt"),
                      F.when(n > 0, prompt).alias("prompt"))


#: Most calls that run at the same time unless the caller says otherwise.
CONCURRENT_CALLS = 16
#: Calls whose replies are committed together: the most that a broken run can lose.
WAVE_CALLS = 2048

_CALLS = T.StructType([T.StructField("key", T.StringType()),
                       T.StructField("response", T.StringType()),
                       T.StructField("error", T.StringType()),
                       T.StructField("called_at", T.TimestampType())])


def _call_partition(factory: ClientFactory, params: dict):
    def run(batches):
        import pandas as pd
        client = None
        for pdf in batches:
            calls = []
            for key, prompt in zip(pdf["key"], pdf["prompt"]):
                reply = error = None
                try:
                    if client is None:
                        client = factory()
                    reply = client.complete(prompt, **params)
                    reply = None if reply is None else str(reply).strip()
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
                calls.append((key, reply, error, pd.Timestamp.now("UTC")))
            yield pd.DataFrame(calls, columns=_CALLS.names)
    return run


def _waves(waiting: DataFrame, wave_calls: int) -> list[list[str]]:
    """The names of the table's files in groups of at most ``wave_calls`` rows, as each file has."""
    sizes = waiting.groupBy(F.col("_metadata.file_name").alias("name")).agg(F.count("*").alias("rows"))
    waves, room = [], 0
    for file in sizes.orderBy(F.desc("rows"), "name").collect():
        if file.rows > room:
            waves.append([])
            room = wave_calls
        waves[-1].append(file.name)
        room -= file.rows
    return waves


def complete(df: DataFrame, prompt_col: str, client_factory: ClientFactory,
             partitions: int = CONCURRENT_CALLS, store: str | None = None,
             wave_calls: int = WAVE_CALLS, **params) -> DataFrame:
    """Add ``response``, ``error`` and ``calls`` for the prompt in ``prompt_col`` of every row.

    The table at path ``store`` keeps one row per call, under a digest of prompt and
    ``params``. Distinct prompts without a reply there are sent once, now, in ``partitions``
    tasks (the bound on concurrent calls); the result only reads the table. Without a path the
    replies go to a new folder. ``calls`` counts how often the prompt was sent so far; rows
    without a prompt have 0 and neither reply nor error.

    Prompts are sent in waves of at most ``wave_calls``, each from files of its own, and the
    replies of a wave are stored before the next one starts. A run that breaks off loses the replies of its last wave only;
    the next run sends those prompts again. If an executor is lost, the prompts of its
    unfinished tasks are sent again.
    """
    spark = df.sparkSession
    ship_package(spark)
    store = store or new_run_dir(spark, "replies")
    settings = json.dumps(params, sort_keys=True, default=str)
    keyed = df.withColumn("_key", F.sha2(F.concat(F.lit(settings + "\n"), F.col(prompt_col)), 256))
    answered = read_or_empty(spark, store, _CALLS).filter("error is null").select("key")
    due = (keyed.filter(F.col(prompt_col).isNotNull())
           .select(F.col("_key").alias("key"), F.col(prompt_col).alias("prompt"))
           .distinct()  # hashed; with dropDuplicates every copy of a prompt would be sorted
           .join(answered, "key", "left_anti"))
    waiting = new_run_dir(spark, "waiting-prompts")  # so that no wave finds them anew
    write_table(due, waiting, maxRecordsPerFile=wave_calls)
    for files in _waves(read_table(spark, waiting, schema=due.schema), wave_calls):
        calls = (spark.read.schema(due.schema).parquet(*[f"{waiting}/{name}" for name in files])
                 .repartition(partitions, "key")
                 .mapInPandas(_call_partition(client_factory, dict(params)), _CALLS))
        write_table(calls, store)
    replied = F.col("error").isNull()
    calls = (read_or_empty(spark, store, _CALLS).groupBy(F.col("key").alias("_key"))
             .agg(F.max("response").alias("response"),
                  F.when(~F.bool_or(replied), F.max_by("error", "called_at")).alias("error"),
                  F.count("*").cast("int").alias("calls")))
    return (keyed.join(calls, "_key", "left").drop("_key")
            .withColumn("calls", F.coalesce("calls", F.lit(0))))


class DryRunClient:
    """A client that calls no model: it answers with a short receipt of the prompt.

    Use it to rehearse a batch (row counts, deduplication, error handling)
    before paying for real calls; the receipt names the prompt's digest and
    size so results can be traced.
    """

    def complete(self, prompt: str, **params) -> str:
        digest = hashlib.sha256(prompt.encode("utf-8")).hexdigest()[:12]
        lines = prompt.count("\n") + 1
        return f"  dry run {digest}: {lines} lines, {len(prompt)} characters, {params}  "


def dry_run_client() -> DryRunClient:
    return DryRunClient()


class DigestClient:
    """A client that calls no model: it answers with the SHA-256 of the prompt.

    Calls for prompts whose digest starts with ``failing`` fail, to rehearse a partial outage.
    """

    def __init__(self, failing: str | None = None):
        self.failing = failing

    def complete(self, prompt: str, **params) -> str:
        digest = hashlib.sha256(prompt.encode("utf-8")).hexdigest()
        if self.failing is not None and digest.startswith(self.failing):
            raise ConnectionError("the rehearsed outage")
        return f"\n{digest}\n"
