"""Secrets in documents, with a ledger of what has been scanned.

Every text is addressed by its SHA-256 digest. The ledger holds one row per digest and rule
version with the spans found, so a text is scanned once for each version of a rule, in however
many rows and later deliveries it appears; findings are joined back to all rows that hold it.

Only DataFrame functions are used, so all work stays in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.tables import written
from estately.plans.common import load
from estately.session import new_run_dir
from estately.sources.tables import read_or_empty


@dataclass(frozen=True)
class Rule:
    """A pattern for a kind of secret. ``group`` must have ``least`` characters or more.

    ``hint`` is a cheap pattern that every text with a match contains. Raise ``version`` when
    the rule changes, and known texts are scanned for it again.
    """

    kind: str
    pattern: str
    least: int
    hint: str
    group: int = 0
    version: int = 1


#: In the order in which spans with one start are listed.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 6, r"(?i)passw|secret|token|api_?key", 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20, "AKIA"),
    Rule("hex", r"[0-9a-f]+", 24, "[0-9a-f]{24}"),
)
RULES = (*BASE_RULES, Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1, "PRIVATE KEY-----"))

LEDGER = "blob string, kind string, version int, spans array<struct<start: int, end: int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end of the rule's matches, in characters, end exclusive.

    The pieces between matches and the matches themselves alternate, so positions follow from
    their lengths.
    """
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
    rows = F.arrays_zip(between.alias("gap"), matches.alias("size"), sizes.alias("group"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(state: Column, row: Column) -> Column:
        begin = state["at"] + row["gap"]
        end = begin + F.coalesce(row["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(row["group"] >= rule.least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(rows, start, add, lambda state: state["spans"])
    return F.when(text.rlike(rule.hint), found).otherwise(start["spans"])


def scan(docs: DataFrame, ledger: str, doc_id: str = "doc_id", text: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a column ``blob``, the digest of ``text``, after bringing the ledger
    table at path ``ledger`` up to date for them. A null text is an empty one, and a column
    that is already named ``blob`` is replaced.

    Of several rows with one text, that with the least ``doc_id`` is scanned; rows equal in both
    are scanned each, and their spans count once.
    """
    spark = docs.sparkSession
    texts = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("blob", F.sha2(texts, 256))
    known = read_or_empty(spark, ledger, LEDGER)
    row = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    blobs = written(docs.groupBy("blob").agg(F.min(row).alias("row")), "blobs")
    due = None
    for rule in rules:
        seen = known.where((F.col("kind") == rule.kind) & (F.col("version") == rule.version))
        new = blobs.join(seen, "blob", "left_anti").withColumn("kind", F.lit(rule.kind))
        due = new if due is None else due.union(new)
    due = written(due.groupBy("blob", "row").agg(F.collect_set("kind").alias("due")), "due")
    if not due.isEmpty():
        one = docs.select("blob", row.alias("row"), texts.alias("text")).join(due, ["row", "blob"])
        entry = [F.when(F.array_contains("due", rule.kind), F.struct(
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
            _spans(F.col("text"), rule).alias("spans"))) for rule in rules]
        (one.select("blob", F.explode(F.filter(F.array(*entry), lambda x: x.isNotNull())).alias("e"))
         .select("blob", "e.*").write.mode("append").parquet(ledger))
    return docs


def findings(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` from ``scan`` with ``found``: an array of (start, place of the rule, kind, end)
    in that order, empty for clean texts. A column that is already named ``found`` is replaced."""
    known = read_or_empty(docs.sparkSession, ledger, LEDGER)
    current = F.create_map(*(x for k, r in enumerate(rules) for x in
                             (F.lit(f"{r.kind}:{r.version}"), F.lit(k))))
    place = F.try_element_at(current, F.concat_ws(":", "kind", "version"))
    spans = (known.withColumn("place", place).where("place is not null and size(spans) > 0")
             .select("blob", F.explode("spans").alias("s"), "place", "kind")
             .groupBy("blob").agg(F.array_sort(F.collect_set(
                 F.struct("s.start", "place", "kind", "s.end"))).alias("found")))
    none = F.array().cast("array<struct<start: int, place: int, kind: string, end: int>>")
    return docs.drop("found").join(spans, "blob", "left").withColumn("found", F.coalesce("found", none))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    ledger = new_run_dir(spark, "secrets")
    docs = scan(load(spark, data_dir, "documents"), ledger).select("doc_id", "blob")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = F.col("found")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(found, lambda s: s["place"] < len(BASE_RULES))
    return findings(docs, ledger).select(
        "doc_id", *(count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(found).alias("spans"))
