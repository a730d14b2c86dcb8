"""Texts rearranged for fill-in-the-middle training: a model sees both ends and writes the middle.

One full match of the pattern ``(.)*`` splits a text into code points: the match keeps where
every repetition of the group ended, which gives the number of units and the offsets of both
cuts at once. All random choices come from a digest of the document's id, so reruns agree.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.plans.common import load
from estately.session import ship_package

SEED = 1
#: Percent of the documents that are rearranged, and percent of those with the suffix first.
INFILL_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")

_UNITS = regex.compile(r"(.)*", regex.DOTALL)
#: Code points of one match, which takes about 110 bytes of memory for each.
_MATCHED = 1 << 18


def unit_ends(text: str) -> np.ndarray:
    """The offset after each unit of ``text``, with a zero in front.

    A text of over 262,144 code points is matched in stretches of that length.
    """
    ends = [np.zeros(1, np.int64)]
    for start in range(0, len(text), _MATCHED):
        match = _UNITS.fullmatch(text, start, min(start + _MATCHED, len(text)))
        ends.append(np.array(match.ends(1), np.int64))
    return np.concatenate(ends)


_PARTS = (T.StructType().add("n", "long").add("prefix", "string").add("middle", "string")
          .add("suffix", "string"))


@F.arrow_udf(_PARTS)
def _cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """The units of each text, and its three parts, cut after ``first`` and ``second`` modulo
    the number of possible places."""
    rows = []
    for text, *draws in zip(texts, first.to_pylist(), second.to_pylist()):
        text = text.as_py()
        ends = unit_ends(text)
        a, b = sorted(int(ends[draw % len(ends)]) for draw in draws)
        rows.append((len(ends) - 1, text[:a], text[a:b], text[b:]))
    columns = zip(*rows) if rows else [()] * len(_PARTS)
    return pa.StructArray.from_arrays(
        [pa.array(x, t) for x, t in zip(columns, [pa.int64(), *[pa.string()] * 3])], _PARTS.names)


def _draw(doc_id: Column, seed: int, k: int) -> Column:
    """The ``k``-th of the 32-bit numbers that belong to a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("long")


def _check(marks: tuple[str, str, str]) -> None:
    """Refuse marks that could form another mark together with the text beside them."""
    starts = {mark[:1] for mark in marks}
    if "" in starts or any(start in mark[1:] for mark in marks for start in starts) \
            or any(a.startswith(b) for k, a in enumerate(marks) for j, b in enumerate(marks) if j != k):
        raise ValueError(f"marks must not begin or go on like one another: {marks}")


def add_infill(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "infill",
               marks: tuple[str, str, str] = MARKS, seed: int = SEED) -> DataFrame:
    """Add a struct column ``into``: ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``n`` counts the code points of the text. ``form`` is 'psm' (prefix, suffix, middle), 'spm'
    (suffix first) or 'plain', which leaves the text as it is: a drawn part of the documents,
    empty texts and those that hold a mark. Lengths are null for plain texts. A null text
    counts as an empty one. Rows without an id share their draws, as do rows that repeat an
    id. Other columns are left alone; a column already named ``into`` is replaced.
    """
    _check(marks)
    ship_package(docs.sparkSession)
    whole, key, (p, s, m) = F.coalesce(F.col(text), F.lit("")), F.col(doc_id), map(F.lit, marks)
    marked = whole.contains(p) | whole.contains(s) | whole.contains(m)
    plain = (whole == "") | marked | (_draw(key, seed, 3) % 100 >= INFILL_PERCENT)
    form = (F.when(plain, "plain").when(_draw(key, seed, 4) % 100 < SUFFIX_FIRST_PERCENT, "spm")
            .otherwise("psm"))
    c = F.col(into)
    output = (F.when(c.form == "plain", F.concat(c.prefix, c.middle, c.suffix))
              .when(c.form == "psm", F.concat(p, c.prefix, s, c.suffix, m, c.middle))
              .otherwise(F.concat(s, c.suffix, p, c.prefix, m, c.middle)))
    length = lambda part: F.when(c.form != "plain", F.length(part).cast("long"))
    return (docs.withColumn(into, _cut(whole, _draw(key, seed, 1), _draw(key, seed, 2))
                            .withField("form", form))
            .withColumn(into, F.struct(
                c.n.alias("n"), c.form.alias("form"), length(c.prefix).alias("prefix_chars"),
                length(c.middle).alias("middle_chars"), output.alias("output"))))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an output in the given form."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def document_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged, with digests of the output and of the text rebuilt from it."""
    rows = add_infill(load(spark, data_dir, "documents").select("doc_id", "text"))
    c = F.col("infill")
    return rows.select("doc_id", c.n.alias("n"), c.form.alias("form"),
                       c.prefix_chars.alias("prefix_chars"), c.middle_chars.alias("middle_chars"),
                       F.sha2(c.output, 256).alias("output_sha256"),
                       F.sha2(restored(c.output, c.form), 256).alias("restored_sha256"))
