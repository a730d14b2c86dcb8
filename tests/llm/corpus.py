"""Small made-up texts for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, pick string, quality string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abdeginorstu") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def frame(spark, texts: list[str | None]):
    """Documents with ids from 0 and two extra columns whose names the library uses itself."""
    rows = [(k, text, f"s{k % 3}" if k % 7 else None, "x", None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
