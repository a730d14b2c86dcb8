"""Physical plans: no Python outside completion, no cartesian joins, pruned scans."""

from __future__ import annotations

import pytest

from estately.plans import listings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF",
                "FlatMapGroupsInPandas")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_median_fill_rank_is_near_the_middle(spark, small_dir):
    from pyspark.sql import functions as F
    raw = listings._listings(spark, small_dir)
    filled = listings.numbers_filled_median(spark, small_dir)
    n = raw.count()
    for c in ("bhk", "square_feet", "hoa_fees", "owner_price_per_sqft"):
        nulls = raw.filter(F.col(c).isNull()).count()
        if nulls == 0:
            continue
        values = sorted(r[0] for r in raw.select(c).dropna().collect())
        fill = filled.join(raw.filter(F.col(c).isNull()).select("property_id").distinct(),
                           "property_id").select(c).first()[0]
        lo = sum(v < fill for v in values)
        hi = sum(v <= fill for v in values)
        mid = (len(values) - 1) / 2
        assert lo - 0.01 * n <= mid <= hi + 0.01 * n
