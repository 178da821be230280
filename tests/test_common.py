"""Block-wise ranking helpers against brute force on generated values."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargeflow.plans.common import running_sum, values_at_positions

# Made-up (group, value) pairs: negatives, repeats, block edges and one dominant group.
PAIRS = st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b", "c"]),
                           st.integers(min_value=-2500, max_value=2500)), min_size=1, max_size=200)


@settings(max_examples=15, deadline=None)
@given(PAIRS)
def test_values_at_positions_match_sorting(spark, pairs):
    df = spark.createDataFrame(pairs, "g string, v bigint")
    got = {r["g"]: (r["n"], r["med"], r["p95"]) for r in values_at_positions(
        df, ["g"], "v", {"med": (1, 2), "p95": (19, 20)}, block_width=100).collect()}
    want = {}
    for g in {p[0] for p in pairs}:
        vals = sorted(v for k, v in pairs if k == g)
        n = len(vals)
        want[g] = (n, vals[math.ceil(n / 2) - 1], vals[-(-19 * n // 20) - 1])
    assert got == want


def test_running_sum_over_blocks(spark):
    rows = [(f"2026010{d}{h:02d}", float(d * 100 + h)) for d in range(1, 4) for h in range(0, 24, 5)]
    df = spark.createDataFrame(rows, "hour string, amount double")
    out = running_sum(df, "hour", ["amount"], F.substring("hour", 1, 8)).orderBy("hour").collect()
    total = 0.0
    for r, (_, a) in zip(out, sorted(rows)):
        total += a
        assert math.isclose(r["running_amount"], total)
