"""Reports without an exact answer, checked against brute force or their stated error bounds."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from chargeflow.plans import payments, recharge
from chargeflow.plans.inputs import Inputs
from chargeflow.sources.landed import ENVELOPE_SCHEMA
from chargeflow.streaming import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_duration_quantiles_within_rank_error(spark, data_dir):
    n = recharge.notification_table(spark, data_dir).where("duration_ms is not null").toPandas()
    by_prov = n.groupby("province").duration_ms.apply(sorted).to_dict()
    for r in recharge.approx_duration_quantiles(spark, data_dir).collect():
        values = by_prov[r["province"]]
        assert r["timed_count"] == len(values)
        for q, got in [(0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= 0.01 * len(values) + 1


def test_distinct_payers_within_five_percent(spark, data_dir):
    p = payments.payment_table(spark, data_dir).where("phone is not null").toPandas()
    exact = p.groupby("month").phone.nunique().to_dict()
    got = {r["month"]: r["approx_payers"] for r in payments.approx_distinct_payers_by_month(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_heavy_hitters_bounds(spark, data_dir):
    p = payments.payment_table(spark, data_dir).toPandas()
    total = len(p)
    counts = Counter(p.phone.dropna())
    got = {r["phone"]: r["approx_count"] for r in payments.approx_top_phones(spark, data_dir).collect()}
    assert {ph for ph, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[ph] >= 0.005 * total and abs(c - counts[ph]) <= 0.001 * total for ph, c in got.items())


def test_sample_is_about_one_percent(spark, data_dir):
    n = recharge.notification_table(spark, data_dir).count()
    s = recharge.sampled_daily_amount(spark, data_dir).toPandas()
    sampled = s.sampled_count.sum()
    assert abs(sampled - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 1
    assert (s.sampled_count >= 1).all() and (s.est_amount.abs() >= 0).all()


def _sessions_by_hand(pay: pd.DataFrame):
    out = []
    for phone, g in pay.groupby("phone"):
        g = g.sort_values("ts")
        start = prev = None
        n = amt = 0
        for ts, a in zip(g.ts, g.amount):
            if prev is not None and (ts - prev) > dt.timedelta(minutes=30):
                out.append((phone, start, prev, n, round(amt, 2)))
                start, n, amt = None, 0, 0
            start = start or ts
            prev, n, amt = ts, n + 1, amt + float(a)
        out.append((phone, start, prev, n, round(amt, 2)))
    return sorted(out)


def test_payment_sessions_match_brute_force(spark, data_dir):
    pay = Inputs(spark, data_dir).payments().select(
        "phone", "amount", payments.payment_instant(F.col("date_text")).alias("ts")
    ).where("phone is not null and ts is not null").toPandas()
    want = _sessions_by_hand(pay)
    got = sorted((r["phone"], r["session_start"], r["session_end"], r["payment_count"], round(r["total_amount"], 2))
                 for r in payments.payment_sessions(spark, data_dir).collect())
    assert got == want


def test_watermarked_hours_only_drop_late_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    exact = {r["hour"]: r["total_amount"] for r in recharge.amount_by_hour(spark, data_dir).collect()}
    closed = jobs.watermarked_amount_by_hour(spark, data_dir).collect()
    assert closed
    per_hour = defaultdict(float)
    for r in closed:
        per_hour[r["hour"]] += r["total_amount"]
    assert all(h in exact for h in per_hour)
    assert sum(per_hour.values()) <= sum(exact.values()) + 1e-6


def test_watermarked_hours_drop_late_messages_on_any_day(spark, tmp_path):
    """Made-up notifications, one every 4 hours for 3 days, and each day one that comes 12 hours late."""
    begin, rows = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), []
    for hour in range(0, 72, 4):
        for start in [hour, hour - 12] if hour % 24 == 16 else [hour]:
            request = (begin + dt.timedelta(hours=start)).strftime("%Y%m%d%H") + "0500000001"
            value = '{"serviceName":"reChargeNotifyReq","chargefee":"1","requestId":"%s"}' % request
            rows.append((None, value.encode(), "recharge-log", 0, len(rows), begin + dt.timedelta(hours=hour, minutes=6), 0))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/recharge_msgs.parquet")
    closed = {r["hour"]: r["notification_count"] for r in jobs.watermarked_amount_by_hour(spark, str(tmp_path)).collect()}
    # The last hour is still open at the end.
    assert closed == {(begin + dt.timedelta(hours=h)).strftime("%Y%m%d%H"): 1 for h in range(0, 68, 4)}


# Made-up phones and gaps (minutes) between consecutive payments; gaps near 30 minutes
# and long runs of short gaps make sessions cross many hour buckets.
GAPS = st.lists(st.sampled_from([0, 1, 10, 25, 29, 30, 31, 45, 90, 600]), min_size=1, max_size=40)


@settings(max_examples=6, deadline=None)
@given(st.lists(GAPS, min_size=1, max_size=3))
def test_sessions_cross_buckets_like_brute_force(spark, tmp_path_factory, phone_gaps):
    from tests.test_fixtures import write_tables
    base = dt.datetime(2024, 3, 1, 22, 50)
    values, raw = [], []
    for p, gaps in enumerate(phone_gaps):
        t = base
        for g in gaps:
            t = t + dt.timedelta(minutes=g)
            stamp = t.strftime("%Y-%m-%dT%H:%M:%S.000Z")
            values.append('{"openid":"acct","phoneNum":"phone-%d","money":"1","date":"%s"}' % (p, stamp))
            raw.append((f"phone-{p}", t))
    folder = write_tables(spark, tmp_path_factory.mktemp("sessions"), payment_values=values)
    want = _sessions_by_hand(pd.DataFrame({"phone": [r[0] for r in raw], "ts": [r[1] for r in raw],
                                           "amount": [1.0] * len(raw)}))
    got = sorted((r["phone"], r["session_start"], r["session_end"], r["payment_count"], round(r["total_amount"], 2))
                 for r in payments.payment_sessions(spark, folder).collect())
    assert got == want
