"""Physical plans: one JSON parse per row, pruned scans, broadcast lookup, map-side combining."""

from __future__ import annotations

import pytest

from chargeflow.plans import payments, recharge


def _plan(df) -> str:
    df.collect()  # settle the adaptive plan, then keep only its final form
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_payload_parsed_once_and_scan_pruned(spark, data_dir):
    plan = _plan(recharge.amount_by_hour(spark, data_dir))
    assert plan.count("from_json(") == 1
    assert "CollectMetrics" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = recharge.amount_by_hour(spark, data_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("timestampType" not in line and "key#" not in line for line in scan)


def test_province_lookup_is_broadcast(spark, data_dir):
    df = recharge.success_rate_by_province(spark, data_dir)
    # Broadcast is decided when planning (the size is proven), not only after measuring at run time.
    initial = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in initial and "SortMergeJoin" not in initial
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_aggregations_combine_map_side_without_python(spark, data_dir):
    for df in [recharge.amount_by_hour(spark, data_dir), payments.payments_by_month_phone(spark, data_dir)]:
        plan = _plan(df)
        assert "partial_sum" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SortAggregate" not in plan


# Reports reading both topics parse each once; every other report parses one topic once.
BOTH_TOPICS = {"reject_reason_counts", "schema_drift_report", "daily_ingest_volume"}
ONE_PASS_REPORTS = [
    "recharge_overview", "failures_by_province_hour", "success_rate_by_province", "amount_by_hour",
    "request_failure_rate_by_province", "requests_by_province_minute", "recharge_totals",
    "payments_by_day", "payments_by_month_phone", "kpi_history_by_arrival_hour", "failure_rate_alerts",
    "approx_duration_quantiles", "province_daily_scorecard", "error_code_breakdown",
    "request_notification_reconciliation", "amount_rollup_province_day_hour", "cumulative_amount_by_hour",
    "hour_of_day_profile", "province_share_by_day", "duration_stats_by_province_hour",
    "duration_median_by_province", "success_rate_by_amount", "arrival_delay_by_hour", "late_bucket_updates",
    "top_phones_by_month", "phone_month_over_month", "phone_payment_lifecycle", "new_payers_by_day",
    "monthly_retention_cohorts", "payment_sessions", "payment_geo_grid", "phones_with_many_accounts",
    "payer_count_by_month", "high_value_payers_daily", "approx_distinct_payers_by_month",
    *sorted(BOTH_TOPICS)]


@pytest.mark.parametrize("name", ONE_PASS_REPORTS)
def test_each_topic_is_parsed_once(spark, data_dir, name):
    from tests.registry import report
    plan = _plan(report(name)(spark, data_dir))
    assert plan.count("from_json(") <= (2 if name in BOTH_TOPICS else 1)
