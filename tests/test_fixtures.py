"""Hand-computed cases for the service's metrics and the decisions behind them.

All message payloads, phones and account tokens below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from chargeflow.plans import operations, payments, recharge
from chargeflow.sources.landed import ENVELOPE_SCHEMA

NOTIFY, REQUEST = "reChargeNotifyReq", "sendRechargeReq"
BASE = dt.datetime(2024, 1, 1, 12, 0, 0)


def _event(service, rst=None, fee=None, rid=None, end=None, prov=None):
    e = {"serviceName": service}
    for k, v in [("bussinessRst", rst), ("chargefee", fee), ("requestId", rid),
                 ("receiveNotifyTime", end), ("provinceCode", prov)]:
        if v is not None:
            e[k] = v
    return json.dumps(e)


# The recharge fixture: provinces 100 North and 200 South.
RECHARGE_ROWS = [
    _event(NOTIFY, "0000", "100", "20240101105959900001", "20240101110000100", "100"),
    _event(NOTIFY, "0001", "50", "20240101103000000002", "20240101103002000", "100"),
    _event(NOTIFY, "0000", "30", "20240101110000000003", "20240101110001500", "200"),
    _event(NOTIFY, "0000", "20", "20240101100500000004", "20240101100500300", "200"),
    _event(REQUEST, "0001", "40", "20240101100010000005", None, "100"),
    _event(REQUEST, "0000", "60", "20240101100050000006", None, "100"),
    _event(REQUEST, "0000", "10", "20240101100100000007", None, "200"),
    _event("otherReq"),
]

PAYMENT_ROWS = [
    '{"openid":"user-a","phoneNum":"00000000001","money":"25","date":"2024-01-31T23:59:59.999Z","lat":10.5,"log":20.5}',
    '{"openid":"user-a","phoneNum":"00000000001","money":"25","date":"2024-01-31T23:59:59.999Z","lat":10.5,"log":20.5}',
    '{"openid":"user-a","phoneNum":"00000000001","money":"7.50","date":"2024-02-01T00:00:00.000Z","lat":10.5,"log":20.5}',
    '{"openid":"user-b","phoneNum":"00000000002","money":"40","date":"2024-02-01T08:00:00.000Z","lat":11.5,"log":21.5}',
]


def write_tables(spark, folder, recharge_values=(), payment_values=(),
                 province_lines=("100 North", "200 South"), ledger=(), copies=()):
    """Write the five landed tables into ``folder``; ``copies`` repeats recharge rows by index."""
    def msgs(values, topic):
        rows = []
        for i, v in enumerate(values):
            raw = v.encode("utf-8") if isinstance(v, str) else v
            rows.append((None, raw, topic, 0, i, BASE + dt.timedelta(seconds=i), 0))
        return rows
    r = msgs(recharge_values, "recharge-log")
    r += [r[i] for i in copies]
    spark.createDataFrame(r, ENVELOPE_SCHEMA).write.parquet(f"{folder}/recharge_msgs.parquet")
    spark.createDataFrame(msgs(payment_values, "pay_json"), ENVELOPE_SCHEMA).write.parquet(
        f"{folder}/payment_msgs.parquet")
    spark.createDataFrame([(i + 1, line) for i, line in enumerate(province_lines)],
                          "line_no bigint, line string").write.parquet(f"{folder}/province_lines.parquet")
    spark.createDataFrame(list(ledger), "group_id string, field string, value string").write.parquet(
        f"{folder}/offset_ledger.parquet")
    spark.createDataFrame([], T.StructType([T.StructField("file_name", T.StringType()),
                                            T.StructField("line_no", T.LongType()),
                                            T.StructField("line", T.StringType())])).write.parquet(
        f"{folder}/recharge_files.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("fixture")
    return write_tables(spark, folder, RECHARGE_ROWS, PAYMENT_ROWS, copies=(0,))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_overview(spark, fixture_dir):
    assert rows(recharge.recharge_overview(spark, fixture_dir)) == [(4, 200.0, 3, 4.0)]


def test_failures_by_province_hour_keeps_groups_without_failures(spark, fixture_dir):
    assert rows(recharge.failures_by_province_hour(spark, fixture_dir)) == [
        ("North", "2024010110", 1), ("South", "2024010110", 0), ("South", "2024010111", 0)]


def test_success_rate_by_province(spark, fixture_dir):
    assert rows(recharge.success_rate_by_province(spark, fixture_dir)) == [
        ("North", 2, 1, 0.5), ("South", 2, 2, 1.0)]


def test_amount_by_hour(spark, fixture_dir):
    assert rows(recharge.amount_by_hour(spark, fixture_dir)) == [("2024010110", 170.0), ("2024010111", 30.0)]


def test_request_failure_rate(spark, fixture_dir):
    assert rows(recharge.request_failure_rate_by_province(spark, fixture_dir)) == [
        ("North", 2, 1, 0.5), ("South", 1, 0, 0.0)]


def test_requests_by_province_minute(spark, fixture_dir):
    assert rows(recharge.requests_by_province_minute(spark, fixture_dir)) == [
        ("North", "202401011000", 100.0, 1), ("South", "202401011001", 10.0, 1)]


def test_running_totals(spark, fixture_dir):
    assert rows(recharge.recharge_totals(spark, fixture_dir)) == [(4, 200.0, 3)]


def test_payments_by_day_and_month_phone(spark, fixture_dir):
    assert rows(payments.payments_by_day(spark, fixture_dir)) == [("2024-01-31", 50.0), ("2024-02-01", 47.5)]
    assert rows(payments.payments_by_month_phone(spark, fixture_dir)) == [
        ("2024-01", "00000000001", 50.0), ("2024-02", "00000000001", 7.5), ("2024-02", "00000000002", 40.0)]


def test_edge_cases(spark, tmp_path):
    values = [
        _event(NOTIFY, "0000", "1.005", "20240101100000000001", "20240101100000500", "100"),  # rounds half up
        _event(NOTIFY, None, " 10 ", "20240101100000000002", None, "100"),  # no result, no end time
        '{"serviceName":"reChargeNotifyReq","chargefee":7,"requestId":"20240101100000000003"}',  # JSON number
        _event(NOTIFY, "0000", "abc", "20240101100000000004"),
        _event(NOTIFY, "0000", "5", "2024010110"),
        _event(REQUEST, "0000", "5", "20240101"),
        '{"serviceName":"reChargeNotifyReq","chargefee":"1"',  # truncated
        "   ", "", None,
        '{"ServiceName":"reChargeNotifyReq"}',  # wrong case: no service
        _event("heartbeatReq"),
        '{"serviceName":"x"} trailing',
    ]
    folder = write_tables(spark, tmp_path, [v if v is None else v for v in values],
                          province_lines=("100 Old", "100 North"), ledger=[("g", "a-b-3", "7"), ("g", "x", "1")])
    n = {r["offset"]: r for r in recharge.notification_table(spark, folder).collect()}
    assert float(n[0]["amount"]) == 1.01 and n[0]["province"] == "North"
    assert n[1]["success"] is False and n[1]["duration_ms"] is None and float(n[1]["amount"]) == 10
    assert float(n[2]["amount"]) == 7
    reasons = {r["offset"]: r["reason"] for r in recharge.recharge_rejects(spark, folder).collect()}
    assert reasons == {3: "bad_amount", 4: "short_request_id", 5: "short_request_id", 6: "bad_json",
                       7: "bad_json", 8: "bad_json", 9: "bad_json", 10: "no_service", 12: "bad_json"}
    assert rows(recharge.province_dimension(spark, folder)) == [("100", "North")]
    assert rows(operations.load_saved_offsets(spark, folder)) == [("g", "a-b", 3, 7)]
    ov = rows(recharge.recharge_overview(spark, folder))
    assert ov == [(3, 18.01, 1, 0.5)]


def test_empty_input(spark, tmp_path):
    folder = write_tables(spark, tmp_path)
    assert rows(recharge.recharge_overview(spark, folder)) == [(0, 0.0, 0, 0.0)]
    assert rows(recharge.recharge_totals(spark, folder)) == [(0, 0.0, 0)]
    assert rows(recharge.amount_by_hour(spark, folder)) == []
    assert rows(recharge.kpi_overview_snapshot(spark, folder)) == [(None, None, None, None)]
    all_level = [r for r in recharge.amount_rollup_province_day_hour(spark, folder).collect()]
    assert [tuple(r) for r in all_level] == [("all", None, None, None, 0, 0.0)]


def test_strict_modes_fail(spark, tmp_path):
    folder = write_tables(spark, tmp_path, ['{"serviceName":"reChargeNotifyReq"', *RECHARGE_ROWS],
                          province_lines=("100 North",))
    with pytest.raises(Exception, match="rejected message"):
        recharge.recharge_rejects(spark, folder, strict=True).collect()
    with pytest.raises(Exception, match="unknown province code"):
        recharge.province_enrichment(spark, folder, strict=True).collect()
    # Without strict mode the unknown code is labelled.
    labels = {r["province"] for r in recharge.province_enrichment(spark, folder).collect()}
    assert labels == {"North", "UNKNOWN"}


def test_text_readers_and_kafka_offsets(spark, tmp_path):
    from chargeflow.sources.landed import log_lines_from_text
    from chargeflow.sources.ledger import kafka_start_options, load_saved_offsets
    from chargeflow.sources.provinces import province_dimension, province_lines_from_text
    (tmp_path / "logs").mkdir()
    # Made-up log and province files for the test.
    (tmp_path / "logs" / "day1.log").write_bytes('﻿{"a":1}\r\n\n{"b":2}\n'.encode("utf-8"))
    (tmp_path / "prov.txt").write_text("100 Old\n200 South\n100 North\n")
    lines = sorted((r["line_no"], r["line"]) for r in log_lines_from_text(spark, str(tmp_path / "logs")).collect())
    assert lines == [(1, '﻿{"a":1}\r'), (2, ""), (3, '{"b":2}')]
    dim = province_dimension(province_lines_from_text(spark, str(tmp_path / "prov.txt")))
    assert sorted(map(tuple, dim.collect())) == [("100", "North"), ("200", "South")]
    ledger = spark.createDataFrame([("g", "recharge-log-0", "5"), ("g", "recharge-log-3", "9"),
                                    ("h", "pay_json-1", "2")], "group_id string, field string, value string")
    assign, starts = kafka_start_options(load_saved_offsets(ledger), "g")
    assert assign == '{"recharge-log": [0, 3]}' and starts == '{"recharge-log": {"0": 5, "3": 9}}'


def test_ledger_merge_keeps_other_entries(spark, data_root):
    from chargeflow.sources.ledger import merge_ledger
    data_dir = f"{data_root}/sf0.001"
    ledger = spark.read.parquet(f"{data_dir}/offset_ledger.parquet")
    updates = operations.consumption_ledger_update(spark, data_dir)
    merged = {(r["group_id"], r["field"]): r["value"] for r in merge_ledger(ledger, updates).collect()}
    for r in updates.collect():
        assert merged[(r["group_id"], r["field"])] == str(r["next_offset"])
    touched = {(r["group_id"], r["field"]) for r in updates.collect()}
    for r in ledger.collect():
        if (r["group_id"], r["field"]) not in touched:
            assert merged[(r["group_id"], r["field"])] == r["value"]
    assert len(merged) == len(touched | {(r["group_id"], r["field"]) for r in ledger.collect()})


def test_rate_cap_per_trigger():
    from chargeflow.sources.landed import rate_cap_per_trigger
    # 100 messages per second per partition over a 3-second trigger on 12 partitions.
    assert rate_cap_per_trigger(100, 3, 12) == 3600


def test_payment_strict_mode_and_rejects(spark, tmp_path):
    values = [PAYMENT_ROWS[0],
              '{"openid":"user-c","phoneNum":"00000000003","money":"","date":"2024-01-01T00:00:00.000Z"}',
              '{"openid":"user-c","phoneNum":"00000000003","money":"5","date":"2024-01"}',
              '{"openid":"user-c"']
    folder = write_tables(spark, tmp_path, payment_values=values)
    reasons = {r["offset"]: r["reason"] for r in payments.payment_rejects(spark, folder).collect()}
    assert reasons == {1: "bad_amount", 2: "bad_date", 3: "bad_json"}
    with pytest.raises(Exception, match="rejected message"):
        payments.payment_rejects(spark, folder, strict=True).collect()
