"""Streaming jobs equal batch runs however the input is split, restarted or replayed."""

from __future__ import annotations

import os
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargeflow.plans import operations, payments, recharge
from chargeflow.plans.inputs import Inputs
from chargeflow.session import run_folder
from chargeflow.sources.landed import landed_topic_stream
from chargeflow.streaming import jobs
from chargeflow.streaming.sinks import DeltaMergeTable, KeyedTable, KeyValueHashes
from tests.frames import diff, rows_of_spark


def _land_shuffled(df, path, parts):
    """Land messages in ``parts`` files in no time order (late and early mixed)."""
    bucket = F.pmod(F.xxhash64("partition", "offset"), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).write.mode("append").parquet(path)


def test_hourly_job_equals_batch_for_any_split_and_restart(spark, data_root):
    data_dir = f"{data_root}/odd"
    run = jobs.StreamRun(run_folder(spark, "test-split"))
    path = os.path.join(run.root, "landing")
    msgs = Inputs(spark, data_dir).recharge_msgs
    _land_shuffled(msgs.where(F.col("partition") < 6), path, 5)
    jobs.run_notify_hourly(landed_topic_stream(spark, path, 1), run)
    _land_shuffled(msgs.where(F.col("partition") >= 6), path, 3)   # restart on new files
    table = jobs.run_notify_hourly(landed_topic_stream(spark, path, 1), run)
    assert diff(rows_of_spark(table.read(spark)), rows_of_spark(recharge.amount_by_hour(spark, data_dir))) == []
    # A third run finds nothing new and leaves the table as it was.
    again = jobs.run_notify_hourly(landed_topic_stream(spark, path, 1), run)
    assert diff(rows_of_spark(again.read(spark)), rows_of_spark(recharge.amount_by_hour(spark, data_dir))) == []


def test_ledger_of_the_job_matches_consumed_positions(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    run = jobs.StreamRun(run_folder(spark, "test-ledger"))
    events = jobs.land_recharge_events(jobs.recharge_stream(spark, data_dir), run)
    _, ledger = jobs.start_rejects_and_ledger(events(), run)
    jobs.await_all(run)
    got = jobs.read_ledger(spark, ledger).select("group_id", "field", "topic", "partition", "next_offset")
    want = operations.consumption_ledger_update(spark, data_dir)
    assert diff(rows_of_spark(got), rows_of_spark(want)) == []


def test_keyed_table_replay_changes_nothing(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    table = KeyedTable(str(tmp_path / "t"), ["k"], df.schema)
    table.upsert(df, 0)
    table.upsert(spark.createDataFrame([("a", 5.0)], df.schema), 1)
    first = sorted(map(tuple, table.read(spark).collect()))
    table.upsert(spark.createDataFrame([("a", 5.0)], df.schema), 1)   # batch 1 delivered again
    assert sorted(map(tuple, table.read(spark).collect())) == first == [("a", 5.0), ("b", 2.0)]


def test_hash_values_are_absolute(spark, tmp_path):
    hashes = KeyValueHashes(str(tmp_path / "h"))
    rows = spark.createDataFrame([("money_sum", "2024-01-01", "10.00")], "hash string, field string, value string")
    hashes.upsert(rows, 3)
    hashes.upsert(rows, 3)
    assert [tuple(r) for r in hashes.read(spark).collect()] == [("money_sum", "2024-01-01", "10.00")]


def test_delta_merge_skips_seen_batches_and_matches_bulk(spark, tmp_path):
    deltas = [("p", "m1", 10, 1), ("p", "m2", 5, 0), ("q", "m1", 7, 1)]
    one = DeltaMergeTable(str(tmp_path / "one"), ["province", "minute"], ["total_amount", "success_count"])
    schema = "province string, minute string, total_amount bigint, success_count bigint"
    for bid, row in enumerate(deltas):
        assert one.merge(spark, spark.createDataFrame([row], schema), bid)
    assert not one.merge(spark, spark.createDataFrame([deltas[0]], schema), 0)   # seen before
    bulk = DeltaMergeTable(str(tmp_path / "bulk"), ["province", "minute"], ["total_amount", "success_count"])
    tagged = [(*row, bid, 2 * bid) for bid, row in enumerate(deltas)] + [(*deltas[0], 0, 1)]
    bulk.merge_deliveries(spark.createDataFrame(tagged, schema + ", batch_no bigint, delivery_seq bigint"))
    want = [("p", "m1", 10, 1), ("p", "m2", 5, 0), ("q", "m1", 7, 1)]
    assert sorted(map(tuple, one.read(spark).collect())) == want
    assert sorted(map(tuple, bulk.read(spark).collect())) == want


def test_state_partitions_are_a_setting_of_the_run(spark, data_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    run = jobs.StreamRun(run_folder(spark, "test-state"), state_partitions=3)
    jobs.recharge_running_totals_job(spark, f"{data_root}/sf0.001", run)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert sorted(d for d in os.listdir(f"{run.checkpoint('events')}/state/0") if d.isdigit()) == ["0", "1", "2"]


RESTARTED = {
    jobs.notify_hourly_amount_job: recharge.amount_by_hour,
    jobs.request_minute_totals_job: recharge.requests_by_province_minute,
    jobs.recharge_running_totals_job: recharge.recharge_totals,
    jobs.payment_daily_totals_job: payments.payments_by_day,
    jobs.notification_metrics_job: recharge.success_rate_by_province,
    jobs.request_metrics_job: recharge.request_failure_rate_by_province,
    jobs.topic_console_print_job: lambda spark, folder: jobs.topic_console_print_job(spark, folder, echo=False),
    jobs.file_landing_ingest: jobs.file_landing_ingest,
    jobs.sliding_failure_rate: jobs.sliding_failure_rate,
}


@pytest.mark.parametrize("job", RESTARTED, ids=lambda job: job.__name__)
def test_job_stopped_and_restarted_equals_the_whole(spark, data_root, tmp_path, job):
    """The first run sees half of every table; the second gets the same run folder and the rest."""
    source, half = f"{data_root}/sf0.001", {"recharge_msgs": "offset", "payment_msgs": "offset", "recharge_files": "line_no"}
    run_root = run_folder(spark, "test-restart")
    spark.read.parquet(f"{source}/province_lines.parquet").write.parquet(f"{tmp_path}/province_lines.parquet")
    for part in (0, 1):
        for name, number in half.items():
            (spark.read.parquet(f"{source}/{name}.parquet").where(F.col(number) % 2 == part)
             .write.mode("append").parquet(f"{tmp_path}/{name}.parquet"))
        got = job(spark, str(tmp_path), jobs.StreamRun(run_root))
    assert diff(rows_of_spark(got), rows_of_spark(RESTARTED[job](spark, source))) == []


def test_live_job_keeps_running_until_stopped(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    run = jobs.StreamRun(run_folder(spark, "test-live"), trigger=jobs.LIVE_TRIGGER)
    table = jobs.run_notify_hourly(jobs.recharge_stream(spark, data_dir), run)
    want = rows_of_spark(recharge.amount_by_hour(spark, data_dir))
    try:
        assert len(run.queries) == 3
        until = time.monotonic() + 90
        while diff(rows_of_spark(table.read(spark)), want) and time.monotonic() < until:
            time.sleep(1)
        assert all(q.isActive for q in run.queries)
        assert diff(rows_of_spark(table.read(spark)), want) == []
    finally:
        for q in run.queries:
            q.stop()


def test_sinks_read_empty_before_any_batch(spark, tmp_path):
    schema = spark.createDataFrame([("a", 1.0)], "k string, v double").schema
    assert KeyedTable(str(tmp_path / "none"), ["k"], schema).read(spark).count() == 0
    assert KeyValueHashes(str(tmp_path / "none2")).read(spark).count() == 0


# Made-up notification payloads for the property test below.
_NOTES = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"%d","requestId":"202401011%d00000000%02d"}'
    % (10 * (i % 5 + 1), i % 4, i) for i in range(24)]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=len(_NOTES), max_size=len(_NOTES)),
       st.sets(st.integers(min_value=0, max_value=len(_NOTES) - 1), max_size=4))
def test_hourly_job_equals_batch_for_generated_splits(spark, tmp_path_factory, file_of, copied):
    import datetime as dt

    from chargeflow.sources.landed import ENVELOPE_SCHEMA
    base = dt.datetime(2024, 1, 1)
    rows = [(None, v.encode(), "recharge-log", 0, i, base + dt.timedelta(seconds=i), 0) for i, v in enumerate(_NOTES)]
    rows += [rows[i] for i in copied]  # landed twice
    run = jobs.StreamRun(run_folder(spark, "test-prop"))
    path = os.path.join(run.root, "landing")
    for f in range(4):
        part = [r for r in rows if file_of[r[4]] == f]
        spark.createDataFrame(part, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    table = jobs.run_notify_hourly(landed_topic_stream(spark, path, 1), run)
    want = {}
    for i, v in enumerate(_NOTES):
        hour = "202401011%d" % (i % 4)
        want[hour] = want.get(hour, 0.0) + 10 * (i % 5 + 1)
    assert {r["hour"]: r["total_amount"] for r in table.read(spark).collect()} == want
