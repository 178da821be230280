"""Daily bookings: any sequence of runs books the same, and nothing twice."""

from __future__ import annotations

import datetime as dt

import pytest

from chargeflow.plans import bookings
from chargeflow.session import run_folder
from tests.frames import diff, rows_of_spark


def test_runs_book_only_what_is_new(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/odd"
    path = run_folder(spark, "test-bookings")
    book = lambda until=None: rows_of_spark(bookings.settlement_booking_job(spark, data_dir, until, path))
    first = book(dt.date(2026, 3, 10))
    assert first[1] and diff(book(dt.date(2026, 3, 10)), first) == []

    # A run that stops while it writes leaves a folder without its mark.
    def stopped(table, changes, until):
        changes.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/until={until}")
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(bookings.BookingTable, "append", stopped)
        with pytest.raises(InterruptedError):
            book(dt.date(2026, 4, 1))
    assert diff(rows_of_spark(bookings.settlement_booking_job(spark, data_dir, dt.date(2026, 3, 1), path)), first) == []

    whole = book()
    assert set(first[1]) <= set(whole[1])
    assert diff(whole, rows_of_spark(bookings.settlement_booking_job(spark, data_dir))) == []


def test_a_corrected_order_is_booked_again(spark):
    """Made-up notifications: a success, its copy, a higher amount the next day, then a failure."""
    day = lambda d: dt.datetime(2026, 1, d, 12)
    rows = [("20260101x", day(1), 0, 1, True, 5, "1"), ("20260101x", day(1), 0, 1, True, 5, "1"),
            ("20260101x", day(2), 0, 2, True, 7, "1"), ("20260101x", day(4), 0, 3, False, 7, "1")]
    notifications = spark.createDataFrame(rows, "request_id string, timestamp timestamp, partition int, offset long, "
                                                "success boolean, amount int, province_code string")
    provinces = spark.createDataFrame([("1", "North")], "code string, name string")
    found = bookings.settlement_changes(notifications, provinces, bookings.BEFORE_ALL, dt.date(2026, 1, 5)).collect()
    assert sorted((r.booked_on.day, r.order_change, int(r.amount_change)) for r in found) == [(1, 1, 5), (2, 0, 2), (4, -1, -7)]
