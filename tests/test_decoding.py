"""Payloads that are nearly one JSON object, numbers as written, and locations.  All payloads are made up."""

from __future__ import annotations

import datetime as dt

from chargeflow.operators import events as ev
from chargeflow.sources.landed import ENVELOPE_SCHEMA


def _messages(spark, payloads):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(None, p.encode(), "t", 0, i, at, 0) for i, p in enumerate(payloads)], ENVELOPE_SCHEMA)


def test_only_one_complete_object_is_accepted(spark):
    good = ['{"orderId":"x"}', ' {"orderId":"x"}\n', '{"orderId":"a","orderId":"x"}']
    bad = ['{"orderId":"x"} {"b":2}', '{"orderId":"x"},{"b":2}', '{"orderId":"x"}] [{"b":2}', '{"orderId":"x"}y',
           '{"orderId":"x"', '[{"orderId":"x"}]', '"x"', 'null', '', ' ']
    rows = ev.decode_recharge(_messages(spark, good + bad)).orderBy("offset").collect()
    assert [r["parse_ok"] for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [r["orderId"] for r in rows] == ["x"] * len(good) + [None] * len(bad)


def test_numbers_keep_their_text(spark):
    numbers = ["50.00", "1E2", "12345678901234567.89", "-0.5", "7", "0"]
    payloads = ['{"chargefee": %s ,"retMsg":"\\"chargefee\\":1.0"}' % n for n in numbers]
    rows = ev.decode_recharge(_messages(spark, payloads + ['{"chargefee":050}'])).orderBy("offset").collect()
    assert [r["chargefee"] for r in rows] == numbers + [None]
    assert not rows[-1]["parse_ok"]


def test_location_is_the_top_level_number(spark):
    payloads = ['{"lat":1.5,"log":-2,"x":{"lat":"n"}}', '{"lat":"1.5","log":null}', '{"lat":"NaN","money":"1"}', '{"lat":[1]}']
    rows = ev.payment_events(ev.decode_payment(_messages(spark, payloads))).orderBy("offset").collect()
    assert [(r["lat"], r["log"]) for r in rows] == [(1.5, -2.0), (None, None), (None, None), (None, None)]
    assert all(r["parse_ok"] for r in rows) and rows[2]["money"] == "1"
