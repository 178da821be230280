"""Report name to library function, found by name in the report modules."""

from __future__ import annotations

import importlib

MODULES = ["chargeflow.plans.recharge", "chargeflow.plans.payments", "chargeflow.plans.operations",
           "chargeflow.streaming.jobs", "chargeflow.streaming.replay",
           "chargeflow.streaming.unanswered", "chargeflow.streaming.catch_up", "chargeflow.streaming.event_store",
           "chargeflow.plans.orders", "chargeflow.plans.payers", "chargeflow.plans.bookings", "chargeflow.streaming.rewind"]


def report(name: str):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)
