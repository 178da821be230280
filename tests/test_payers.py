"""Payer groups against a plain search, and the return model against what happened."""

from __future__ import annotations

import random

import pytest

from chargeflow.plans.inputs import Inputs
from chargeflow.plans.payers import linked_phones, payer_return_model, return_probabilities


def groups_by_search(pairs):
    phones, accounts = {}, {}
    for phone, account in pairs:
        phones.setdefault(phone, set()).add(account)
        accounts.setdefault(account, set()).add(phone)
    found = {}
    for start in phones:
        if start not in found:
            group, todo = {start}, [start]
            while todo:
                near = {p for a in phones[todo.pop()] for p in accounts[a]} - group
                group |= near
                todo += near
            own = set().union(*(phones[p] for p in group))
            found |= {p: (min(group, key=str.encode), len(group), len(own)) for p in group}
    return found


def test_groups_of_linked_phones(spark):
    """Made-up payments: chains, one account shared by many phones, empty texts, and the same text as phone and account."""
    rng = random.Random(7)
    pairs = [(f"p{i}", f"a{i + k}") for i in range(60) for k in (0, 1)]  # one long chain
    pairs += [(f"q{i}", "shared") for i in range(500)] + [("é", "x"), ("z", "x"), ("", "y"), ("own", ""), ("x", "own")]
    pairs += [(f"r{rng.randint(0, 80)}", f"b{rng.randint(0, 80)}") for _ in range(70)]
    rows = pairs + pairs[:50] + [(None, "shared"), ("nobody", None)]
    rng.shuffle(rows)
    got = linked_phones(spark.createDataFrame(rows, "phone string, openid string")).collect()
    assert {r.phone: (r.group_phone, r.phone_count, r.openid_count) for r in got} == groups_by_search(pairs)
    assert len(got) == len({phone for phone, _ in pairs})


def area_under_curve(scores, came):
    """How often a phone that returned is ranked above one that did not."""
    ranks = scores.rank()
    yes = came.sum()
    return (ranks[came].sum() - yes * (yes + 1) / 2) / (yes * (len(came) - yes))


@pytest.mark.parametrize("cutoff", ["2026-06-01", "2026-04-15"])
def test_return_model_ranks_and_is_calibrated(spark, data_root, cutoff):
    data_dir = f"{data_root}/sf0.01"
    payments = Inputs(spark, data_dir).payments().where("phone is not null").select("phone", "day").toPandas()
    scored = payer_return_model(spark, data_dir, cutoff).toPandas().set_index("phone")["return_probability"]
    history = payments[payments.day < cutoff].groupby("phone").size()
    end = f"{cutoff[:5]}{int(cutoff[5:7]) + 1:02d}-{cutoff[8:]}" if cutoff.endswith("15") else "2026-07-01"
    back = set(payments[(payments.day >= cutoff) & (payments.day < end)].phone)
    assert sorted(scored.index) == sorted(history.index) and scored.between(0, 1).all()
    scored = scored.reindex(history.index)
    came = history.index.isin(back)
    assert area_under_curve(scored, came) >= area_under_curve(history, came) - 0.05
    assert abs(scored.mean() - came.mean()) <= max(0.05, len(came) ** -0.5)


def test_return_model_without_anything_to_learn(spark):
    schema = "phone string, day string"
    assert return_probabilities(spark.createDataFrame([], schema), "2026-06-01").collect() == []
    few = spark.createDataFrame([("a", "2026-05-20"), ("b", "2026-05-xx"), (None, "2026-05-20"), ("c", "2026-06-02")], schema)
    assert {r.phone: r.return_probability for r in return_probabilities(few, "2026-06-01").collect()} == {"a": 0.5, "b": 0.5}
