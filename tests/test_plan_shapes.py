"""No job plans a cartesian product, a nested-loop join or row-at-a-time Python, and tasks stay small as feeds grow."""

import os
import re

import pytest

from feedline.__main__ import JOBS
from feedline.contracts import ORDERS
from feedline.operators.profile import column_profile
from feedline.plans import audit, mart
from feedline.sources import landed
from tests.feeds import write_feeds

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_pairwise_join_or_python_rows(spark, data_root, name):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [word for word in FORBIDDEN if word in plan], plan


@pytest.mark.parametrize("job", [audit.column_profile, mart.contract_change_impact])
def test_tasks_grow_with_the_records_of_a_feed(spark, scratch, monkeypatch, job):
    monkeypatch.setattr(landed, "RECORDS_PER_TASK", 2)
    # made-up orders: 13 records ask for 7 tasks
    tables = write_feeds(scratch, [(1, "orders", 1, [[i, 1, "2024-01-05", "pen", 1, 2, "PAID", "EUR"] for i in range(13)])])
    for module in (audit, mart):
        monkeypatch.setattr(module, "declared_contracts", lambda *_: {"orders": ORDERS})
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(order_id#\d+, 7\), REPARTITION_BY_NUM", plan), plan


def test_profile_holds_each_value_without_the_rest_of_its_row(spark):
    orders = spark.createDataFrame([(1, 7, None, "pen", 2, 1.5, "PAID", "EUR"), (2, 7, None, "ink", 2, -0.5, None, "EUR")], ORDERS.schema)
    profile = column_profile(orders, ORDERS)
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    found = {r.column_name: tuple(r)[2:] for r in profile.collect()}
    assert found["customer_id"] == (2, 0, 1, "7", "7") and found["unit_price"] == (2, 0, 2, "-0.50", "1.50")
    assert found["order_date"] == (2, 2, 0, None, None) and found["status"] == (2, 1, 1, "PAID", "PAID")
    empty = {tuple(r)[2:] for r in column_profile(orders.limit(0), ORDERS).collect()}
    assert empty == {(0, 0, 0, None, None)}


def test_each_value_is_cleansed_once(spark):
    from feedline.contracts import PAYMENTS
    from feedline.operators.conform import cleanse_and_cast

    texts = spark.createDataFrame([("1", "2", "9.5", "card", "2024-01-02")], PAYMENTS.names)
    plan = cleanse_and_cast(texts, PAYMENTS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == len(PAYMENTS.names)
