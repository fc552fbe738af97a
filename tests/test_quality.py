"""Quality rules: one aggregate, both passing and failing input."""

import pytest

from feedline.operators import quality


def orders(spark, values):
    return spark.createDataFrame(values, "order_id int, unit_price double")


def test_rules_without_violations_pass(spark):
    free_gifts = orders(spark, [(key, 0.0) for key in range(40, 47)])
    rules = [quality.not_null("order_id"), quality.unique("order_id"), quality.non_negative("unit_price")]
    assert [(r.violations, r.total_rows, r.passed) for r in quality.report(free_gifts, rules).collect()] == [(0, 7, True)] * 3


def test_unique_counts_extra_rows_with_null_as_one_value(spark):
    df = orders(spark, [(1, 1.0), (1, 1.0), (None, 1.0), (None, 1.0), (2, 1.0)])
    row = quality.report(df, [quality.unique("order_id")]).first()
    assert (row.violations, row.total_rows, row.passed) == (2, 5, False)


def test_non_negative_counts_only_negatives(spark):
    df = orders(spark, [(1, -1.0), (2, 0.0), (3, None), (4, float("nan"))])
    assert quality.report(df, [quality.non_negative("unit_price")]).first().violations == 1


def test_not_null_fails_on_null_key(spark):
    df = orders(spark, [(None, 1.0), (2, 1.0)])
    row = quality.report(df, [quality.not_null("order_id")]).first()
    assert row.violations == 1 and not row.passed


def test_empty_input_passes_with_zero_rows(spark):
    row = quality.report(orders(spark, []), [quality.unique("order_id")]).first()
    assert (row.violations, row.total_rows, row.passed) == (0, 0, True)


def test_gate_raises_and_reports(spark):
    df = orders(spark, [(1, -2.0)])
    with pytest.raises(quality.QualityGateFailed) as failure:
        quality.gate(df, [quality.non_negative("unit_price"), quality.not_null("order_id")])
    assert [r.rule for r in failure.value.failed] == ["unit_price_non_negative"]


def test_rules_run_in_one_pass(spark):
    df = orders(spark, [(1, 1.0)])
    plan = quality.report(df, quality.silver_rules("order_id", "unit_price"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") >= 1 and "Union" not in plan


def test_failing_gate_writes_nothing(spark, tables_dir, scratch):
    import os

    from feedline.plans import retail

    target = os.path.join(scratch, "silver")
    report = {r.rule: r for r in retail.orders_quality_gate(spark, tables_dir, target).collect()}
    assert not report["unit_price_non_negative"].passed
    assert not os.path.exists(target)


def test_passing_gate_writes_the_checked_rows(spark, tables_dir, scratch):
    import os

    from feedline.contracts import ORDERS
    from feedline.plans.retail import silver_rows

    rows = silver_rows(spark, tables_dir, ORDERS).where("unit_price >= 0 OR unit_price IS NULL")
    quality.gate(rows, quality.silver_rules("order_id", "unit_price"))
    target = os.path.join(scratch, "ok")
    rows.write.parquet(target)
    assert spark.read.parquet(target).count() == rows.count()
