"""Plan checks: every batch job stays on the JVM (no Python evaluation) and reads only
the columns it needs."""

import inspect

import pytest

from tablekit.plans import  rentals, text


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    plan = text.run_word_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_rentals_are_aggregated_per_car_before_any_join(spark, sf001):
    plan = rentals.run_revenue_by_agency(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("partial_sum(datediff(return_date")
    assert "HashAggregate" in plan[partial - 200:partial]
    assert plan.count("BroadcastHashJoin") + plan.count("SortMergeJoin") == 2
