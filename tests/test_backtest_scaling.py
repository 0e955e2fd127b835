"""Tests that the backtest consumes per-user yearly sums in the task that computes them, without a shuffle."""

import re

from starloom.models.backtest import backtest_by_year
from tests.helpers import get_physical_plan
from tests.usage import generate_skewed_ratings


def test_user_year_aggregates_are_not_shuffled(spark, no_broadcasts):
    plan = get_physical_plan(backtest_by_year(generate_skewed_ratings(spark)))
    assert re.search(r"HashAggregate\(keys=\[user_id#\w+, target", plan)
    assert not re.search(r"hashpartitioning\(user_id#\w+, \w*target", plan)
