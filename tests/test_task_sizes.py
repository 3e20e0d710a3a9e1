"""Work on whole orders is dealt out to more tasks where there are more lines, with the same results."""

from __future__ import annotations

import re

import pytest

from salesmart.operators import tasks
from salesmart.plans import jobs
from salesmart.plans import queries as q
from tests.conftest import delivery
from tests.test_plans import plan_text

QUERIES = {
    "freight": q.freight_allocation,
    "returns": q.return_matching,
    "months": q.revenue_by_year_month,
    "companions": q.frequently_bought_together,
    "sample": q.audit_sample_by_value,
    "store_keys": jobs.store_layer_build,
}


@pytest.mark.parametrize("name", QUERIES)
def test_tasks_follow_the_number_of_lines(spark, monkeypatch, name):
    data_dir = delivery("sf0.001")
    before = sorted(map(str, QUERIES[name](spark, data_dir).collect()))
    lines = q.store_sales_detail(spark, data_dir).count()
    monkeypatch.setattr(tasks, "LINES_PER_TASK", lines / 12)
    dealt = QUERIES[name](spark, data_dir)
    numbers = [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", plan_text(dealt))]
    assert numbers and min(numbers) >= 12
    assert sorted(map(str, dealt.collect())) == before
