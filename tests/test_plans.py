"""Physical plans stay JVM-side, prune their scans and never pair rows without a key."""

from __future__ import annotations

import contextlib
import io

import pytest

from salesmart.plans import queries as q
from tests.conftest import delivery

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

PLANS = [name for name in dir(q) if not name.startswith("_") and callable(getattr(q, name)) and getattr(q, name).__module__ == q.__name__]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANS)
def test_no_python_or_cartesian_nodes(spark, name):
    text = plan_text(getattr(q, name)(spark, delivery("sf0.001")))
    assert not [node for node in FORBIDDEN if node in text]


def test_question_one_reads_only_needed_columns(spark):
    text = plan_text(q.top_color_per_year(spark, delivery("sf0.001")))
    schemas = [line.split(":", 1)[1].strip() for line in text.splitlines() if line.startswith("ReadSchema")]
    assert "struct<SalesOrderID:bigint,OrderDate:string>" in schemas
    assert "struct<ProductID:bigint,Color:string>" in schemas
    detail = [s for s in schemas if "UnitPrice" in s]
    assert detail and "SalesOrderDetailID" not in detail[0]


def test_top_k_per_group_is_limited_before_the_shuffle(spark):
    text = plan_text(q.top_products_per_year(spark, delivery("sf0.001")))
    assert "WindowGroupLimit" in text


def test_colour_filter_runs_on_the_product_side(spark):
    text = plan_text(q.revenue_by_color_year(spark, delivery("sf0.001")))
    conditions = [line for line in text.splitlines() if line.startswith("Condition") and "N/A" in line]
    assert conditions, "the colour test should be a filter below the join, on the product rows"
    assert all("UnitPrice" not in line for line in conditions)
