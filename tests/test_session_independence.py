"""Results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

import pytest

from salesmart.plans import queries as q
from tests.conftest import delivery

PLANS = [q.store_sales_header, q.top_color_per_year, q.avg_lead_time_by_category, q.business_days_lineitem, q.cast_integer]


@pytest.fixture
def settings(spark):
    keys = ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")
    saved = {k: spark.conf.get(k) for k in keys}
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("plan", PLANS, ids=lambda p: p.__name__)
def test_same_rows_without_ansi_and_in_another_zone(settings, plan):
    spark = settings
    data_dir = delivery("odd")
    baseline = sorted(map(tuple, plan(spark, data_dir).collect()), key=repr)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    assert sorted(map(tuple, plan(spark, data_dir).collect()), key=repr) == baseline
