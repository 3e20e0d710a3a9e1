"""Every report against the same question stated in DuckDB SQL, on a clean and on an odd delivery."""

from __future__ import annotations

import pytest

from salesmart.plans import duckdb_sql as sql
from salesmart.plans import jobs
from salesmart.plans import queries as q
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import delivery

# name -> (Spark plan of (spark, data_dir), DuckDB SQL, whether row order is part of the result)
CASES = {
    "primary_key_audit_products": (q.primary_key_audit_products, sql.PRIMARY_KEY_AUDIT_PRODUCTS, False),
    "primary_key_audit_header": (q.primary_key_audit_header, sql.PRIMARY_KEY_AUDIT_HEADER, False),
    "primary_key_audit_detail": (q.primary_key_audit_detail, sql.PRIMARY_KEY_AUDIT_DETAIL, False),
    "foreign_key_audit_order": (q.foreign_key_audit_order, sql.FOREIGN_KEY_AUDIT_ORDER, False),
    "foreign_key_audit_product": (q.foreign_key_audit_product, sql.FOREIGN_KEY_AUDIT_PRODUCT, False),
    "orders_without_lines": (q.orders_without_lines, sql.ORDERS_WITHOUT_LINES, False),
    "cast_failure_report": (q.cast_failure_report, sql.CAST_FAILURE_REPORT, False),
    "header_validation_quarantine": (jobs.header_validation_quarantine, sql.HEADER_VALIDATION_QUARANTINE, False),
    "category_backfill_summary": (q.category_backfill_summary, sql.CATEGORY_BACKFILL_SUMMARY, False),
    "negative_lead_time_orders": (q.negative_lead_time_orders, sql.NEGATIVE_LEAD_TIME_ORDERS, False),
    "trim_text": (q.trim_text, sql.TRIM_TEXT, False),
    "cast_integer": (q.cast_integer, sql.CAST_INTEGER, False),
    "cast_date": (q.cast_date, sql.CAST_DATE, False),
    "parse_flag": (q.parse_flag, sql.PARSE_FLAG, False),
    "fill_missing_color": (q.fill_missing_color, sql.FILL_MISSING_COLOR, False),
    "backfill_category": (q.backfill_category, sql.BACKFILL_CATEGORY, False),
    "line_extended_price": (q.line_extended_price, sql.LINE_EXTENDED_PRICE, False),
    "business_days_compat": (q.business_days_compat_orders, sql.BUSINESS_DAYS_COMPAT, False),
    "business_days_exact": (q.business_days_exact_orders, sql.BUSINESS_DAYS_EXACT, False),
    "business_days_exact_lineitem": (q.business_days_lineitem, sql.BUSINESS_DAYS_EXACT_LINEITEM, False),
    "order_year": (q.order_year_of_orders, sql.ORDER_YEAR, False),
    "raw_layer_load": (jobs.raw_layer_load, sql.RAW_LAYER_LOAD, False),
    "layer_views": (jobs.layer_views, sql.LAYER_VIEWS, False),
    "layer_tables": (jobs.layer_tables, sql.LAYER_TABLES, False),
    "store_layer_build": (jobs.store_layer_build, sql.STORE_LAYER_BUILD, False),
    "store_products": (q.store_products, sql.STORE_PRODUCTS, False),
    "store_sales_header": (q.store_sales_header, sql.STORE_SALES_HEADER, False),
    "store_sales_detail": (q.store_sales_detail, sql.STORE_SALES_DETAIL, False),
    "publish_product": (q.publish_product, sql.PUBLISH_PRODUCT, False),
    "publish_orders": (q.publish_orders, sql.PUBLISH_ORDERS, False),
    "publish_orders_compat": (q.publish_orders_compat, sql.PUBLISH_ORDERS_COMPAT, False),
    "revenue_by_color_year": (q.revenue_by_color_year, sql.REVENUE_BY_COLOR_YEAR, False),
    "top_color_per_year": (q.top_color_per_year, sql.TOP_COLOR_PER_YEAR, True),
    "sales_mart_build": (jobs.sales_mart_build, sql.TOP_COLOR_PER_YEAR, True),
    "sql_over_published": (jobs.sql_over_published, sql.TOP_COLOR_PER_YEAR, True),
    "avg_lead_time_by_category": (q.avg_lead_time_by_category, sql.AVG_LEAD_TIME_BY_CATEGORY, True),
    "avg_lead_time_by_category_compat": (q.avg_lead_time_by_category_compat, sql.AVG_LEAD_TIME_BY_CATEGORY_COMPAT, True),
    "sales_mart_build_compat": (jobs.sales_mart_build_compat, sql.AVG_LEAD_TIME_BY_CATEGORY_COMPAT, True),
    "top_customers_by_revenue": (q.top_customers_by_revenue, sql.TOP_CUSTOMERS_BY_REVENUE, False),
    "order_totals": (q.order_totals, sql.ORDER_TOTALS, False),
    "freight_by_year": (q.freight_by_year, sql.FREIGHT_BY_YEAR, False),
    "unshipped_orders": (q.unshipped_orders, sql.UNSHIPPED_ORDERS, False),
    "product_sales_summary": (q.product_sales_summary, sql.PRODUCT_SALES_SUMMARY, False),
    "revenue_by_color": (q.revenue_by_color, sql.REVENUE_BY_COLOR, False),
    "filter_known_color": (q.filter_known_color, sql.FILTER_KNOWN_COLOR, False),
    "filter_complete_rows": (q.filter_complete_rows, sql.FILTER_COMPLETE_ROWS, False),
    "join_detail_header": (q.join_detail_header, sql.JOIN_DETAIL_HEADER, False),
    "join_orders_product": (q.join_orders_product, sql.JOIN_ORDERS_PRODUCT, False),
    "rank_colors_in_year": (q.rank_colors_in_year, sql.RANK_COLORS_IN_YEAR, False),
    "preview_publish_orders": (q.preview_publish_orders, sql.PREVIEW_PUBLISH_ORDERS, True),
    "revenue_by_category_year": (q.revenue_by_category_year, sql.REVENUE_BY_CATEGORY_YEAR, False),
    "revenue_by_year_month": (q.revenue_by_year_month, sql.REVENUE_BY_YEAR_MONTH, False),
    "top_products_per_year": (q.top_products_per_year, sql.TOP_PRODUCTS_PER_YEAR, False),
    "color_revenue_share_by_year": (q.color_revenue_share_by_year, sql.COLOR_REVENUE_SHARE_BY_YEAR, False),
    "color_revenue_yoy": (q.color_revenue_yoy, sql.COLOR_REVENUE_YOY, False),
    "cumulative_revenue_by_month": (q.cumulative_revenue_by_month, sql.CUMULATIVE_REVENUE_BY_MONTH, False),
    "lead_time_by_subcategory": (q.lead_time_by_subcategory, sql.LEAD_TIME_BY_SUBCATEGORY, False),
    "lead_time_by_year": (q.lead_time_by_year, sql.LEAD_TIME_BY_YEAR, False),
    "lead_time_by_online_flag": (q.lead_time_by_online_flag, sql.LEAD_TIME_BY_ONLINE_FLAG, False),
    "revenue_by_sales_person_year": (q.revenue_by_sales_person_year, sql.REVENUE_BY_SALES_PERSON_YEAR, False),
    "product_version_conflicts": (q.product_version_conflicts, sql.PRODUCT_VERSION_CONFLICTS, False),
    "discount_above_price_lines": (q.discount_above_price_lines, sql.DISCOUNT_ABOVE_PRICE_LINES, False),
    "returns_by_year": (q.returns_by_year, sql.RETURNS_BY_YEAR, False),
    "account_concentration": (q.account_concentration, sql.ACCOUNT_CONCENTRATION, False),
    "revenue_reconciliation": (q.revenue_reconciliation, sql.REVENUE_RECONCILIATION, False),
    "frequently_bought_together": (q.frequently_bought_together, sql.FREQUENTLY_BOUGHT_TOGETHER, False),
    "customer_cohort_retention": (q.customer_cohort_retention, sql.CUSTOMER_COHORT_RETENTION, False),
    "daily_order_backlog": (q.daily_order_backlog, sql.DAILY_ORDER_BACKLOG, False),
    "freight_allocation": (q.freight_allocation, sql.FREIGHT_ALLOCATION, False),
    "price_outliers": (q.price_outliers, sql.PRICE_OUTLIERS, False),
    "audit_sample_by_value": (q.audit_sample_by_value, sql.AUDIT_SAMPLE_BY_VALUE, False),
    "revenue_rollup": (q.revenue_rollup, sql.REVENUE_ROLLUP, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    plan, text, ordered = CASES[name]
    data_dir = delivery(folder)
    actual = plan(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, text)
    assert_same_rows(actual, expected, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_distinct_customers_within_bound(spark, folder):
    data_dir = delivery(folder)
    exact = {row[0]: (row[1], row[2]) for row in duckdb_rows(data_dir, sql.EXACT_DISTINCT_CUSTOMERS_BY_YEAR)}
    approx = {r.Year: (r.Customers, r.line_count) for r in q.approx_distinct_customers_by_year(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for year, (customers, lines) in approx.items():
        assert lines == exact[year][1]
        assert abs(customers - exact[year][0]) <= 0.05 * exact[year][0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_lead_time_quantiles_within_rank_error(spark, folder):
    data_dir = delivery(folder)
    groups: dict[str, list[int]] = {}
    for category, lead in duckdb_rows(data_dir, sql.EXACT_LEAD_TIMES_BY_CATEGORY):
        groups.setdefault(category, []).append(lead)
    rows = q.approx_lead_time_quantiles_by_category(spark, data_dir).collect()
    assert {r.ProductCategoryName for r in rows} == set(groups)
    for r in rows:
        values = groups[r.ProductCategoryName]
        n = len(values)
        assert r.OrderCount == n
        for p, v in ((0.5, r.LeadTimeP50), (0.9, r.LeadTimeP90)):
            assert v in values
            assert sum(1 for x in values if x <= v) >= (p - 0.01) * n
            assert sum(1 for x in values if x < v) <= (p + 0.01) * n
