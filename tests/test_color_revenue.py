"""The colour report kept from deliveries equals the one over all rows, whatever came first."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import reports
from salesmart.operators.publish import join_orders_product, publish_orders, publish_product
from salesmart.plans import color_revenue
from salesmart.plans.mart import SalesMart
from tests.conftest import delivery


def over_all_rows(products, headers, lines):
    return sorted(map(str, reports.revenue_by_year(join_orders_product(publish_orders(lines, headers), publish_product(products)), "Color").collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_after_each_delivery(spark, tmp_path, folder):
    mart, table = SalesMart(spark, delivery(folder)), str(tmp_path / "report")
    products, headers, lines = mart.store_products.cache(), mart.store_sales_header.cache(), mart.store_sales_detail.cache()

    def part(df, key, n, of=3):
        return df.where(F.pmod(F.xxhash64(key), F.lit(of)) == n)

    # Colours made up for this test: some products come first in another one, or in none.
    other = products.withColumn("Color", F.when(F.col("ProductID") % 3 == 0, "Mauve").when(F.col("ProductID") % 3 == 1, F.col("Color")))
    color_revenue.start_report(spark, table)
    came = {"products": other, "headers": headers.limit(0), "lines": lines.limit(0)}
    for n, (new_products, new_headers, new_lines) in enumerate(
        [(other, part(headers, "SalesOrderID", 0), part(lines, "ProductID", 0)), (products.limit(0), part(headers, "SalesOrderID", 1), part(lines, "ProductID", 1)), (products, part(headers, "SalesOrderID", 2), part(lines, "ProductID", 2))]
    ):
        for _ in range(2):
            color_revenue.apply_delivery(f"day {n}", new_products, new_headers, new_lines, table)
        came = {"products": products if n == 2 else other, "headers": came["headers"].unionByName(new_headers), "lines": came["lines"].unionByName(new_lines)}
        assert sorted(map(str, color_revenue.report(spark, table).collect())) == over_all_rows(**came)
    for cached in (products, headers, lines):
        cached.unpersist()  # or plans of later tests read these
