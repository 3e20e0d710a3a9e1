"""The sales mart as lazy layers over one folder of delivered extracts.

Every layer is a DataFrame plan that runs no Spark job, and the layers stack as
projections and joins that Catalyst collapses, prunes and pushes down to the
Parquet scans. Only ``line_tasks`` counts the delivered lines.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import conform, publish, tasks
from salesmart.schemas import EXTRACTS
from salesmart.sources.extracts import read_csv, read_extract


def extract_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where the extract ``name`` lies in a delivery folder: ``<data_dir>/<name>.<fmt>``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


class SalesMart:
    """Raw, store and publish layers of one delivery, built on demand.

    ``fmt`` is the delivery format of the three extracts ("parquet" or
    "csv"); either way the declared schemas bind by position. With
    ``infer=True`` (CSV only) the reader infers each column's type instead,
    at the cost of an extra pass over each file; columns are still named by
    position, and the store layer brings whatever types were inferred to the
    store schema. Inference reads 'true' as a boolean, so such a flag counts
    as set, unlike with the declared text schema.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet", infer: bool = False):
        if infer and fmt != "csv":
            raise ValueError("type inference applies to CSV deliveries only")
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.infer = infer

    def _raw(self, extract: str) -> DataFrame:
        _, _, schema, _ = EXTRACTS[extract]
        path = extract_path(self.data_dir, extract, self.fmt)
        if self.infer:
            inferred = read_csv(self.spark, path)
            return inferred.toDF(*schema.fieldNames()[: len(inferred.columns)])
        return read_extract(self.spark, path, schema, self.fmt)

    # Raw layer: the extracts as delivered, typed only by their declared schemas.
    @cached_property
    def raw_products(self) -> DataFrame:
        return self._raw("products")

    @cached_property
    def raw_sales_header(self) -> DataFrame:
        return self._raw("sales_order_header")

    @cached_property
    def raw_sales_detail(self) -> DataFrame:
        return self._raw("sales_order_detail")

    def raw_layer(self) -> dict[str, DataFrame]:
        return {
            "raw_products": self.raw_products,
            "raw_sales_header": self.raw_sales_header,
            "raw_sales_detail": self.raw_sales_detail,
        }

    # Store layer: typed and trimmed, every raw row kept.
    @cached_property
    def store_products(self) -> DataFrame:
        return conform.store_products(self.raw_products)

    @cached_property
    def store_sales_header(self) -> DataFrame:
        return conform.store_sales_header(self.raw_sales_header)

    @cached_property
    def store_sales_detail(self) -> DataFrame:
        return conform.store_sales_detail(self.raw_sales_detail)

    def store_layer(self) -> dict[str, DataFrame]:
        return {
            "store_products": self.store_products,
            "store_sales_header": self.store_sales_header,
            "store_sales_detail": self.store_sales_detail,
        }

    # Publish layer.
    @cached_property
    def publish_product(self) -> DataFrame:
        return publish.publish_product(self.store_products)

    def publish_orders(self, compat: bool = False) -> DataFrame:
        return publish.publish_orders(self.store_sales_detail, self.store_sales_header, compat=compat)

    @cached_property
    def line_tasks(self) -> int:
        """Tasks needed to give each ``LINES_PER_TASK`` order lines. Counting these reads the footers of Parquet files only."""
        return math.ceil(self.raw_sales_detail.count() / tasks.LINES_PER_TASK)

    def whole_orders(self) -> DataFrame:
        """Published lines, dealt out by order to tasks of a steady size: for work that looks at an order's lines together."""
        lines, headers = (tasks.dealt(df, self.line_tasks, "SalesOrderID") for df in (self.store_sales_detail, self.store_sales_header))
        return publish.publish_orders(lines, headers)

    def publish_layer(self, compat: bool = False) -> dict[str, DataFrame]:
        orders_name = "publish_orders_compat" if compat else "publish_orders"
        return {"publish_product": self.publish_product, orders_name: self.publish_orders(compat)}

    def lines_with_product(self, compat: bool = False) -> DataFrame:
        """Published lines joined to the published product master: the base of both questions."""
        return publish.join_orders_product(self.publish_orders(compat), self.publish_product)
