"""Monthly demand by product: units sold, and forecasts for the next twelve months.

Months are counted as year * 12 + month - 1, so that a year earlier is 12 less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_GROWTH = 2.0  # of all sales from year to year, carried forward; the first years of a shop grow faster than it can go on
YEAR_AGO = "year_ago"
METHODS = (YEAR_AGO, "mean", "growing_mean", "half_year_mean", "blend")


def monthly_units(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units by product and month; copies of an order line count once, returns are negative. ``month_no`` is null for undated orders."""
    lines = orders.select("SalesOrderDetailID", "ProductID", "OrderDate", "OrderQty").dropDuplicates(["SalesOrderDetailID"])
    month_no = F.year("OrderDate") * 12 + F.month("OrderDate") - 1
    return (
        lines.groupBy("ProductID", month_no.alias("month_no")).agg(F.coalesce(F.sum("OrderQty"), F.lit(0)).cast("bigint").alias("units"))
        .join(products.select("ProductID"), "ProductID", "left_semi")
    )


def first_day(month_no: Column) -> Column:
    return F.make_date(F.floor(month_no / 12).cast("int"), (month_no % 12 + 1).cast("int"), F.lit(1))


def forecasts(units: DataFrame, first: int) -> DataFrame:
    """One row per product sold before month ``first`` and month of the year from there, with a forecast by each of ``METHODS``.

    Only sales before ``first`` are used. ``baseline_units`` are those of the
    same month a year earlier; forecasts are never negative.
    """
    known = units.where(F.col("month_no") < first)
    back = F.lit(first) - F.col("month_no")
    last, before = known.agg(F.sum(F.when(back <= 12, F.col("units"))), F.sum(F.when(back.between(13, 24), F.col("units")))).first()
    growth = min(max(last / before, 1 / MAX_GROWTH), MAX_GROWTH) if last and before and before > 0 else 1.0
    months = [F.coalesce(F.sum(F.when(back == 12 - i, F.col("units"))), F.lit(0)) for i in range(12)]
    by_product = known.groupBy("ProductID").agg(F.array(*months).alias("year"))

    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + x) / F.size(values)

    growing = mean(F.col("year")) * growth
    methods = {
        YEAR_AGO: F.col("baseline_units").cast("double"), "mean": mean(F.col("year")), "growing_mean": growing,
        "half_year_mean": mean(F.slice("year", 7, 6)), "blend": (F.col("baseline_units") + growing) / 2,
    }
    return by_product.select("ProductID", "year", F.posexplode("year").alias("ahead", "baseline_units")).select(
        "ProductID", (F.col("ahead") + first).alias("month_no"), "baseline_units", *[F.greatest(methods[m], F.lit(0.0)).alias(m) for m in METHODS]
    )


def with_actual(forecast: DataFrame, units: DataFrame) -> DataFrame:
    """Forecasts beside the units really sold, 0 where there were none."""
    sold = units.withColumnRenamed("units", "actual_units")
    return forecast.join(sold, ["ProductID", "month_no"], "left").fillna(0, ["actual_units"])


def best_method(units: DataFrame, first: int) -> str:
    """The method with the smallest absolute error over the twelve months from ``first``; last year's units where nothing was sold before."""
    errors = with_actual(forecasts(units, first), units).agg(*[F.sum(F.abs(F.col(m) - F.col("actual_units"))).alias(m) for m in METHODS]).first()
    return min(METHODS, key=lambda m: errors[m]) if errors[YEAR_AGO] is not None else YEAR_AGO
