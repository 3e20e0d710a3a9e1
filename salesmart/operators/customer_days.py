"""How many different customers bought in any period, told from one small summary per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECISION = 14  # 2 ** 14 counters: a standard error of 0.8 %, at 16 KB a day at most


def daily_customers(orders: DataFrame) -> DataFrame:
    """One row per order date: ``day`` and a sketch of its ``customers``. Lines without a customer or date don't count."""
    bought = orders.where("CustomerID IS NOT NULL AND OrderDate IS NOT NULL")
    return bought.groupBy(F.col("OrderDate").alias("day")).agg(F.hll_sketch_agg("CustomerID", F.lit(PRECISION)).alias("customers"))


def customers_between(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (first_day, last_day) with the estimated number of different ``customers`` of each.

    Summaries are merged into months first. A period is then put together from
    the months that lie in it whole and the days left at both ends. Periods
    without any customer have no row.
    """

    def part(d: Column) -> Column:
        """The month of a day if all of it lies in the period, otherwise the day."""
        whole = (F.trunc(d, "month") >= F.col("first_day")) & (F.last_day(d) <= F.col("last_day"))
        return F.struct(F.when(whole, F.trunc(d, "month")).otherwise(d).alias("day"), whole.alias("is_month"))

    parts = F.transform(F.sequence("first_day", "last_day"), part)
    wanted = periods.select("first_day", "last_day", F.explode(F.array_distinct(parts)).alias("part")).select("first_day", "last_day", "part.*")
    months = summaries.groupBy(F.trunc("day", "month").alias("day")).agg(F.hll_union_agg("customers").alias("customers"))
    known = summaries.withColumn("is_month", F.lit(False)).unionByName(months.withColumn("is_month", F.lit(True)))
    merged = wanted.join(known, ["day", "is_month"]).groupBy("first_day", "last_day").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.withColumn("customers", F.hll_sketch_estimate("customers"))


def month_spans(summaries: DataFrame) -> DataFrame:
    """Every span (first_day, last_day) from one month with customers to the same or a later one."""
    months = summaries.agg(F.collect_set(F.trunc("day", "month")).alias("months"))  # one for each month of business
    first = months.select("months", F.explode("months").alias("first_day"))
    return first.select("first_day", F.explode("months").alias("last")).where("last >= first_day").select("first_day", F.last_day("last").alias("last_day"))
