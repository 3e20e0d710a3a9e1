"""Which earlier purchases returned units were taken from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.tasks import dealt

GROUP = ["CustomerID", "ProductID"]


def match_returns(orders: DataFrame, tasks: int = 0) -> DataFrame:
    """Match returned units to the customer's earlier purchases of the product, oldest first.

    Lay the units a customer bought of a product end to end, in order of
    purchase, and the units they returned likewise. A return then takes the
    purchases that its stretch lies over, so every end of a purchase or a return
    cuts the line into pieces that belong to one of each. A return can't take
    units bought after it: where more has come back than was bought so far, the
    excess is unmatched for good, and later stretches start that much earlier.
    The greatest excess so far is a running minimum, so nothing is looked up row
    by row, and no purchase is paired with a return that doesn't take from it.

    ``orders`` are published order lines; rows that share a line id are copies.
    One row per return and purchase, with the units taken, and one per return
    with unmatched units, whose PurchaseDetailID is null. Lines without
    customer, product or order date match nothing. A task handles one customer's
    lines of one product at a time; give the number of ``tasks`` where there are
    many lines (see ``salesmart.operators.tasks``).
    """
    lines = orders.where("OrderQty != 0").select(*GROUP, "OrderDate", "SalesOrderDetailID", F.col("OrderQty").cast("bigint").alias("qty"))
    known = " AND ".join(f"{c} IS NOT NULL" for c in (*GROUP, "OrderDate"))
    # Partitioned by group at once, so that neither removing copies nor the running sums shuffle again.
    events = dealt(lines.where(known).repartition(*GROUP), tasks, *GROUP).distinct()

    in_time = Window.partitionBy(*GROUP).orderBy("OrderDate", "SalesOrderDetailID")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    summed = events.select(
        *GROUP, "OrderDate", "SalesOrderDetailID", "qty",
        F.sum(F.greatest("qty", F.lit(0))).over(so_far).alias("bought"), F.sum("qty").over(so_far).alias("left"),
    )
    excess = summed.withColumn("excess", F.greatest(-F.min("left").over(so_far), F.lit(0)))
    placed = excess.select(
        *GROUP, "SalesOrderDetailID", "qty",
        # Units taken so far are those returned less the excess; returned = bought - left.
        F.when(F.col("qty") > 0, F.col("bought")).otherwise(F.col("bought") - F.col("left") - F.col("excess")).alias("end"),
        (F.col("excess") - F.coalesce(F.lag("excess").over(in_time), F.lit(0))).alias("unmatched"),
    )
    takes = (F.col("qty") < 0) & (F.col("unmatched") < -F.col("qty"))
    backwards = Window.partitionBy(*GROUP).orderBy(F.desc("end"))
    from_here_on = backwards.rangeBetween(Window.unboundedPreceding, 0)

    def nearest(line):
        """The line whose stretch ends here or next after."""
        return F.last(line, ignorenulls=True).over(from_here_on)

    pieces = placed.select(
        "SalesOrderDetailID", "unmatched",
        nearest(F.when(takes, F.col("SalesOrderDetailID"))).alias("taken_by"),
        nearest(F.when(F.col("qty") > 0, F.col("SalesOrderDetailID"))).alias("taken_from"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("units"),
    )
    found = F.array(
        F.struct(F.col("taken_by").alias("ReturnDetailID"), F.col("taken_from").alias("PurchaseDetailID"), F.when(F.col("taken_by").isNotNull(), F.col("units")).alias("units")),
        F.struct(F.col("SalesOrderDetailID").alias("ReturnDetailID"), F.lit(None).cast("bigint").alias("PurchaseDetailID"), F.col("unmatched").alias("units")),
    )
    unknown = lines.where(f"qty < 0 AND NOT ({known})").distinct()
    return pieces.select(F.inline(found)).where("units > 0").unionByName(
        unknown.select(F.col("SalesOrderDetailID").alias("ReturnDetailID"), F.lit(None).cast("bigint").alias("PurchaseDetailID"), (-F.col("qty")).alias("units"))
    )
