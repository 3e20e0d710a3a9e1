"""Order lines as a file stream: publish them and keep both questions current.

Line files land in a folder and are read in arrival order, any number per
micro-batch. Headers and the product master are read whole as static tables
(a stream-static join per batch), unless headers arrive as a stream too. No watermark is set: a late line is
counted like any other and updates its old year's totals, and the state kept
is one row per group (years x colours, or categories), not per line.

Progress and state live in a checkpoint folder, and results go to durable
Parquet tables, so a stopped query restarts where it left off without losing
or repeating output. Run with ``available_now=True`` the query processes what
has landed and stops; a later run picks up only new files.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import order_year, rounded_mean
from salesmart.operators import conform, publish, tasks
from salesmart.schemas import COLOR_PLACEHOLDER, RAW_SALES_DETAIL, RAW_SALES_HEADER


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed order lines from Parquet files arriving in ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(RAW_SALES_DETAIL).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform.store_sales_detail(reader.parquet(landing_dir))


def header_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed order headers from Parquet files arriving in ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(RAW_SALES_HEADER).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform.store_sales_header(reader.parquet(landing_dir))


def _run(writer, checkpoint_dir: str, available_now: bool, state_partitions: int | None = None):
    """Start the query; with ``available_now`` wait until it has processed what has landed.

    ``state_partitions`` sets how many partitions hold state. The setting is
    read once, when the query starts; the session's own one is restored right
    after. Start queries of one session from one thread, since settings are
    session-wide for that moment.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    spark = SparkSession.active()
    wanted = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    previous = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        query = writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def publish_orders_stream(
    lines: DataFrame,
    store_header: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Append published order lines to the Parquet table at ``table_dir``.

    The file sink commits each batch exactly once through its own log, so a
    restart neither loses nor repeats rows. Lines whose order has no header
    produce nothing. Returns the streaming query (finished when ``available_now``).
    """
    published = publish.publish_orders(lines, store_header)
    writer = published.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    return _run(writer, checkpoint_dir, available_now)


MERGED_BATCHES = 64  # so many folders of arrivals become one


def _batches_merged(batch_id: int) -> int:
    """How many batches, this one the last, have their arrivals in one folder."""
    batches = 1
    while (batch_id + 1) % (batches * MERGED_BATCHES) == 0:
        batches *= MERGED_BATCHES
    return batches


def _folders(first: int, last: int) -> list[str]:
    """The few folders that hold the arrivals of these batches."""
    found = []
    while last >= first:
        merged = _batches_merged(last)
        found.append(f"{'merged' if merged > 1 else 'batch'}={last}")
        last -= merged
    return found


def _write_once(df: DataFrame, table_dir: str, folder: str) -> None:
    """Write ``df`` as a folder of the table, unless it is there from an earlier try.

    Readers skip names with a leading underscore, so they see the folder only
    once it is complete and gets its name.
    """
    context = df.sparkSession.sparkContext
    written, final = (context._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{name}") for name in (f"_{uuid.uuid4().hex}", folder))
    files = final.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(final):
        return
    df.write.parquet(written.toString())
    if not files.rename(written, final):
        raise OSError(f"cannot name {final}")


def _publish_arrivals(line_columns: list[str], header_columns: list[str], table_dir: str, arrived_dir: str):
    """foreachBatch writer that joins what came with what came before, and keeps both for later batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        def arrived(folders: list[str]) -> DataFrame:
            return batch.sparkSession.read.schema(batch.schema).parquet(*[f"{arrived_dir}/{f}" for f in folders])

        def both(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
            return rows.where("is_line").select(*line_columns), rows.where("NOT is_line").select(*header_columns)

        _write_once(batch, arrived_dir, f"batch={batch_id}")
        now, folders = arrived([f"batch={batch_id}"]), _folders(0, batch_id - 1)
        first, last = now.agg(F.min("SalesOrderID"), F.max("SalesOrderID")).first()
        before = (arrived(folders) if folders else now.limit(0)).where(F.col("SalesOrderID").between(first, last))
        rows = {(when, r.is_line): r["count"] for when, df in (("now", now), ("before", before)) for r in df.groupBy("is_line").count().collect()}
        (new_lines, new_headers), (old_lines, old_headers) = both(now), both(before)

        published = [publish.publish_orders(new_lines.limit(0), new_headers.limit(0))]
        for lines, n_lines, headers, n_headers in (
            (new_lines, rows.get(("now", True), 0), old_headers.unionByName(new_headers), rows.get(("before", False), 0) + rows.get(("now", False), 0)),
            (old_lines, rows.get(("before", True), 0), new_headers, rows.get(("now", False), 0)),
        ):
            if n_lines and n_headers:
                n = math.ceil(max(n_lines, n_headers) / tasks.LINES_PER_TASK)
                published.append(publish.publish_orders(*(tasks.dealt(df, n, "SalesOrderID") for df in (lines, headers))))
        _write_once(reduce(DataFrame.unionByName, published), table_dir, f"batch={batch_id}")
        merged = _batches_merged(batch_id)
        if merged > 1:
            whole = arrived([f"batch={batch_id}", *_folders(batch_id - merged + 1, batch_id - 1)])
            _write_once(whole.repartitionByRange("SalesOrderID"), arrived_dir, f"merged={batch_id}")

    return write


def publish_arriving_orders(
    lines: DataFrame,
    headers: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Append published order lines to the table at ``table_dir`` while lines and headers both keep arriving.

    A line waits until its header comes, and a header serves all lines after it,
    however long that takes: nothing is dropped for lateness. So every line and
    header is kept, as a header received again doubles lines published long ago.
    They lie as Parquet files below the checkpoint folder, and a batch is joined
    with those in its range of order ids: new lines with all headers, and new
    headers with earlier lines. Each batch adds one folder to the table, named
    by its column ``batch``. A batch is joined in ``state_partitions`` tasks, or
    the session's number, and in more where there are many lines.
    """
    arriving = lines.withColumn("is_line", F.lit(True)).unionByName(headers.withColumn("is_line", F.lit(False)), allowMissingColumns=True)
    publisher = _publish_arrivals(lines.columns, headers.columns, table_dir, f"{checkpoint_dir}/arrived")
    return _run(arriving.writeStream.foreachBatch(publisher), checkpoint_dir, available_now, state_partitions)


def _replace_each_batch(table_dir: str, finish=None):
    """foreachBatch writer that makes the full result of each batch the table's current state.

    Every batch has a folder of its own. Its name is entered in the table's
    list of states only after it is complete, so a stop at any moment leaves
    the previous state readable, and a repeated batch simply enters again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        state = f"state-{batch_id}-{uuid.uuid4().hex}"
        (finish(batch) if finish else batch).write.parquet(f"{table_dir}/{state}")
        entry = batch.sparkSession.range(1).select(F.lit(batch_id).alias("batch"), F.current_timestamp().alias("entered"), F.lit(state).alias("state"))
        entry.coalesce(1).write.mode("append").parquet(f"{table_dir}/states")

    return write


def current_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete result that a report stream has left at ``table_dir``."""
    states = spark.read.parquet(f"{table_dir}/states")
    newest = states.agg(F.max(F.struct("entered", "batch", "state"))["state"]).first()[0]
    return spark.read.parquet(f"{table_dir}/{newest}")


def _lines_with_product(lines: DataFrame, store_header: DataFrame, store_products: DataFrame) -> DataFrame:
    orders = publish.publish_orders(lines, store_header)
    return publish.with_product(orders, publish.publish_product(store_products))


def revenue_by_color_year_stream(
    lines: DataFrame,
    store_header: DataFrame,
    store_products: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int = 16,
):
    """Keep revenue per order year and known colour current in the table at ``table_dir``.

    Lines are joined and partially summed inside each task, so each batch
    shuffles one row per group and task; the state holds one row per group,
    which is why a few ``state_partitions`` suffice at any volume.
    """
    joined = _lines_with_product(lines, store_header, store_products)
    totals = (
        joined.where(F.col("Color") != F.lit(COLOR_PLACEHOLDER))
        .groupBy(order_year("OrderDate").alias("Year"), "Color")
        .agg(F.sum("TotalLineExtendedPrice").cast("decimal(38,4)").alias("TotalRevenue"))
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(table_dir))
    return _run(writer, checkpoint_dir, available_now, state_partitions)


def avg_lead_time_by_category_stream(
    lines: DataFrame,
    store_header: DataFrame,
    store_products: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int = 16,
):
    """Keep the mean exact lead time per category current in the table at ``table_dir``.

    State holds the integer sum and the count per category; the rounded mean
    is derived when each batch's result is written.
    """
    joined = _lines_with_product(lines, store_header, store_products)
    sums = (
        joined.where(F.col("ProductCategoryName").isNotNull())
        .groupBy("ProductCategoryName")
        .agg(
            F.sum("LeadTimeInBusinessDays").alias("_total"),
            F.count("LeadTimeInBusinessDays").cast("bigint").alias("OrderCount"),
        )
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("OrderCount") > 0).select(
            "ProductCategoryName",
            rounded_mean("_total", "OrderCount").alias("AvgLeadTimeInBusinessDays"),
            "OrderCount",
        )

    writer = sums.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(table_dir, finish))
    return _run(writer, checkpoint_dir, available_now, state_partitions)
