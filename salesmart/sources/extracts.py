"""Reading delivered extracts and writing text copies of tables.

Extracts arrive as Parquet or as CSV with a header row. A declared schema is
bound by position: the n-th delivered column gets the n-th declared name and
type, whatever the header says, and a field that cannot be read as its
declared type becomes null while the rest of the row survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.functions.casts import conform_value


def bind_by_position(df: DataFrame, schema: StructType, extra: list | None = None) -> DataFrame:
    """Rename delivered columns positionally and give them the declared types.

    A type mismatch never fails: numeric text is parsed, anything unreadable
    becomes null. Casts between equal types are skipped, so a typed Parquet
    extract passes through as a plain projection that prunes and pushes down.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(
            f"extract has {len(df.columns)} columns, the declared schema needs {len(schema.fields)}"
        )
    delivered = df.schema.fields
    return df.select(
        *[
            conform_value(F.col(f"`{delivered[i].name}`"), delivered[i].dataType, field.dataType).alias(field.name)
            for i, field in enumerate(schema.fields)
        ],
        *(extra or []),
    )


def read_extract(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one delivered extract with its declared schema bound by position."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return bind_by_position(spark.read.format(fmt).load(path), schema)


def read_extract_with_position(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet extract with declared schema plus each row's delivery position.

    ``delivery_file`` is the file a row came in and ``delivery_row`` its row
    index within that file, both taken from the Parquet reader's file
    metadata, so delivery order survives any later shuffle.
    """
    raw = spark.read.parquet(path)
    return bind_by_position(
        raw,
        schema,
        extra=[
            F.col("_metadata.file_path").alias("delivery_file"),
            F.col("_metadata.row_index").alias("delivery_row"),
        ],
    )


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether text in a CSV file runs on over line ends: then some line holds an odd number of quotes."""
    return not spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool | None = None) -> DataFrame:
    """Read CSV with a header row.

    With ``schema`` the header names are ignored and columns bind by position;
    an unreadable field becomes null and its row is kept. Without it the
    reader infers types, which costs an extra pass over the file and can turn
    'true' into a boolean or '279.0' into a double.

    Text may hold line breaks, and then each file has to be one task. Unless
    ``multi_line`` says so, the lines are looked through first, so that large
    files without any are split.
    """
    if multi_line is None:
        multi_line = has_line_breaks(spark, path)
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header row, text kept exactly as it is.

    Null becomes an empty field. Outer spaces are preserved. ``single_file``
    funnels the output through one task, which suits only small extracts.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
