"""Sources and sinks: delivered extracts in, named views and Parquet tables out."""

from salesmart.sources.extracts import bind_by_position, read_csv, read_extract, write_csv
from salesmart.sources.layers import (
    fresh_dir,
    job_dir,
    register_layer,
    shared_dir,
    write_layer,
    write_table,
)

__all__ = [
    "bind_by_position",
    "fresh_dir",
    "job_dir",
    "read_csv",
    "read_extract",
    "register_layer",
    "shared_dir",
    "write_csv",
    "write_layer",
    "write_table",
]
