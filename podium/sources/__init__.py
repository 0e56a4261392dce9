"""Reading and writing the standings tables.

Tables are Parquet datasets addressed by path, so the jobs run unchanged on a
local folder, HDFS or an object store. ``tables`` holds the table-level sources
and sinks; ``csv`` reads raw standings files.
"""

from podium.sources.tables import (
    append_table,
    create_tables,
    overwrite_table,
    range_bucket,
    read_lake,
    read_table,
    read_typed,
    replace_partitions,
    write_lake,
)

__all__ = [
    "append_table",
    "create_tables",
    "overwrite_table",
    "range_bucket",
    "read_lake",
    "read_table",
    "read_typed",
    "replace_partitions",
    "write_lake",
]
