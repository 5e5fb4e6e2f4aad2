"""Table sources and sinks."""

from fleetcast.sources.published import publish, read_all_versions, read_published, remove_older_versions
from fleetcast.sources.schemas import TABLES
from fleetcast.sources.tables import (
    read_csv,
    read_table,
    stage_table,
    table_path,
    write_csv,
    write_partitioned,
    write_table,
)

__all__ = [
    "TABLES",
    "publish",
    "read_all_versions",
    "read_csv",
    "read_published",
    "read_table",
    "remove_older_versions",
    "stage_table",
    "table_path",
    "write_csv",
    "write_partitioned",
    "write_table",
]
