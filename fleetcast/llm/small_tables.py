"""Written tables that joins send to all executors while they are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.session import cut_lineage

#: Rows of three numbers up to which a join sends them to all executors (12 MB).
BROADCAST_ROWS = 500_000


def sized(table: DataFrame) -> DataFrame:
    """Written table, to be broadcast if its rows of a few numbers are few."""
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
