"""Fixed-schema readers and writers for the raw and derived tables."""

from demandcast.sources.readers import (
    read_csv, read_table, read_trip_batches, table_path, union_by_name,
)
from demandcast.sources.writers import write_table

__all__ = ["read_csv", "read_table", "read_trip_batches", "table_path",
           "union_by_name", "write_table"]
