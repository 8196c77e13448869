"""Reading the retail tables and writing results."""

from tillpanel.sources.files import checkpoint_table, csv_scan, parquet_sink
from tillpanel.sources.tables import RetailTables, read_table

__all__ = ["RetailTables", "checkpoint_table", "csv_scan", "parquet_sink", "read_table"]
