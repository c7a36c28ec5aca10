"""Raw table readers, declared schemas and writers."""

from swelter.sources.readers import read_feed_csv, read_raw, read_table, table_path
from swelter.sources.sinks import write_extract, write_table

__all__ = ["read_feed_csv", "read_raw", "read_table", "table_path", "write_extract", "write_table"]
