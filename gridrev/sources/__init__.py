"""Sources and sinks: Parquet tables, table streams and broker messages."""
from gridrev.sources.tables import read_table, stream_table

__all__ = ["read_table", "stream_table"]
