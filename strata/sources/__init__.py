"""Table readers with declared schemas, and file sources and sinks."""

from strata.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
