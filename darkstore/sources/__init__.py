"""Table schemas, loading and validated ingestion."""

from darkstore.sources.tables import SCHEMAS, TABLE_NAMES, load_tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "load_tables", "read_table"]
