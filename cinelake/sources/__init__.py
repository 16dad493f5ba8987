"""Typed readers and writers for the service's tables and logs."""

from cinelake.sources.schemas import TABLES, ddl, schema
from cinelake.sources.tables import Tables, read_stream, read_table, write_table

__all__ = ["TABLES", "Tables", "ddl", "read_stream", "read_table", "schema", "write_table"]
