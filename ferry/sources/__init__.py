"""Typed readers for the control tables and the raw change files."""

from ferry.sources.tables import Catalog, load_tables, read_table

__all__ = ["Catalog", "load_tables", "read_table"]
