"""Readers for the tracking, registry and serving tables."""

from trackfold.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
