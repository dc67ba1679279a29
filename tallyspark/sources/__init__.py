"""Readers and writers for the revenue tables."""

from tallyspark.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
