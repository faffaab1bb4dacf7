"""Declared schemas and readers for market tables and raw files."""

from barspark.sources.schemas import SCHEMAS
from barspark.sources.tables import Market, read_table

__all__ = ["SCHEMAS", "Market", "read_table"]
