"""Readers: stored tables, the quote feed, market-service responses and files."""

from tickerlake.sources.tables import read_table

__all__ = ["read_table"]
