"""Readers for source extracts and writers for report tables."""

from millbook.sources.bindings import CatalogTable, Files, Sources
from millbook.sources.tables import PartitionedTable

__all__ = ["CatalogTable", "Files", "PartitionedTable", "Sources"]
