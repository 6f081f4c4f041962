"""Millbook: a manufacturer's operational reports as PySpark jobs."""

from millbook.plans import Report, Run
from millbook.rules import Rules
from millbook.session import create_session
from millbook.sources import CatalogTable, Files, Sources

__all__ = [
    "CatalogTable",
    "Files",
    "Report",
    "Rules",
    "Run",
    "Sources",
    "create_session",
]
