"""Registry of the queries and tables that can be run by name. New definitions are discovered automatically."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from millbook.plans import Report
from millbook.streaming.live_table import LiveTable

_PACKAGES = (
    "millbook.reports",
    "millbook.loads",
    "millbook.streaming",
    "millbook.models",
)


def _public_objects() -> Iterator[object]:
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            yield from (
                obj for name, obj in members.items() if not name.startswith("_")
            )


def _is_query(obj: object) -> bool:
    return inspect.isfunction(obj) and inspect.getfullargspec(obj).args == [
        "spark",
        "source",
    ]


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions with the signature ``(spark, source, **options)``, keyed by name."""
    return {obj.__name__: obj for obj in _public_objects() if _is_query(obj)}


def reports() -> dict[str, Report]:
    """Return the report tables that are loaded per run date, keyed by name."""
    return {obj.name: obj for obj in _public_objects() if isinstance(obj, Report)}


def live_tables() -> dict[str, LiveTable]:
    """Return the tables maintained by streaming queries, keyed by name."""
    return {obj.name: obj for obj in _public_objects() if isinstance(obj, LiveTable)}
