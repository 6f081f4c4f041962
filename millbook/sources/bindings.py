"""Bindings from logical source names to files, catalog tables or DataFrames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from millbook.functions.dates import on_or_before
from millbook.sources import footers
from millbook.sources.schemas import ROW_IDS, SCHEMAS
from millbook.sources.storage import Location

DEFAULT_GROUP = "staging"

# Code lookup tables are broadcast only if their total file size is within this limit.
BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Files:
    """A file or directory of files. Parquet and ORC columns are resolved by name, ignoring case and order."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class CatalogTable:
    """A table or view in the session's catalog. Columns are resolved by name, ignoring case and order."""

    name: str


# A DataFrame binding is used as is and only needs the columns that its consumers read.
Binding = Files | CatalogTable | DataFrame


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to the declared column names, order and types of source ``name``."""
    schema = StructType.fromDDL(SCHEMAS[name])
    input_names = {column.lower(): column for column in df.columns}
    missing = [column for column in schema.names if column not in input_names]
    if missing:
        raise ValueError(f"source {name} lacks columns: {', '.join(missing)}")
    return df.select(
        *(
            df[input_names[column.name]].cast(column.dataType).alias(column.name)
            for column in schema
        )
    )


@dataclass(frozen=True, eq=False)
class Sources:
    """Registry that resolves and reads source extracts.

    A source is identified by group and name. ``bindings`` configures individual sources; any other source in the
    current ``group`` defaults to ``<folder>/<name>.parquet``. Reports reference sources only by name, so changing
    ``group`` runs the same report against another group, such as a raw copy of the staging tables.
    """

    spark: SparkSession
    folder: str | None = None
    bindings: Mapping[tuple[str, str], Binding] = field(default_factory=dict)
    group: str = DEFAULT_GROUP
    loaded_by: dt.date | None = None
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _located: dict[tuple, list[tuple[int, int]]] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def of(cls, spark: SparkSession, source: str | Sources) -> Sources:
        """Return ``source`` if it is already a ``Sources`` instance; otherwise create one for that directory."""
        return source if isinstance(source, Sources) else cls(spark, str(source))

    def in_group(self, group: str) -> Sources:
        """Return the sources bound under ``group``. A different group doesn't inherit the ``folder`` fallback."""
        return self if group == self.group else replace(self, group=group, folder=None)

    def rebound(self, **bindings: Binding) -> Sources:
        """Return a copy with the given bindings overridden in the current group."""
        overrides = {(self.group, name): binding for name, binding in bindings.items()}
        return replace(self, bindings={**self.bindings, **overrides})

    def as_loaded_by(self, day: dt.date) -> Sources:
        """Return the sources as of the end of ``day``, excluding rows loaded later."""
        return replace(self, loaded_by=day)

    def binding(self, name: str) -> Binding:
        if name not in SCHEMAS:
            raise KeyError(f"unknown source {name}")
        if (self.group, name) in self.bindings:
            return self.bindings[self.group, name]
        if self.folder is None:
            raise KeyError(f"source {name} is not bound in group {self.group}")
        return Files(f"{self.folder.rstrip('/')}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read source ``name`` with its declared schema. Files are listed once, so a run sees a consistent set."""
        if name not in self._opened:
            match self.binding(name):
                case Files(path, file_format, options):
                    df = (
                        self.spark.read.schema(SCHEMAS[name])
                        .format(file_format)
                        .options(**options)
                        .load(path)
                    )
                case CatalogTable(table):
                    df = _conform_to_schema(self.spark.table(table), name)
                case bound_df:
                    df = bound_df
            if self.loaded_by is not None and "loaded_at" in df.columns:
                df = df.filter(on_or_before("loaded_at", self.loaded_by))
            self._opened[name] = df
        return self._opened[name]

    def ids_of_days(
        self, name: str, column: str, first: dt.date, last: dt.date
    ) -> list[tuple[int, int]]:
        """Return id ranges covering all rows whose ``column`` is in the inclusive date range. Reads metadata only."""
        binding = self.binding(name)
        lookup_key = (ROW_IDS[name], column, first, last)
        if not (isinstance(binding, Files) and binding.format == "parquet"):
            return [footers.FULL_ID_RANGE]
        if lookup_key not in self._located:
            self._located[lookup_key] = footers.ids_of_days(
                self.spark, self.read(name).inputFiles(), *lookup_key
            )
        return self._located[lookup_key]

    def _of_kind(self, name: str, kinds: tuple[str, ...]) -> DataFrame:
        return self.read(name).filter(col("kind").isin(*kinds))

    def ledger(self) -> DataFrame:
        return self.read("ledger_entries")

    def deliveries(self) -> DataFrame:
        return self.read("delivery_lines")

    def snapshots(self) -> DataFrame:
        return self.read("stock_ages")

    def tasks(self) -> DataFrame:
        return self.read("work_tasks")

    def items(self) -> DataFrame:
        return self.read("item_master")

    def parties(self) -> DataFrame:
        return self.read("parties")

    def documents(self, *kinds: str) -> DataFrame:
        return self._of_kind("document_lines", kinds)

    def figures(self, *kinds: str) -> DataFrame:
        return self._of_kind("monthly_figures", kinds)

    def requests(self, *kinds: str) -> DataFrame:
        return self._of_kind("request_lines", kinds)

    def steps(self, *kinds: str) -> DataFrame:
        return self._of_kind("process_steps", kinds)

    def terms(self, *kinds: str) -> DataFrame:
        return self._of_kind("dated_terms", kinds)

    def warranty_records(self, *kinds: str) -> DataFrame:
        return self._of_kind("warranty_records", kinds)

    def codes(self, *kinds: str) -> DataFrame:
        return self._of_kind("master_codes", kinds)

    def lookup(
        self, kind: str, key: str, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        """Return the lookup table for ``kind``, with ``code`` aliased to the join key ``key``, plus ``columns``."""
        codes = self.codes(kind) if where is None else self.codes(kind).filter(where)
        return self.broadcast_codes(codes.select(col("code").alias(key), *columns))

    def broadcast_codes(self, codes: DataFrame) -> DataFrame:
        """Add a broadcast hint if the master code files are small enough; otherwise Spark picks the join strategy."""
        return broadcast(codes) if self.codes_are_small else codes

    @cached_property
    def codes_are_small(self) -> bool:
        binding = self.binding("master_codes")
        if not isinstance(binding, Files):
            return False
        location = Location(self.spark, binding.path)
        return location.exists() and location.size() <= BROADCAST_LIMIT_BYTES
