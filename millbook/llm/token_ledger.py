"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, struct

from millbook.llm.corpus import checkpoint
from millbook.llm.tokenizing import TOKEN_ID_DTYPE, packed_token_ids, tokenizer_file
from millbook.operators.skipping import KeySet
from millbook.sources.layout import Layout
from millbook.sources.storage import Location

_GROUP_KEY = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def tokenizer_version(tokenizer: str) -> str:
    """Return the file's name and content hash, so that counts from different vocabularies are never summed."""
    file = tokenizer_file(tokenizer)
    return f"{file.stem}@{hashlib.sha256(file.read_bytes()).hexdigest()[:12]}"


def count_tokens(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for every row, including duplicates.

    Texts are not truncated, and null or empty text has zero tokens. Other columns are ignored, and empty input returns
    no rows.
    """
    n_tokens = (
        length(packed_token_ids(docs.sparkSession, "text", tokenizer))
        / TOKEN_ID_DTYPE.itemsize
    )
    version = lit(tokenizer_version(tokenizer))
    return docs.select(
        "doc_id",
        "source",
        "lang",
        version.alias("tokenizer"),
        n_tokens.cast("long").alias("n_tokens"),
    )


class TokenLedger:
    """Stores signed per-document entries and their aggregated totals as Parquet under ``path``.

    Each batch writes its entries and the updated totals to a new directory, then commits by creating an empty marker
    file named after it. A batch that fails before then is invisible and safe to retry. Assumes a single writer.

    Entries are sorted by ID, so a commit reads only those row groups of earlier batches that may contain its documents.
    It still opens a file from every batch since the last call to ``compact``.
    """

    def __init__(self, spark: SparkSession, path: str, row_group_bytes: int = 1 << 20):
        self._spark = spark
        self._layout = Layout(("doc_id",), row_group_bytes)
        self._location = Location(spark, path)

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply ``changes``, in the output schema of ``count_tokens``, unless the batch is already committed.

        Each row upserts the count, source and language for its ``doc_id`` and ``tokenizer``. A null ``n_tokens``
        deletes the document, or is a no-op if it does not exist. If a document has multiple rows, a delete takes
        precedence, followed by the greatest count, source and language. Rows with a null ID are always appended and
        cannot be updated. Null sources, languages and tokenizers form their own groups. Other columns are ignored, and
        an empty batch leaves the totals unchanged.

        Batch IDs must be increasing. Can be passed to ``foreachBatch``. Returns whether the batch was new.
        """
        batch_dirs = self._folders()
        if batch_id in batch_dirs:
            return False
        if batch_id < max(batch_dirs, default=0):
            raise ValueError(
                f"batch {batch_id} comes too late: ids start at 0 or above and must rise"
            )

        name = f"{batch_id}-{uuid.uuid4().hex}"
        batch_dir = (self._location / "batches" / name).path
        self._write_entries(self._signed_entries(changes), batch_dir)
        deltas = self._read([batch_dir], "entries", _ENTRIES_SCHEMA).drop("doc_id")
        _net_totals(self.totals().unionByName(deltas), _GROUP_KEY).write.parquet(
            f"{batch_dir}/totals"
        )
        (self._location / "commits" / name).touch()
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty group, as of the latest batch or batch ``as_of``."""
        batch_dirs = [
            path
            for batch_id, path in self._folders().items()
            if as_of is None or batch_id <= as_of
        ]
        return self._read(batch_dirs[-1:], "totals", _TOTALS_SCHEMA)

    def entries(self) -> DataFrame:
        """Return all signed entries. A document's entries sum to its current count."""
        return self._read(list(self._folders().values()), "entries", _ENTRIES_SCHEMA)

    def compact(self) -> None:
        """Compact all committed batches into net entries, range-partitioned by ID, for later commits to read instead.

        Results are unchanged and nothing is deleted. Like a batch, a compaction is visible only once fully written.
        """
        if len(batch_dirs := self._uncompacted()) > 1:
            name = f"{max(self._folders())}-{uuid.uuid4().hex}"
            compacted = _net_totals(
                self._read(batch_dirs, "entries", _ENTRIES_SCHEMA),
                ["doc_id", *_GROUP_KEY],
            )
            self._write_entries(compacted, (self._location / "batches" / name).path)
            (self._location / "compactions" / name).touch()

    def _uncompacted(self) -> list[str]:
        """Return the minimal set of directories covering all entries: the latest compaction and subsequent batches."""
        last_compacted_id, compaction_dir = max(
            self._folders("compactions").items(), default=(-1, None)
        )
        newer_dirs = [
            path
            for batch_id, path in self._folders().items()
            if batch_id > last_compacted_id
        ]
        return [compaction_dir, *newer_dirs] if compaction_dir else newer_dirs

    def _write_entries(self, entries: DataFrame, batch_dir: str) -> None:
        self._layout.writer(
            self._layout.sorted(entries.repartitionByRange("doc_id"))
        ).parquet(f"{batch_dir}/entries")

    def _signed_entries(self, changes: DataFrame) -> DataFrame:
        """Return the changed documents' new counts minus their stored entries, without shuffling any other entries."""
        key = struct("doc_id", "tokenizer").alias("key")
        group_cols = (col(name).cast("string") for name in _GROUP_KEY)
        changes = checkpoint(
            changes.select(
                col("doc_id").cast("long"), *group_cols, col("n_tokens").cast("long")
            )
        )
        with_id = changes.filter("doc_id IS NOT NULL")

        top_row = F.max(
            struct(col("n_tokens").isNull(), "n_tokens", "source", "lang")
        ).alias("winner")
        deduped = (
            with_id.groupBy(key)
            .agg(top_row)
            .select("key.*", "winner.n_tokens", "winner.source", "winner.lang")
        )
        upserts = deduped.unionByName(changes.filter("doc_id IS NULL")).filter(
            "n_tokens IS NOT NULL"
        )
        stored = self._read(self._uncompacted(), "entries", _ENTRIES_SCHEMA)
        previous = KeySet(with_id.select("doc_id", key)).matching(
            stored.select("*", key)
        )
        retractions = previous.drop("key").withColumns(
            {"n_docs": -col("n_docs"), "n_tokens": -col("n_tokens")}
        )
        return _net_totals(
            upserts.withColumn("n_docs", lit(1)).unionByName(retractions),
            ["doc_id", *_GROUP_KEY],
        )

    def _folders(self, marker_dir: str = "commits") -> dict[int, str]:
        """Map batch IDs, in ascending order, to the directories of committed batches or compactions."""
        commits = sorted(
            (int(name.partition("-")[0]), name)
            for name in (self._location / marker_dir).names()
        )
        return {
            batch_id: f"{self._location.path}/batches/{name}"
            for batch_id, name in commits
        }

    def _read(self, batch_dirs: list[str], dataset: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{batch_dir}/{dataset}" for batch_dir in batch_dirs)
        )


def _net_totals(deltas: DataFrame, keys: list[str]) -> DataFrame:
    totals = deltas.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return totals.filter("n_docs != 0 OR n_tokens != 0")
