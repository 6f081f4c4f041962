"""Generate extracts with years of synthetic history by copying a sample with backdated timestamps and distinct IDs."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from millbook.sources.schemas import SCHEMAS

FACT_TABLES = (
    *("ledger_entries", "document_lines", "delivery_lines", "monthly_figures"),
    *(
        "stock_ages",
        "request_lines",
        "process_steps",
        "warranty_records",
        "dated_terms",
    ),
)
# Configuration records stored in the fact tables; these are excluded from the historical copies.
_CONFIG_KINDS = pa.array(
    ["DEALER", "SPACE_QUOTA", "TRUCK", "SPACE", "QUOTA", "TARIFF", "BUNDLE"]
)
_DATE_OFFSET_DAYS = 1200
_ID_OFFSET = 10**12


def aged(table: pa.Table, periods: int) -> pa.Table:
    """Return ``table`` without config records, shifting its dates, IDs and document numbers back by ``periods`` offsets."""

    def shift_column(name: str, values: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_date(values.type):
            return pc.subtract(
                values.cast(pa.int32()),
                pa.scalar(periods * _DATE_OFFSET_DAYS, pa.int32()),
            ).cast(values.type)
        if pa.types.is_timestamp(values.type):
            return pc.subtract(
                values,
                pa.scalar(periods * _DATE_OFFSET_DAYS * 86_400, pa.duration("s")),
            )
        needs_id_offset = values.type == pa.int64() and name != "party_id"
        return pc.subtract(values, periods * _ID_OFFSET) if needs_id_offset else values

    if "kind" in table.column_names:
        table = table.filter(pc.invert(pc.is_in(table["kind"], _CONFIG_KINDS)))
    return pa.table(
        {name: shift_column(name, table[name]) for name in table.column_names}
    )


def write_long_history(sample_dir: Path, output_dir: Path, n_copies: int) -> str:
    """Copy the sample to ``output_dir``, adding ``n_copies`` backdated copies of each fact table in a separate file."""
    for name in SCHEMAS:
        table, table_dir = (
            pq.read_table(sample_dir / f"{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
        table_dir.mkdir(parents=True)
        if name in FACT_TABLES:
            pq.write_table(
                pa.concat_tables(
                    aged(table, periods) for periods in range(n_copies, 0, -1)
                ),
                table_dir / "past.parquet",
            )
        pq.write_table(table, table_dir / "present.parquet")
    return str(output_dir)
