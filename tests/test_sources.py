import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from millbook import CatalogTable, Files, Sources
from millbook.operators import skipping
from millbook.reports.finance.consolidation import consolidated_balances
from millbook.reports.logistics.fulfilment import fulfilment_by_industry
from millbook.sources import bindings, storage
from millbook.sources.schemas import SCHEMAS
from millbook.sources.storage import broadcast_if_small, get_checkpoint_dir
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
    read_sql,
)


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schema_matches_extract_schema(spark, sample, name):
    assert (
        Sources(spark, sample).read(name).schema
        == spark.read.parquet(f"{sample}/{name}.parquet").schema
    )


def test_report_output_is_independent_of_source_location_and_format(
    spark, sample, tmp_path
):
    staging = Sources(spark, sample)
    staging.read("document_lines").write.orc(f"{tmp_path}/lines")
    staging.items().write.json(f"{tmp_path}/items")
    codes_df = staging.read("master_codes")
    reversed_uppercase_df = codes_df.select(
        *(col(name).alias(name.upper()) for name in codes_df.columns[::-1])
    )
    reversed_uppercase_df.createOrReplaceTempView("raw_codes")
    raw_bindings = {
        ("raw", "document_lines"): Files(f"{tmp_path}/lines", "orc"),
        ("raw", "item_master"): Files(f"{tmp_path}/items", "json"),
        ("raw", "master_codes"): CatalogTable("raw_codes"),
    }
    result = fulfilment_by_industry(
        spark, Sources(spark, sample, raw_bindings).in_group("raw")
    )
    assert_same_table(
        result.toArrow(), run_sql(read_sql("fulfilment_by_industry"), sample)
    )


def test_parallel_ledgers_are_consolidated_by_column_name(spark, extracts):
    entry = {"account": " 131 ", "posted_on": "2025-01-31"}
    staging_dir = extracts(
        ledger_entries=[{**entry, "division": 101, "amount": 10}, {"division": 101}]
    )
    second_df = Sources(
        spark, extracts(ledger_entries=[{**entry, "division": 102, "amount": -4}])
    ).ledger()
    sources = Sources(
        spark,
        staging_dir,
        {("second", "ledger_entries"): second_df.select(second_df.columns[::-1])},
    )
    assert collect_rows(consolidated_balances(sources, ["staging", "second"])) == [
        (None, None, 1, 0, 0, 0, 0),
        ("131", "2025-01-01", 2, -4, 10, 10, -4),
    ]


def test_rejects_unbound_sources_and_missing_columns(spark, sample):
    with pytest.raises(KeyError, match="not bound in group raw"):
        Sources(spark, sample).in_group("raw").ledger()
    spark.sql("SELECT 1 party_id").createOrReplaceTempView("thin_parties")
    with pytest.raises(ValueError, match="lacks columns: kind"):
        Sources(spark).rebound(parties=CatalogTable("thin_parties")).parties()


def test_as_loaded_by_includes_rows_through_end_of_day(spark, extracts):
    source_dir = extracts(
        ledger_entries=[
            {"loaded_at": "2025-06-17 23:59:59.999999"},
            {"loaded_at": "2025-06-18 00:00"},
        ]
    )
    assert collect_rows(
        Sources(spark, source_dir).as_loaded_by(dt.date(2025, 6, 17)).ledger(),
        "entry_id",
    ) == [(1,)]


def test_lookup_tables_are_broadcast_only_under_size_limit(spark, sample, monkeypatch):
    def get_join_plan():
        sources = Sources(spark, sample)
        return get_physical_plan(
            sources.ledger().join(sources.lookup("WAREHOUSE", "warehouse"), "warehouse")
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_join_plan()
        monkeypatch.setattr(bindings, "BROADCAST_LIMIT_BYTES", 100)
        assert "Broadcast" not in get_join_plan()


@pytest.mark.parametrize(("count", "is_broadcast"), [(3, True), (4, False)])
def test_keys_are_broadcast_only_up_to_row_limit(spark, count, is_broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(10).join(
            broadcast_if_small(spark.range(count), limit=3), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == count


@pytest.mark.parametrize(("length", "is_broadcast"), [(42, True), (43, False)])
def test_keys_are_broadcast_only_up_to_byte_limit(
    spark, monkeypatch, length, is_broadcast
):
    for module in (storage, skipping):
        monkeypatch.setattr(module, "BROADCAST_LIMIT_VALUE_BYTES", 100)
    df, keys_df = (
        spark.range(count).withColumn("code", lit("x" * length)) for count in (10, 2)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for joined_df in (
            df.join(broadcast_if_small(keys_df), "id"),
            skipping.KeySet(keys_df).matching(df),
        ):
            assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
            assert joined_df.count() == 2


def test_checkpoint_dir_is_read_from_session_conf_and_required_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "/shared/scratch"})
        )
        == "/shared/scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
