import inspect
import json

import pyarrow.parquet as pq
import pytest

from millbook import Run, Sources, catalog
from millbook.cli import main
from millbook.streaming.jobs import WORKFLOW_STATUS
from tests.support import SQL_FILES, to_arrow_table, collect_rows

POSTING = {
    "division": 101,
    "party_id": 1,
    "cost_center": "CC",
    "voucher_no": 1,
    "reminder_count": 0,
}


def test_list_prints_every_query_with_its_description(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert SQL_FILES.keys() <= catalog.queries().keys()
    for name, query in catalog.queries().items():
        assert f"{name}: {inspect.getdoc(query).splitlines()[0]}" in output


def test_backfill_reads_sources_as_of_each_run_date(spark, extracts, tmp_path):
    amounts = {"2025-06-16": 100, "2025-06-17": 7}
    entries = [
        {**POSTING, "posted_on": day, "loaded_at": day, "amount": amount}
        for day, amount in amounts.items()
    ]
    folder = extracts(ledger_entries=entries)
    options = [
        "--source",
        folder,
        "--target",
        str(tmp_path),
        "--run-date",
        "2025-06-17",
        "--days",
        "2",
        "--as-loaded",
    ]
    main(["load", "debt_summary", *options])
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/debt_summary"), "data_date", "debt"
    ) == list(amounts.items())


def test_config_file_sets_sources_and_rules(spark, extracts, tmp_path):
    entry = {
        **POSTING,
        "trans_type": "N",
        "account": "1200",
        "posted_on": "2025-01-01",
        "amount": 9,
    }
    ledger_path = f"{extracts(ledger_entries=[entry])}/ledger_entries.parquet"
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps(
            {
                "sources": {"raw": {"ledger_entries": {"path": ledger_path}}},
                "rules": {"receivable_accounts": "12"},
            }
        )
    )
    options = [
        "--config",
        str(config_path),
        "--group",
        "raw",
        "--run-date",
        "2025-02-15",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["query", "receivables_aging", *options])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out"), "days_31_60") == [(9,)]


def test_follow_processes_pending_inbox_files(spark, tmp_path):
    inbox = tmp_path / "inbox" / "process_steps"
    inbox.mkdir(parents=True)
    step = {"kind": "WORKFLOW", "request_id": 1, "action_key": "STOP"}
    pq.write_table(to_arrow_table("process_steps", [step]), inbox / "1.parquet")
    main(
        [
            "follow",
            "workflow_status",
            "--inbox",
            str(inbox.parent),
            "--target",
            str(tmp_path),
        ]
    )
    assert collect_rows(
        WORKFLOW_STATUS.read(Run(Sources(spark)), str(tmp_path)), "request_status"
    ) == [("STOP",)]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("load debt_summary --source in --target out", "required: --run-date"),
        (
            "query late_postings --source in --target out --run-date 2025-06-18",
            "keeps no table",
        ),
    ],
)
def test_invalid_commands_exit_with_error_message(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err
