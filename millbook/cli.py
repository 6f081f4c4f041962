"""The command line: list, run and load reports, follow a stream, or lay out the sources."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from millbook import catalog
from millbook.loads.feeds import daily_runs
from millbook.loads.nightly import run_nightly_load
from millbook.plans import Run
from millbook.rules import Rules
from millbook.session import create_session
from millbook.sources import CatalogTable, Files, Sources
from millbook.sources.bindings import DEFAULT_GROUP
from millbook.sources.layout import SOURCE_LAYOUTS, write_clustered_source


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source",
        help="folder that holds <name>.parquet for every source not bound in --config",
    )
    common.add_argument(
        "--config",
        type=Path,
        help="JSON file with 'sources', 'rules' and 'spark' settings",
    )
    common.add_argument(
        "--group", default=DEFAULT_GROUP, help="which group of source bindings to read"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    batch = argparse.ArgumentParser(add_help=False, parents=[common])
    batch.add_argument(
        "--run-date",
        type=dt.date.fromisoformat,
        required=True,
        help="business date, as YYYY-MM-DD",
    )
    batch.add_argument(
        "--as-loaded",
        action="store_true",
        help="ignore source rows that arrived after the run date",
    )

    parser = argparse.ArgumentParser(prog="millbook", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name every query, report table and live table")

    query = commands.add_parser(
        "query", parents=[batch], help="run one query and print or save its result"
    )
    query.add_argument("name", choices=catalog.queries(), metavar="QUERY")
    query.add_argument(
        "--target",
        help="folder for the tables that the query keeps; by default a scratch folder",
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are printed",
    )

    load = commands.add_parser(
        "load", parents=[batch], help="load report tables for a run date"
    )
    load.add_argument("names", nargs="+", choices=catalog.reports(), metavar="REPORT")
    load.add_argument(
        "--target", required=True, help="folder that holds one table per report"
    )
    load.add_argument(
        "--full-refresh",
        action="store_true",
        help="start the tables anew from all history",
    )
    load.add_argument(
        "--days",
        type=int,
        default=1,
        help="catch up this many days, ending with the run date",
    )

    follow = commands.add_parser(
        "follow", parents=[common], help="keep a live table current from arriving files"
    )
    follow.add_argument("name", choices=catalog.live_tables(), metavar="LIVE_TABLE")
    follow.add_argument(
        "--inbox",
        required=True,
        help="folder with one subfolder of Parquet files per streamed source",
    )
    follow.add_argument(
        "--target", required=True, help="folder for the table and the stream's progress"
    )
    follow.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )

    arrange = commands.add_parser(
        "arrange",
        parents=[common],
        help="copy sources in the order that later runs skip by",
    )
    arrange.add_argument("names", nargs="+", choices=SOURCE_LAYOUTS, metavar="SOURCE")
    arrange.add_argument(
        "--target",
        required=True,
        help="folder that gets a new <name>.parquet for each source",
    )
    return parser


def _as_tuples(value: object) -> object:
    return tuple(map(_as_tuples, value)) if isinstance(value, list) else value


def _configure(args: argparse.Namespace) -> tuple[Sources, Rules]:
    config = json.loads(args.config.read_text(encoding="utf-8")) if args.config else {}
    spark = create_session(args.master, config.get("spark"))
    bindings = {
        (group, name): CatalogTable(spec["table"]) if "table" in spec else Files(**spec)
        for group, source_specs in config.get("sources", {}).items()
        for name, spec in source_specs.items()
    }
    rules = Rules(
        **{name: _as_tuples(value) for name, value in config.get("rules", {}).items()}
    )
    load_cutoff = args.run_date if getattr(args, "as_loaded", False) else None
    return Sources(spark, args.source, bindings, args.group, load_cutoff), rules


def _print_catalog() -> None:
    print("Queries:")
    for name, query in sorted(catalog.queries().items()):
        print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")
    print("Report tables:", ", ".join(sorted(catalog.reports())))
    print("Live tables:", ", ".join(sorted(catalog.live_tables())))


def _writes_tables(name: str) -> bool:
    return (
        name in catalog.reports()
        or "target_dir" in inspect.signature(catalog.queries()[name]).parameters
    )


def _run_query(args: argparse.Namespace, sources: Sources, rules: Rules) -> None:
    options = {"target_dir": args.target} if args.target else {}
    result = catalog.queries()[args.name](
        sources.spark, sources, run_date=args.run_date, rules=rules, **options
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _run_load(args: argparse.Namespace, sources: Sources, rules: Rules) -> None:
    reports = [catalog.reports()[name] for name in args.names]
    for index, run in enumerate(
        daily_runs(Run(sources, args.run_date), args.days, args.as_loaded)
    ):
        refresh = args.full_refresh and index == 0
        run_nightly_load(
            sources.spark,
            run.sources,
            args.target,
            run.date,
            reports,
            rules=rules,
            full_refresh=refresh,
        )


def _run_stream(args: argparse.Namespace, sources: Sources, rules: Rules) -> None:
    table = catalog.live_tables()[args.name]
    table.start(
        Run(sources, rules=rules), args.inbox, args.target, interval=args.interval
    ).awaitTermination()


def _run_arrange(args: argparse.Namespace, sources: Sources, rules: Rules) -> None:
    for name in args.names:
        write_clustered_source(sources, name, args.target)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return
    if args.command == "query" and args.target and not _writes_tables(args.name):
        parser.error(f"{args.name} keeps no table; use --output to save its result")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millbook").setLevel(logging.INFO)
    handlers = {
        "query": _run_query,
        "load": _run_load,
        "follow": _run_stream,
        "arrange": _run_arrange,
    }
    handlers[args.command](args, *_configure(args))
