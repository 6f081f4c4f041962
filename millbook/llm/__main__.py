"""Apply one corpus operator to a folder of tables and save its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from millbook.llm import queries
from millbook.session import create_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getfullargspec(query).args == ["spark", "folder"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m millbook.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--source",
        required=True,
        help="folder that holds the tables, such as documents.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    spark = create_session(args.master)
    query = QUERIES[args.query]
    if query is queries.pseudonymized_documents:
        queries.pseudonym_key(spark)
    query(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
