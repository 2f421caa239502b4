"""CLI entry point for the corpus queries: ``python -m cinemetry.llm QUERY --data ... --output ...``."""

import argparse
from collections.abc import Sequence

from cinemetry.llm import queries
from cinemetry.queries import get_module_queries
from cinemetry.session import start_session
from cinemetry.sources.scratch import release_scratch
from cinemetry.sources.tables import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and overwrite the table at ``--output`` with its full result."""
    available_queries = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="cinemetry.llm")
    parser.add_argument("query", choices=available_queries)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet, pages.parquet and so on",
    )
    parser.add_argument(
        "--output", required=True, help="folder of the result table; any Hadoop URI"
    )
    args = parser.parse_args(argv)
    spark = start_session(f"cinemetry {args.query}")
    try:
        StoredTable(spark, args.output).replace(
            available_queries[args.query](spark, args.data)
        )
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
