"""Apply one corpus operator to a folder of stored tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tillbook.catalog import get_module_queries
from tillbook.cli import session
from tillbook.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser("python -m tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(title="queries", required=True)
    for name, query in get_module_queries(queries).items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument("tables", help="folder of stored tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.add_argument(
            "--master", help="cluster address; by default that of spark-submit"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with session(args.master) as spark:
        args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
