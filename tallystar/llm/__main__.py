"""Apply one corpus operator, with its standard settings, to the tables of a folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallystar.llm.queries import QUERIES
from tallystar.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallystar.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument("folder", help="the folder with the corpus tables")
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    QUERIES[args.query](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
