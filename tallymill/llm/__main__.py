"""Run a ready-made corpus query and store its whole result."""

import argparse
from collections.abc import Sequence

from tallymill.llm.queries import (
    QUERIES,
    pseudonymised_documents,
    require_pseudonym_key,
)
from tallymill.runtime.session import build_session
from tallymill.sources.editions import Edition


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and publish the result as a new edition of the output folder."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m tallymill.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data-dir", required=True, help="folder with a <table>.parquet per table"
    )
    parser.add_argument(
        "--output", required=True, help="folder that receives the result"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if queries_by_name[args.query] is pseudonymised_documents:
        require_pseudonym_key(spark)
    with Edition(spark, args.output) as edition:
        edition.write(args.query, queries_by_name[args.query](spark, args.data_dir))
    print(f"Wrote {edition.path(args.query)}")


if __name__ == "__main__":
    main()
