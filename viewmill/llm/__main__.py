"""Run a named corpus query: ``python -m viewmill.llm NAME --inputs LOCATION --output TABLE``."""

import argparse
from collections.abc import Sequence

from viewmill.llm.queries import NAMED_QUERIES
from viewmill.session import build_session
from viewmill.sources.tables import replace_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and overwrite the output table with its result."""
    queries = {query.__name__: query for query in NAMED_QUERIES}
    parser = argparse.ArgumentParser(
        prog="viewmill.llm",
        epilog="\n".join(
            f"{name:24}{query.__doc__}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--inputs", required=True, help="folder or database with the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="table to replace by the result"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"viewmill {args.name}")
    replace_table(queries[args.name](spark, args.inputs), args.output)


if __name__ == "__main__":
    main()
