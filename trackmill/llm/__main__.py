"""Apply one operator to the table ``documents`` of a data folder, and save what it returns."""

import argparse
import inspect
from collections.abc import Sequence

from trackmill.llm import queries
from trackmill.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``python -m trackmill.llm REPORT DATA OUTPUT``."""
    reports = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m trackmill.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {report.__doc__}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=list(reports), metavar="report", help="one of those below"
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = get_session(f"trackmill {args.report}")
    reports[args.report](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
