"""Run the catalogue's jobs, streams and reports.

Database credentials are read from TRACKMILL_DB_USER and TRACKMILL_DB_PASSWORD, which keeps them out
of process lists and shell histories. TRACKMILL_DB_OPTIONS may hold options for Spark's JDBC source,
such as "truncate=true&numPartitions=8". To use separate credentials for the serving database, set
TRACKMILL_SERVING_USER, TRACKMILL_SERVING_PASSWORD and TRACKMILL_SERVING_OPTIONS.
"""

import argparse
import logging
from collections.abc import Sequence

from trackmill.cli import jobs, streams, upkeep
from trackmill.cli.arguments import ARGUMENTS
from trackmill.session import get_session

_LOG_FORMAT = "%(asctime)s [%(name)s] %(levelname)s: %(message)s"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with a non-zero status if arguments are missing or the job fails."""
    args = _build_parser().parse_args(argv)
    handlers = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(logging.FileHandler(args.log_file, encoding="utf-8"))
    logging.basicConfig(format=_LOG_FORMAT, handlers=handlers)
    logging.getLogger("trackmill").setLevel(logging.INFO)

    command = args.command
    command.run(get_session(f"trackmill {command.name}", command.settings), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trackmill", description=__doc__)
    parser.add_argument("--log-file", help="also append the log to this local file")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*jobs.COMMANDS, *upkeep.COMMANDS, *streams.COMMANDS):
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name,
            help=help_text,
            description=help_text,
            epilog=command.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for argument in command.arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser
