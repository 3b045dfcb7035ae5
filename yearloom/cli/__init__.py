"""Command-line interface. Schedulers run one command at a time and need only its exit code."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from yearloom.cli import deliveries, loading, reporting, upkeep
from yearloom.cli.options import CheckFailed, Run, UsageError
from yearloom.operators.tally import YearsNotLanded
from yearloom.session import build_session
from yearloom.sources.csv_files import BrokenQuoting, reporting_broken_quoting
from yearloom.sources.ledger import LedgerConflict
from yearloom.sources.sheets import UnusableSheet
from yearloom.sources.zones import UnclearZone

log = logging.getLogger(__name__)

COMMANDS = (
    *loading.COMMANDS,
    *upkeep.COMMANDS,
    *deliveries.COMMANDS,
    *reporting.COMMANDS,
)

_DATA_ERRORS = (
    BrokenQuoting,
    FileNotFoundError,
    LedgerConflict,
    UnclearZone,
    UnusableSheet,
    YearsNotLanded,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result as one line of JSON, and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("yearloom").setLevel(logging.INFO)
    exit_code = 0
    try:
        with reporting_broken_quoting():
            result = args.job(Run(build_session(args.local_cores), args))
    except UsageError as error:
        parser.error(str(error))
    except CheckFailed as failure:
        log.error("%s", failure)
        exit_code, result = 1, failure.outcome
    except _DATA_ERRORS as error:
        log.error("%s", error)
        exit_code, result = 1, {"error": str(error)}
    print(json.dumps(result, default=str))
    return exit_code


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="yearloom", description=__doc__)
    parser.add_argument("--local-cores", type=int, help="run on this machine alone")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, *option_groups in COMMANDS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_groups:
            add_options(subparser)
    return parser
