"""Command-line interface for running a job by name."""

import argparse
import logging
from collections.abc import Sequence

from claimsieve.catalog import JOBS, get_job_description
from claimsieve.schemas import SchemaError
from claimsieve.session import build_session
from claimsieve.settings import SettingsError, load_settings
from claimsieve.sources import folders


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, listing the available jobs in its help text."""
    parser = argparse.ArgumentParser(
        prog="claimsieve",
        description="Find suspicious health claims and duplicate prescriptions with Spark.",
        epilog="jobs:\n"
        + "\n".join(f"  {name}\n      {get_job_description(name)}" for name in JOBS),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", metavar="FOLDER", help="folder with the tables as NAME.parquet"
    )
    parser.add_argument("--settings", metavar="FILE", help="TOML file of settings")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override one setting",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="store the job's result there as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. On invalid settings, schemas or output paths, print an error and exit with 2."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimsieve").setLevel(logging.INFO)
    try:
        settings = load_settings(args.settings, args.set)
        spark = build_session(f"claimsieve {args.job}", args.master)
        result_df = JOBS[args.job](spark, args.data, settings)
        if args.save:
            result_df = folders.overwrite_table(result_df, args.save)
    except (SettingsError, SchemaError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    if args.show:
        result_df.show(args.show, truncate=40)
