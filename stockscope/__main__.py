"""CLI entry point: ``python -m stockscope fg_universe /data/feeds --save /data/fg_list``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from types import ModuleType

from stockscope.plans.catalog import MODULES, jobs
from stockscope.session import get_cluster_session, get_local_session
from stockscope.sources.feeds import InputError
from stockscope.sources.spreadsheet_files import FileNamingConvention


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="stockscope", description="Run a job over weekly feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB", title="jobs")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        parameters = inspect.signature(job).parameters
        if "output_dir" in parameters:
            subparser.add_argument(
                "output_dir", help="the folder in which the job keeps its tables"
            )
        if "run_date" in parameters:
            subparser.add_argument(
                "--run-date",
                type=date.fromisoformat,
                help="one weekly run, such as 2025-01-14",
            )
        if "naming" in parameters:
            subparser.add_argument(
                "--naming",
                metavar="FILE",
                type=_load_naming,
                help='JSON such as {"reports": {"inventory": "^lots"}, "dates": ["dd.MM.yyyy"]}',
            )
        if "catalogue_dir" in parameters:
            subparser.add_argument(
                "--catalogue-dir",
                metavar="FOLDER",
                help="the output of identify_export_files or gather_run_inputs",
            )
        if "export_dirs" in parameters:
            subparser.add_argument(
                "--export-dirs",
                metavar="FOLDER",
                nargs="+",
                default=(),
                help="where the files lie",
            )
        if "max_age_days" in parameters:
            subparser.add_argument(
                "--max-age-days",
                metavar="DAYS",
                type=int,
                default=parameters["max_age_days"].default,
                help="how long before its run an export may be dated",
            )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--local",
            metavar="CORES",
            type=int,
            help="run on this machine, without spark-submit",
        )
    return parser


def _load_naming(path: str) -> FileNamingConvention:
    """Load file naming overrides from a JSON file and merge them with the defaults."""
    try:
        overrides = FileNamingConvention(
            **json.loads(Path(path).read_text(encoding="utf-8"))
        )
        defaults = FileNamingConvention()
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from None
    return FileNamingConvention(
        {**defaults.reports, **overrides.reports}, overrides.dates, overrides.name_dates
    )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """Run the job selected on the command line, then save or show its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job, save_path, cores = (options.pop(name) for name in ("job", "save", "local"))
    spark = get_local_session(cores) if cores else get_cluster_session()
    try:
        result_df = job(spark, **options)
    except InputError as error:
        raise SystemExit(f"stockscope: {error}") from None
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
