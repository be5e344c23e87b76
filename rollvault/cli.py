"""Command-line interface: ``rollvault <job> <data folder> [--store folder] [options]``.

Keys and secrets come from ROLLVAULT_KEY, ROLLVAULT_NEW_KEY and ROLLVAULT_SECRET, never from arguments.
"""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rollvault.catalog import JOBS, Job, summary
from rollvault.plans.reads import get_principal
from rollvault.policy import ANONYMOUS, AccessDenied, Principal
from rollvault.session import build_session
from rollvault.sources.store import Store, open_store
from rollvault.streaming.runner import StreamConfig

# Maps the type annotation of a job's keyword argument to its argparse settings.
_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    date: {"type": date.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    DataFrame: {"metavar": "PARQUET_PATH"},
    Sequence[str]: {"nargs": "+"},
}


def _add_job_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    if option.annotation is Principal:
        required = option.default != ANONYMOUS
        parser.add_argument(
            "--as-user", type=int, required=required, help="the account that is reading"
        )
    elif option.annotation is StreamConfig:
        parser.add_argument("--checkpoint-dir", help="default: inside the store")
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that are waiting"
        )
        parser.add_argument(
            "--interval", help="keep running and poll this often, such as '1 minute'"
        )
    elif option.annotation in _OPTION_TYPES:
        required = option.default is option.empty
        default_kwargs = (
            {}
            if required
            else {"default": option.default, "help": "default: %(default)s"}
        )
        flag = "--" + option.name.replace("_", "-")
        parser.add_argument(
            flag,
            required=required,
            **default_kwargs,
            **_OPTION_TYPES[option.annotation],
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollvault", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "data_dir", help="a folder of <table>.parquet inputs, or a store"
        )
        job_parser.add_argument(
            "--store", help="the store to publish to; default: a new one"
        )
        job_parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder, not the screen",
        )
        for option in _get_job_options(job):
            _add_job_option(job_parser, option)
    return parser


def _resolve_option_value(
    option: inspect.Parameter, args: argparse.Namespace, store: Store
) -> Any:
    if option.annotation is Principal and args.as_user is not None:
        return get_principal(store, args.as_user)
    if option.annotation is StreamConfig:
        return StreamConfig(args.checkpoint_dir, args.files_per_batch, args.interval)
    value = getattr(args, option.name, option.default)
    return store.spark.read.parquet(value) if option.annotation is DataFrame else value


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    store = open_store(spark, args.data_dir, args.store)
    options = {
        option.name: _resolve_option_value(option, args, store)
        for option in _get_job_options(job)
    }
    result_df = job(spark, args.data_dir, store.path, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    latest_version = open_store(spark, args.data_dir, store.path).version
    if latest_version > store.version:
        print(f"Published version {latest_version} of {store.path}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        _run(build_session(), args)
    except AccessDenied as exc:
        print(f"Access denied: {exc}", file=sys.stderr)
        return 1
    return 0
