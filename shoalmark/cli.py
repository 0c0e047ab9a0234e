"""Command-line interface: ``python -m shoalmark JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword-only arguments as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

import shoalmark
from shoalmark.plans import (
    audits,
    ecology,
    exploration,
    geography,
    lookups,
    modelling,
    reconciliation,
    releases,
    scoring,
    sizes,
    syntheses,
    taxonomy,
    updates,
)
from shoalmark.session import build_session
from shoalmark.streaming import revisions, uploads

JOB_MODULES = (
    syntheses,
    scoring,
    releases,
    reconciliation,
    audits,
    taxonomy,
    exploration,
    ecology,
    sizes,
    geography,
    modelling,
    updates,
    uploads,
    revisions,
    lookups,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_job_options(job: Callable) -> dict[str, object]:
    """Return a job's keyword-only arguments and their defaults."""
    return job.__kwdefaults__ or {}


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, defaults: dict
) -> None:
    """Add one option per argument, expanding config dataclasses into one option per field."""
    hints = get_type_hints(target)
    for name, default in defaults.items():
        hint = hints[name]
        if is_dataclass(hint):
            _add_options(parser, hint, asdict(default))
            continue
        if hint is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            nargs = "+" if get_origin(hint) in (Sequence, tuple) else None
            kwargs = {"type": next(iter(get_args(hint)), hint), "nargs": nargs}
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def _resolve_options(args: argparse.Namespace, defaults: dict) -> dict[str, object]:
    return {
        name: (
            replace(default, **_resolve_options(args, asdict(default)))
            if is_dataclass(default)
            else getattr(args, name)
        )
        for name, default in defaults.items()
    }


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    _add_options(parser, job, _get_job_options(job))
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new table"
    )
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if nothing is saved"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, package: ModuleType = shoalmark
) -> argparse.ArgumentParser:
    """Build a package's argument parser, with one subcommand per job in ``modules``."""
    summary = package.__doc__.splitlines()[0]
    parser = argparse.ArgumentParser(prog=package.__name__, description=summary)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job, and print or save its result."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoalmark").setLevel(logging.INFO)
    spark = build_session(f"shoalmark {args.job.__name__}", args.local_cores)
    result_df = args.job(
        spark, args.data_dir, **_resolve_options(args, _get_job_options(args.job))
    )
    if args.save:
        result_df.write.format(args.format).option("header", True).save(args.save)
    else:
        result_df.show(args.show, truncate=False)
