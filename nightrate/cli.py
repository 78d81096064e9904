"""Command-line interface: ``python -m nightrate JOB DATA_DIR [--output DIR] [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from nightrate.errors import DataQualityError, SchemaError
from nightrate.plans import analysis
from nightrate.plans.calendar import jobs as calendar
from nightrate.plans.exploration import jobs as exploration
from nightrate.plans.features import jobs as features
from nightrate.plans.ingestion import jobs as ingestion
from nightrate.plans.listings import jobs as listings
from nightrate.plans.markets import jobs as markets
from nightrate.plans.pricing import experiments
from nightrate.plans.pricing import jobs as pricing
from nightrate.plans.quality import jobs as quality
from nightrate.plans.restaurants import jobs as restaurants
from nightrate.plans.review import jobs as review
from nightrate.session import cluster_session, create_local_session
from nightrate.settings import DEFAULTS, Settings, apply_overrides
from nightrate.sources.workspace import Workspace
from nightrate.streaming import jobs as streaming

JOB_MODULES = (
    ingestion,
    quality,
    listings,
    calendar,
    restaurants,
    features,
    exploration,
    experiments,
    pricing,
    markets,
    review,
    analysis,
    streaming,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_settings(assignments: Sequence[str]) -> Settings:
    """The default settings changed by assignments such as ``boosting.iterations=500``."""
    settings = DEFAULTS
    for assignment in assignments:
        path, _, raw_value = assignment.partition("=")
        try:
            override = json.loads(raw_value)
        except json.JSONDecodeError:
            raise ValueError(
                f"{assignment!r} is not NAME=VALUE with a JSON value"
            ) from None
        for name in reversed(path.split(".")):
            override = {name: override}
        settings = apply_overrides(settings, override)
    return settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.save and not args.output:
        parser.error("--save needs --output")
    try:
        job_options = {"output_dir": args.output, "settings": parse_settings(args.set)}
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nightrate").setLevel(logging.INFO)
    spark = (
        create_local_session(args.local) if args.local else cluster_session(args.job)
    )
    job = jobs[args.job]
    kwargs = {
        name: job_options[name]
        for name in inspect.signature(job).parameters
        if name in job_options
    }
    try:
        result_df = job(spark, args.data_dir, **kwargs)
    except (DataQualityError, FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"{args.job} stopped: {error}\n")
    if args.save:
        result_df = Workspace(spark, args.output).save(f"results/{args.job}", result_df)
    result_df.show()


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    help_lines = (
        f"  {name:28} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="nightrate",
        description="Nightly price analytics for short-stay rentals.",
        epilog="jobs:\n" + "\n".join(help_lines),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder with the input tables"
    )
    parser.add_argument(
        "--output", metavar="DIR", help="folder for tables, reports and models"
    )
    parser.add_argument(
        "--save", action="store_true", help="save the result as results/JOB"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting",
    )
    return parser
