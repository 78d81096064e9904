"""Command-line interface: ``python -m nightrate.llm JOB DATA_DIR OUTPUT [--local CORES]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from nightrate.cli import discover_jobs
from nightrate.llm import jobs
from nightrate.session import cluster_session, create_local_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job and write its full result as Parquet."""
    jobs_by_name = discover_jobs([jobs])
    help_lines = (
        f"  {name:24} {inspect.getdoc(job)}" for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="nightrate.llm",
        description="Prepare a text corpus for training language models.",
        epilog="jobs:\n" + "\n".join(help_lines),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder with the input tables"
    )
    parser.add_argument("output", metavar="OUTPUT", help="new folder for the result")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)

    spark = (
        create_local_session(args.local) if args.local else cluster_session(args.job)
    )
    jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
