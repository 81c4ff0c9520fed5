"""Command-line entry point for the text corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from segue.llm import jobs
from segue.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="segue.llm", description="Corpus preparation on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and "data_dir" in inspect.signature(job).parameters
        ):
            job_parser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
            )
            job_parser.add_argument(
                "--data",
                required=True,
                help="folder that holds the tables as NAME.parquet",
            )
            job_parser.add_argument(
                "--output", required=True, help="new folder for the result as Parquet"
            )
            job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
