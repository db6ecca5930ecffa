"""Command-line entry point: ``python -m newsloom.llm JOB --tables DIR --output DIR``."""

import argparse

from newsloom.llm.jobs import JOBS
from newsloom.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="newsloom.llm", description="Corpus preparation jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables",
            required=True,
            metavar="DIR",
            help="folder of the tables; only read",
        )
        subparser.add_argument(
            "--output", required=True, metavar="DIR", help="new folder for the result"
        )
    args = parser.parse_args()
    args.job(build_session(f"newsloom {args.job.__name__}"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
