"""Command-line interface: ``python -m creatorloom.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from creatorloom.llm.jobs import JOBS, SURROGATE_KEY_ENV_VAR, pseudonymised_texts
from creatorloom.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="creatorloom.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.add_argument(
            "--master", help="such as 'local[8]'; not needed with spark-submit"
        )
        subparser.set_defaults(job=job)
    subparsers.choices[pseudonymised_texts.__name__].add_argument(
        "--public-key",
        action="store_true",
        help=f"for trials: go on without {SURROGATE_KEY_ENV_VAR}",
    )
    arguments = parser.parse_args(argv)
    has_secret = bool(os.environ.get(SURROGATE_KEY_ENV_VAR))
    if arguments.job is pseudonymised_texts and not (
        has_secret or arguments.public_key
    ):
        parser.error(
            f"set {SURROGATE_KEY_ENV_VAR} to a secret, or pass --public-key for a trial"
        )
    spark = spark or build_session(arguments.master)
    arguments.job(spark, arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
