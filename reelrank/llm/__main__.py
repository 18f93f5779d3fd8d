"""Run a corpus job over a folder of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelrank.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the Spark session configured by ``spark-submit`` or the environment."""
    parser = argparse.ArgumentParser(prog="python -m reelrank.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and name[0] != "_"
            and "spark" in inspect.signature(job).parameters
        ):
            job_parser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            job_parser.add_argument("data_dir", help="the folder of Parquet tables")
            job_parser.add_argument(
                "result", help="a new Parquet folder for the result"
            )
            job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("reelrank").getOrCreate()
    args.job(spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
