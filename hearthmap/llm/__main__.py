"""Command-line entry point for the corpus jobs: `python -m hearthmap.llm`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hearthmap.llm import queries
from hearthmap.sources.tables import replace_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job and save its result."""
    jobs = {
        name: member
        for name, member in vars(queries).items()
        if hasattr(member, "is_job")
    }
    parser = argparse.ArgumentParser(
        prog="hearthmap.llm", description="Prepare a text corpus."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save", required=True, help="table name or path for the result"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("hearthmap.llm").getOrCreate()
    replace_table(jobs[args.job](spark, args.data), args.save).show(truncate=40)


if __name__ == "__main__":
    main()
