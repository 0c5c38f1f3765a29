"""Run one corpus job on the tables in a folder, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from colsift.llm import jobs
from colsift.sources.parquet import write_parquet

JOBS = (
    jobs.repeated_passages,
    jobs.near_duplicate_groups,
    jobs.quality_verdicts,
    jobs.toxicity_severity,
    jobs.secret_findings,
    jobs.raked_mixture,
    jobs.language_model_scores,
    jobs.token_round_trip,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv`` in the active Spark session, creating one if needed."""
    parser = ArgumentParser(prog="python -m colsift.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0]
        command = commands.add_parser(job.__name__.replace("_", "-"), help=summary)
        command.add_argument("tables", help="folder that holds the input tables")
        command.add_argument(
            "output", help="folder for the result; earlier output is set aside"
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    write_parquet(
        args.job(SparkSession.builder.getOrCreate(), args.tables), args.output
    )


if __name__ == "__main__":
    main()
