"""Command-line interface for the corpus jobs: ``python -m starloom.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.llm import queries
from starloom.session import build_session

_JOBS = [
    queries.url_verdicts,
    queries.archived_pages,
    queries.document_languages,
    queries.license_notices,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.benchmark_overlaps,
    queries.document_perplexities,
    queries.nearest_embeddings,
    queries.packed_sequences,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="starloom.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="a folder with the job's tables as <name>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(
        SparkSession.getActiveSession() or build_session(), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
