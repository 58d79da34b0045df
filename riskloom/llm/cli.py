"""Command-line interface: ``python -m riskloom.llm <job> <input folder> <output folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from riskloom.llm import queries
from riskloom.session import build_session

JOBS = (
    queries.main_texts,
    queries.personal_data,
    queries.redacted_documents,
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.nearest_vectors,
    queries.chat_examples,
    queries.sampled_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(build_session(args.master), args.input).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom.llm", description="Training data for language models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not name one"
        )
        subparser.set_defaults(job=job)
    return parser
