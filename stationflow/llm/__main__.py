"""Run a corpus operator with its production settings on a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stationflow.llm import queries
from stationflow.session import build_session

JOBS = (
    queries.benchmark_contamination,
    queries.line_dedup,
    queries.substring_dedup,
    queries.jaccard_groups,
    queries.toxicity_scores,
    queries.nearest_neighbours,
    queries.curriculum_mix,
    queries.chat_windows,
    queries.token_counts,
    queries.token_shards,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring summary as help text."""
    parser = argparse.ArgumentParser(prog="stationflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        summary = job.__doc__.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        command.add_argument(
            "--data", dest="folder", required=True, help="folder of input tables"
        )
        command.add_argument(
            "--output", help="new folder for the result; else its top is shown"
        )
        if job is queries.token_shards:
            command.add_argument(
                "--store-dir", required=True, help="new folder for the token ids"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job, output = args.pop("job"), args.pop("output")
    result = job(build_session(f"stationflow {job.__name__}"), **args)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
