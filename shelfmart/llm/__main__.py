"""The command line: run one corpus operator on a folder of tables and store its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from shelfmart.llm import queries
from shelfmart.session import build_session

JOBS = (
    queries.main_texts,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.secret_findings,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.token_shard_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m shelfmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder with documents.parquet or pages.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
