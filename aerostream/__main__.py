"""Command line: ``python -m aerostream JOB --tables DIR --output DIR``."""

from __future__ import annotations

import argparse

from aerostream.jobs import JOBS, run_job
from aerostream.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aerostream", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder with one parquet table per input")
    parser.add_argument("--output", required=True, help="folder for the published result")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--previous", default=None, help="current_flights: earlier output to merge new reports into")
    parser.add_argument("--brokers", default=None, help="replayed_topics: Kafka bootstrap servers to publish to")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run_job(spark, args.job, args.tables, args.output, args.previous, args.brokers)


if __name__ == "__main__":
    main()
