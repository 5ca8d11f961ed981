"""A launcher for the jobs of the onboarding flow.

Each job reads the captured tables from a folder (and topics that other jobs
publish), and publishes its events as schema-id-framed Avro records under an
output folder, one folder per topic:

* ``proposal-created``  -- proposal change topic to proposal-created events;
* ``card-created``      -- card change topic to card-created events;
* ``client-created``    -- both created-event topics to client-created events;
* ``client-by-product`` -- client-created events to one topic per product;
* ``client-feed-by-product`` -- the same for the ``client_feed`` table;
* ``recovered-clients`` -- clients that the join lost, found again by the holder's digits;
* ``onboarding``        -- the first four, one after the other.

Usage::

    python -m changefeed run <job> --tables DIR --out DIR [--on-error fail|skip]

A job publishes what is new since its last run into the same folder, also
after it was stopped. It stops at the first bad record by default; with
``--on-error skip`` such records go to the ``dead-letters`` topic.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from changefeed.plans import publishing
from changefeed.session import configure, session_builder

JOBS: dict[str, tuple[str, ...]] = {"onboarding": publishing.FLOW} | {name: (name,) for name in publishing.JOBS}


def job_by_name(name: str | None) -> tuple[str, ...]:
    """The steps of the job registered under ``name`` (surrounding spaces ignored)."""
    key = (name or "").strip()
    if not key:
        raise ValueError("no job name given")
    if key not in JOBS:
        raise ValueError(f"unknown job {key!r}; known jobs: {', '.join(sorted(JOBS))}")
    return JOBS[key]


def run(spark: SparkSession, name: str, tables_dir: str, out_dir: str, on_error: str = "fail") -> None:
    """Run the named job over ``tables_dir`` and publish to ``out_dir``."""
    configure(spark)
    for step in job_by_name(name):
        publishing.run_job(spark, step, tables_dir, out_dir, on_error)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="changefeed")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("run", help="run one job to completion")
    r.add_argument("job")
    r.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    r.add_argument("--out", required=True, help="output folder for the published records")
    r.add_argument("--on-error", choices=("fail", "skip"), default="fail")
    args = p.parse_args(argv)
    job_by_name(args.job)
    spark = session_builder(f"changefeed-{args.job.strip()}").getOrCreate()
    try:
        run(spark, args.job, args.tables, args.out, args.on_error)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
