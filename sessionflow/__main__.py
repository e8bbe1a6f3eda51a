"""Command line: run the tracker's jobs with spark-submit.

    spark-submit --py-files sessionflow.zip sessionflow/__main__.py backfill --data DIR --root OUT
    spark-submit --py-files sessionflow.zip sessionflow/__main__.py archive  --data DIR --root OUT
    spark-submit --py-files sessionflow.zip sessionflow/__main__.py upsert   --data DIR --root OUT
    spark-submit --py-files sessionflow.zip sessionflow/__main__.py stream   --root OUT (--kafka HOSTS | --files DIR)

or ``python -m sessionflow ...`` with settings from spark-defaults.conf.

``--data`` is a folder holding the tables (``event_messages.parquet`` ...);
``--root`` is a shared folder for the published tables and job state.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sessionflow.plans import archive, backfill, upsert
from sessionflow.settings import DEFAULT_TOPICS, TIMEOUT_MS
from sessionflow.sources import tables
from sessionflow.sources.messages import read_kafka_stream, read_message_files_stream
from sessionflow.streaming.pipeline import SessionTablesJob


def _publish_both(sessions, intervals, root: str) -> None:
    tables.publish_sessions(sessions, root)
    tables.publish_activities(intervals, root)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sessionflow")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("backfill", "archive", "upsert"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
        p.add_argument("--root", required=True)
        p.add_argument("--as-of-ms", type=int, default=None)
        p.add_argument("--timeout-ms", type=int, default=TIMEOUT_MS)
    s = sub.add_parser("stream")
    s.add_argument("--root", required=True)
    src = s.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka")
    src.add_argument("--files")
    s.add_argument("--topics", default=",".join(DEFAULT_TOPICS))
    s.add_argument("--timeout-ms", type=int, default=TIMEOUT_MS)
    s.add_argument("--timelines", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sessionflow-{args.command}").getOrCreate()
    if args.command == "backfill":
        _publish_both(
            backfill.backfill_sessions(spark, args.data, args.as_of_ms, args.timeout_ms),
            backfill.backfill_activities(spark, args.data),
            args.root,
        )
    elif args.command == "archive":
        _publish_both(
            archive.archive_sessions(spark, args.data, args.as_of_ms, args.timeout_ms),
            archive.archive_activities(spark, args.data),
            args.root,
        )
    elif args.command == "upsert":
        _publish_both(
            upsert.upsert_sessions(spark, args.data, args.as_of_ms, args.timeout_ms),
            upsert.upsert_activities(spark, args.data),
            args.root,
        )
        # the merged timeline state, for the next incremental run to continue from
        tables.publish_timelines(
            upsert.upsert_timelines(spark, args.data, args.as_of_ms, args.timeout_ms), args.root
        )
    else:
        topics = [t for t in args.topics.split(",") if t]
        job = SessionTablesJob(
            root=args.root,
            topics=topics,
            timeout_ms=args.timeout_ms,
            timelines_table="timelines" if args.timelines else None,
        )
        stream = (
            read_kafka_stream(spark, args.kafka, topics)
            if args.kafka
            else read_message_files_stream(spark, args.files)
        )
        job.start(stream).awaitTermination()


if __name__ == "__main__":
    main()
