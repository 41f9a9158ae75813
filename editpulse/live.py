"""Run the live count job from the command line; it keeps the tables that the dashboard reads.

    python -m editpulse.live /data/serving --broker broker:9092 --topic edits
    python -m editpulse.live /data/serving --folder /data/messages --once

The first form runs until it is stopped, in micro-batches of 5 seconds. Started again with the same
output folder, the job goes on where it stopped. :func:`editpulse.plans.serving.live_dashboard` answers
the dashboard's panels from the output folder.
"""

from __future__ import annotations

import argparse

from editpulse.session import STREAM_SETTINGS, create_session
from editpulse.sources.messages import kafka_stream, parquet_stream
from editpulse.streaming import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("out", help="folder of the serving tables and checkpoints")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--broker", help="Kafka bootstrap servers")
    source.add_argument("--folder", help="folder of Parquet files with messages, instead of Kafka")
    parser.add_argument("--topic", default="edits", help="Kafka topic")
    parser.add_argument("--threshold", type=int, default=100, help="edits in a second above which a user is flagged")
    parser.add_argument("--delay", help='drop messages that are later than this, such as "10 seconds"; bounds the state')
    parser.add_argument("--once", action="store_true", help="process what is there, then stop")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting as key=value")
    args = parser.parse_args(argv)

    overrides = dict(item.split("=", 1) for item in args.conf)
    spark = create_session("editpulse live", **{**STREAM_SETTINGS, **overrides})
    messages = parquet_stream(spark, args.folder) if args.folder else kafka_stream(spark, args.broker, args.topic)
    trigger = {"availableNow": True} if args.once else jobs.DEFAULT_TRIGGER
    jobs.run_count_fanout(messages, args.out, args.threshold, args.delay, trigger).await_done()


if __name__ == "__main__":
    main()
