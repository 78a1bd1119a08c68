"""Route the message log into the landed tables, as a job to submit.

    spark-submit --packages <Kafka connector> tillbook/land_events.py \\
        --brokers broker:9092 --topic events --out /data/landed --checkpoints /data/checkpoints

    python -m tillbook.land_events --files /data/log --out /data/landed \\
        --checkpoints /data/checkpoints --once

The job runs until it is stopped, or with ``--once`` until it has caught up, and goes on from its
checkpoints the next time. When one of the four sinks fails, the others stop and the job ends with
its error.
"""

from __future__ import annotations

import argparse

from tillbook.session import build_session
from tillbook.sources.kafka import read_log_stream
from tillbook.sources.tables import read_stream
from tillbook.streaming.jobs import await_all, start_routes


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Route the message log into the landed tables.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers to read the log from")
    source.add_argument("--files", help="folder in which Parquet files of the log arrive")
    parser.add_argument("--topic", default="events")
    parser.add_argument("--out", required=True, help="folder of the landed tables")
    parser.add_argument("--checkpoints", required=True, help="folder that keeps how far each sink has come")
    parser.add_argument("--once", action="store_true", help="end when all that is there has landed")
    given = parser.parse_args(arguments)
    spark = build_session("land-events")
    log = (read_log_stream(spark, given.brokers, given.topic) if given.brokers
           else read_stream(spark, given.files, "event_log"))
    await_all(spark, start_routes(log, given.out, given.checkpoints, available_now=given.once))


if __name__ == "__main__":
    main()
