"""Command line: run the report job or start the streaming jobs.

    spark-submit --py-files curbside.zip curbside/__main__.py reports CITATIONS_CSV OUT_DIR
    python -m curbside reports CITATIONS_CSV OUT_DIR
    python -m curbside live-metrics BROKERS SOURCE_TOPICS FOLDER
    python -m curbside relay FOLDER BROKERS TOPIC CHECKPOINT
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="curbside", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    reports = commands.add_parser("reports", help="write the six citation reports from one read of a CSV file")
    reports.add_argument("citations_csv")
    reports.add_argument("out_dir")

    live = commands.add_parser("live-metrics", help="publish the four window metrics of a citation topic")
    live.add_argument("servers")
    live.add_argument("source_topics")
    live.add_argument("folder", help="where the job keeps its checkpoint and tables, shared by all executors")

    relay = commands.add_parser("relay", help="relay record CSV files to JSON messages and print them back")
    relay.add_argument("folder")
    relay.add_argument("servers")
    relay.add_argument("topic")
    relay.add_argument("checkpoint")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"curbside-{args.command}").getOrCreate()

    if args.command == "reports":
        from curbside.plans.reports import publish_reports
        from curbside.sources.citations import read_citations

        publish_reports(read_citations(spark, args.citations_csv), args.out_dir).show(truncate=False)
    elif args.command == "live-metrics":
        from curbside.streaming.metrics import start_live_metrics

        start_live_metrics(spark, args.servers, args.source_topics, args.folder).awaitTermination()
    else:
        from curbside.streaming.relay import start_files_to_topic, start_topic_to_console

        start_files_to_topic(spark, args.folder, args.servers, args.topic, f"{args.checkpoint}/publish")
        start_topic_to_console(spark, args.servers, args.topic, f"{args.checkpoint}/decode")
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
