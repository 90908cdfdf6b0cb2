"""Run one job over a folder of feed tables and write its result.

    python -m shelfline current_valid_listing s3://bucket/feed s3://bucket/out/listing

The job is looked up by name among the jobs of ``shelfline.plans``; its
result is written as Parquet (replacing earlier output) unless another
format is given. Jobs that keep files or checkpoints need
``spark.checkpoint.dir`` (``--checkpoint-dir`` sets it for this run).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import JDBC_URL_CONF
from shelfline.sources.tables import FEED_CSV_CONF
from shelfline.sources.topic import KAFKA_SERVERS_CONF, KAFKA_TOPIC_CONF

JOB_MODULES = ("feed_jobs", "message_jobs", "sink_jobs", "stream_jobs")


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job called ``name`` in ``shelfline.plans``."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"shelfline.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]:
            return job
    raise SystemExit(f"no job named {name!r} in shelfline.plans")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. current_valid_listing")
    parser.add_argument("folder", help="folder holding the feed's Parquet tables")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--checkpoint-dir", help="shared folder for outputs and checkpoints")
    parser.add_argument("--jdbc-url", help="JDBC URL of the listing database")
    parser.add_argument("--feed-csv", help="headerless CSV files to read the feed from, one record a line")
    parser.add_argument("--kafka-servers", help="Kafka brokers; jobs on a topic then use Kafka")
    parser.add_argument("--topic", help="Kafka topic, if not the job's usual one")
    parser.add_argument("--tables", help="folder of lasting error and channel tables, for jobs that route rows")
    args = parser.parse_args(argv)

    job = find_job(args.job)
    if args.tables:
        if "output" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} writes no lasting tables")
        job = partial(job, output=args.tables)
    spark = SparkSession.builder.appName(f"shelfline {args.job}").getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    settings = {JDBC_URL_CONF: args.jdbc_url, FEED_CSV_CONF: args.feed_csv, KAFKA_SERVERS_CONF: args.kafka_servers,
                KAFKA_TOPIC_CONF: args.topic}
    for name, value in settings.items():
        if value:
            spark.conf.set(name, value)
    job(spark, args.folder).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
