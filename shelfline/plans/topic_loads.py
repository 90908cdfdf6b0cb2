"""A topic loaded into tables by batch runs, each from where the last one ended.

A run writes its rows to a new folder; one commit then adds the folder and the
next offset of every partition. A run that stops before has done nothing, and
repeating one that ended changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.validate import classify
from shelfline.plans.message_jobs import JSON_TOPIC, topic_of
from shelfline.schema import ERROR_TABLE, FEED_COLUMNS, FEED_DDL, VALID_TABLE
from shelfline.session import job_runs, run_folder
from shelfline.sources.commits import Commits
from shelfline.sources.messages import with_json_fields
from shelfline.sources.tables import spread
from shelfline.sources.topic import Topic, read_topic

_COLUMNS = ["partition", "offset", "load_day", *FEED_COLUMNS, "reason"]
_ROWS = f"partition INT, offset BIGINT, load_day DATE, {FEED_DDL}, reason STRING"


def load_day(spark: SparkSession, topic: Topic, path: str, day: date) -> None:
    """Load what ``topic`` got by the end of ``day`` (UTC) and no earlier run
    has loaded. Each partition is read up to its first message of a later day;
    late messages behind it are loaded with that day."""
    log = Commits(f"{path}/commits")
    number, state = log.newest(spark)
    if state.get("day", "") >= day.isoformat():
        return
    starts = {int(p): offset for p, offset in state.get("next", {}).items()}
    messages = read_topic(spark, topic, starts=starts)
    midnight = datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(days=1)
    later = F.unix_micros("timestamp") >= int(midnight.timestamp()) * 1_000_000
    # One row for each partition of the topic.
    ends = {r.partition: r.end for r in messages.groupBy("partition").agg(
        F.coalesce(F.min(F.when(later, F.col("offset"))), F.max("offset") + 1).alias("end")).collect()}
    name = f"load={uuid.uuid4().hex}"
    if ends:
        end_of = F.create_map(*(F.lit(x) for pair in ends.items() for x in pair))
        new = messages.where(F.col("offset") < end_of[F.col("partition")]).select(
            "partition", "offset", F.lit(day).alias("load_day"), F.col("value").cast("string").alias("__value"))
        rows = classify(with_json_fields(spread(new), "__value", keep=["partition", "offset", "load_day"]))
        table = F.when(F.col("reason").isNull(), F.lit(VALID_TABLE)).otherwise(F.lit(ERROR_TABLE))
        rows.withColumn("target", table).write.partitionBy("target").parquet(f"{path}/data/{name}")
    log.add(spark, number + 1, {"day": day.isoformat(), "next": starts | ends, "folder": name if ends else None})


def loaded(spark: SparkSession, path: str) -> DataFrame:
    """All rows that finished runs have loaded, with ``target``, their table."""
    folders = [f"{path}/data/{run['folder']}" for run in Commits(f"{path}/commits").all(spark) if run["folder"]]
    schema = f"{_ROWS}, load STRING, target STRING"
    rows = spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders) if folders else \
        spark.createDataFrame([], schema)
    return rows.drop("load")


def topic_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """The feed topic loaded by one run for each of its days."""
    topic, path = topic_of(spark, folder, JSON_TOPIC), run_folder(spark, "daily-load")
    first, last = read_topic(spark, topic).agg(*(f(F.unix_micros("timestamp")) for f in (F.min, F.max))).first()
    if first is not None:
        days = [datetime.fromtimestamp(micros // 1_000_000, UTC).date() for micros in (first, last)]
        for _ in range(job_runs(spark)):
            for i in range((days[1] - days[0]).days + 1):
                load_day(spark, topic, path, days[0] + timedelta(days=i))
    return loaded(spark, path).select(*_COLUMNS)
