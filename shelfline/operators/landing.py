"""Checks and compaction of landed files held as (file_name, line_no, line) rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.sources.commits import Commits


def _fingerprints(lines: DataFrame, file_col: str, line_no_col: str, line_col: str) -> DataFrame:
    # Order-free content fingerprint per file: its line count and two
    # independent 64-bit XOR sums of per-line hashes. One aggregation with
    # map-side combining; no file's lines are ever gathered in one place.
    h1 = F.xxhash64(F.col(line_no_col), F.col(line_col))
    h2 = F.xxhash64(F.col(line_col), F.lit("\u0001"), F.col(line_no_col))
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("__n"), F.bit_xor(h1).alias("__x1"), F.bit_xor(h2).alias("__x2")
    )


def _verified(lines: DataFrame, members: DataFrame, file_col: str, line_no_col: str, line_col: str) -> DataFrame:
    # Pairs (file, same_as) whose lines are equal at every line number.
    left = lines.select(file_col, line_no_col, F.col(line_col).alias("__l")).join(
        members.select(file_col, "same_as", "__n"), file_col
    )
    right = lines.select(F.col(file_col).alias("same_as"), line_no_col, F.col(line_col).alias("__r"))
    matched = left.join(right, ["same_as", line_no_col]).where(F.col("__l").eqNullSafe(F.col("__r")))
    return (
        matched.groupBy(file_col, "same_as", "__n")
        .agg(F.count(F.lit(1)).alias("__m"))
        .where(F.col("__m") == F.col("__n"))
        .select(file_col, "same_as")
    )


def replayed_files(
    lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no", line_col: str = "line"
) -> DataFrame:
    """Files that repeat another file's content whole.

    Files are alike when they have the same number of lines and equal text
    at every line number. Each file of a group of two or more alike files
    is listed except the group's least file name, with ``same_as`` holding
    that name. Candidates come from content fingerprints and every pair is
    then checked line by line, so a fingerprint collision never yields a
    wrong pair; files that fail the check are grouped again among
    themselves.
    """
    # Both tables kept in memory hold one row per file or per replayed
    # file, so the check below and the caller's action share one pass over
    # the lines; a lost block is recomputed from its lineage.
    prints = _fingerprints(lines, file_col, line_no_col, line_col).persist()
    fp = ["__n", "__x1", "__x2"]
    result = None
    candidates = prints
    while True:
        reps = candidates.groupBy(*fp).agg(F.min(file_col).alias("same_as"))
        members = candidates.join(reps, fp).where(F.col(file_col) != F.col("same_as"))
        verified = _verified(lines, members, file_col, line_no_col, line_col).persist()
        result = verified if result is None else result.unionByName(verified)
        failed = members.join(verified.select(file_col), file_col, "left_anti")
        if failed.isEmpty():
            return result
        candidates = failed.select(file_col, *fp)


def compact_files(lines: DataFrame, path: str, max_lines: int = 100_000) -> None:
    """Write the non-empty lines of small landed files to few large text files
    under ``path``, without files that repeat another one whole.

    ``lines`` holds ``file_name``, ``line_no`` and ``line`` of the files listed
    when it was made. No new file has more than ``max_lines`` lines. One commit
    makes the new files stand for the old ones: before it ``read_compacted`` gives
    the old lines, after it the new, so a stopped run loses and repeats nothing.
    Files that land meanwhile, and those of earlier runs, stay as they are."""
    spark, commits = lines.sparkSession, Commits(f"{path}/commits")
    number, _ = commits.newest(spark)
    run = f"{path}/run-{uuid.uuid4().hex}"
    lines.select("file_name").distinct().write.parquet(f"{run}/names")
    names = spark.read.parquet(f"{run}/names")
    if number:
        names = names.join(_covered(spark, commits), "file_name", "left_anti")
    names.write.parquet(f"{run}/covered")
    covered = spark.read.parquet(f"{run}/covered")
    if covered.isEmpty():
        return
    fresh = lines.join(covered, "file_name", "left_semi")
    kept = fresh.join(replayed_files(fresh), "file_name", "left_anti").where("line != ''").select("line")
    kept.write.parquet(f"{run}/lines")
    kept = spark.read.schema(kept.schema).parquet(f"{run}/lines")
    # A task's last file may be part full: as many tasks as full files at most doubles them.
    (kept.repartition(max(1, -(-kept.count() // max_lines))).write.option("maxRecordsPerFile", max_lines)
     .option("lineSep", "\n").text(f"{run}/files"))
    commits.add(spark, number + 1, {"run": run})


def _covered(spark: SparkSession, commits: Commits) -> DataFrame:
    return spark.read.schema("file_name string").parquet(*(f"{c['run']}/covered" for c in commits.all(spark)))


def read_compacted(lines: DataFrame, path: str) -> DataFrame:
    """``file_name`` and ``line`` of the files that count now: the large ones
    written under ``path`` and the landed ones of ``lines`` not yet in them."""
    spark, commits = lines.sparkSession, Commits(f"{path}/commits")
    landed = lines.where("line != ''").select("file_name", "line")
    runs = [c["run"] for c in commits.all(spark)]
    if not runs:
        return landed
    large = spark.read.option("lineSep", "\n").text([f"{run}/files" for run in runs]).select("_metadata.file_name", F.col("value").alias("line"))
    return large.unionByName(landed.join(_covered(spark, commits), "file_name", "left_anti"))
