"""Shards of near equal size that keep equal texts together.

Texts fall into 65,536 ordered groups by their hash, so equal texts share a
group and the list of group sizes stays short at any corpus size. The list is
cut into contiguous shards: a binary search finds the smallest capacity that
a greedy pass can keep to, and the cuts are made there. A group larger than
an even share gets a shard of its own before the rest is cut.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.common import stage

GROUPS = 1 << 16
ROW_BYTES = 16


def fits(sums: list[int], shards: int, capacity: int) -> bool:
    """Whether groups with running totals ``sums`` (from 0) fit in order into
    ``shards`` shards of ``capacity``, each filled as far as it goes."""
    at = 0
    for _ in range(shards):
        at = bisect_right(sums, sums[at] + capacity) - 1
        if at == len(sums) - 1:
            return True
    return False


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``sizes`` fit in order into ``shards``."""
    sums = [0, *accumulate(sizes)]
    low, high = max(sizes, default=0), sums[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(sums, shards, middle) else (middle + 1, high)
    return low


def cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard after the first starts. No shard exceeds the smallest
    capacity; within it, cuts lie as close to even shares as they can."""
    sums, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, shards)
    earliest = [len(sizes)]  # the first start from which the shards after it still suffice
    for _ in range(shards - 1):
        earliest.append(bisect_left(sums, sums[earliest[-1]] - capacity))
    at, out = 0, []
    for shard, first in enumerate(reversed(earliest[:-1] if shards > 1 else []), 1):
        last = bisect_right(sums, sums[at] + capacity) - 1
        even = sums[at] + (sums[-1] - sums[at]) / (shards - shard + 1)
        near = bisect_left(sums, even)
        if near and even - sums[near - 1] < sums[min(near, len(sizes))] - even:
            near -= 1
        at = min(max(near, first, at), last)
        out.append(at)
    return out


def assign(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Shards of groups by size: those of oversized groups, and the first
    group of each further shard."""
    own: dict[int, int] = {}
    rest = sum(sizes.values())
    for group, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        if len(own) == shards - 1 or size * (shards - len(own)) <= rest:
            break
        own[group] = len(own)
        rest -= size
    groups = sorted(g for g in sizes if g not in own)
    starts = [groups[i] if i < len(groups) else GROUPS for i in cuts([sizes[g] for g in groups], shards - len(own))]
    return own, starts


def shard_documents(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``size`` (UTF-8 bytes of its text plus
    16), ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    Shards hold near equal numbers of bytes and equal texts share one; slots
    number a shard's documents from 0 without gaps. A NULL text has no bytes;
    all NULL texts count as equal. Repeated rows each get a slot. The law is
    ``bytes``, under which no shard of a larger count is named in advance."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    light = stage(docs.select(
        key,
        (F.octet_length(data) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.pmod(F.xxhash64(data), F.lit(GROUPS)).cast("int").alias("text_group"),
        F.spark_partition_id().alias("part"),
    ), "shards")
    sizes = {r.text_group: r.total for r in light.groupBy("text_group").agg(F.sum("size").alias("total")).collect()}
    own, starts = assign(sizes, shards)
    group, shard = F.col("text_group"), F.lit(len(own))
    for start in starts:
        shard = shard + (group >= start).cast("int")
    for alone, number in own.items():
        shard = F.when(group == alone, number).otherwise(shard)
    placed = light.withColumn("shard", shard.cast("int"))

    # A slot is the number of documents of the shard in earlier parts of the
    # input plus the place within the part, so no task orders a whole shard.
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slots_before"))
    within = Window.partitionBy("shard", "part").orderBy(key, "text_crc32")
    return placed.withColumn("place", F.row_number().over(within)).join(counts, ["shard", "part"]).select(
        key, "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("slots_before") + F.col("place") - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
