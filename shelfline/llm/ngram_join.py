"""Groups of documents whose five-word shingles are alike, by an exact join.

Two documents are linked at a Jaccard similarity of 0.8 or more, and a group
is everything that links connect. No link is left to chance:

1. Shingles have one order for the whole corpus, roughly from rare to frequent.
   Two linked documents share one among the first fifth of each, their prefix.
2. Copies of one set take part once. Sets that share a prefix shingle meet. A bit
   map of each whole set bounds from above how much two sets can have in common,
   which rules out nearly all pairs that are not linked. What is left, connected,
   makes families; a link never leaves a family.
3. Within families, full sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import per_text, split_by_ids, stage, with_fields
from shelfline.llm.components import components
from shelfline.llm.near_dedup import block_pairs, keyed_texts, links_within, shingles, with_first

MIN_PERCENT = 80
RARITY_BITS = 22
COUNTED_SHINGLES = 1 << 21
FREQUENT = 3  # documents with a shingle, among those counted together
BLOCK_BYTES = 1 << 21
RANK_SHIFT = 57  # rank and hash together make a positive long
LINKS = "array<struct<a: long, b: long>>"


def prefix_size(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many shingles of ``n`` a linked document can't all lack."""
    return n - -(-n * percent // 100) + 1


def frequent_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that recur among a few thousand documents, with their count."""
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
        often = n >= FREQUENT
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    size = 0
    for batch in batches:
        for data in batch.column("data"):
            held.append(shingles(data.as_py() or b""))
            size += len(held[-1])
            if size >= COUNTED_SHINGLES:
                yield counted()
                size = 0
    yield counted()


def rarity(data: DataFrame) -> np.ndarray:
    """A rank for every shingle by the top bits of its hash: 0 for most, more
    for frequent ones. It only has to be the same everywhere; what it gets wrong
    costs time, not links. Its size is fixed."""
    counts = data.select("data").mapInArrow(frequent_shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    cells = counts.groupBy(F.shiftrightunsigned("shingle", 64 - RARITY_BITS).cast("int").alias("cell")).agg(
        F.ceil(F.log2(F.max("n"))).cast("int").alias("rank")).toArrow()
    ranks = np.zeros(1 << RARITY_BITS, np.uint8)
    ranks[cells["cell"].to_numpy()] = cells["rank"].to_numpy()
    return ranks


def bit_map(found: np.ndarray) -> bytes:
    """A bit for each cell that an odd number of shingles falls into. Two maps
    differ in no more bits than their sets differ in shingles."""
    cells = 1 << max(6, len(found).bit_length())
    return np.packbits(np.bincount((found & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1).tobytes()


def sketch(ranks: np.ndarray, percent: int, data: bytes) -> tuple:
    """Set size, a digest of the whole set, its prefix and map."""
    found = shingles(data)
    if not len(found):
        return 0, None, None, None
    rank = ranks[(found >> np.uint64(64 - RARITY_BITS)).astype(np.int64)].astype(np.uint64)
    prefix = np.sort(rank << np.uint64(RANK_SHIFT) | found >> np.uint64(64 - RANK_SHIFT))[:prefix_size(len(found), percent)]
    return len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), prefix.view(np.int64), bit_map(found)


def possible_links(ids: np.ndarray, sizes: np.ndarray, maps: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever sets can be linked by what their maps allow."""
    open_, links, reached = np.arange(len(ids)), [], []
    while len(open_):
        if reached:
            at = reached.pop()
        else:
            at, open_ = int(open_[0]), open_[1:]
        differ = np.bitwise_count(maps[open_] ^ maps[at]).sum(axis=1, dtype=np.int64)
        common = np.minimum((sizes[open_] + sizes[at] - differ) // 2, np.minimum(sizes[open_], sizes[at]))
        linked = (100 + percent) * common >= percent * (sizes[open_] + sizes[at])
        if linked.any():
            links += [(int(ids[at]), int(ids[i])) for i in open_[linked]]
            reached += open_[linked].tolist()
            open_ = open_[~linked]
    return links


def links_in_lists(percent: int, lists: pa.Array) -> pa.Array:
    """The possible links within each list of sets. Linked sets have
    maps of the same length, or one has twice the other's, which is folded."""
    out = []
    for members in lists:
        ids, sizes = (members.values.field(name).to_numpy() for name in ("node", "set_size"))
        maps, links = members.values.field("map").to_pylist(), []
        lengths = np.array([len(m) for m in maps])
        for length in np.unique(lengths):
            some = np.flatnonzero((lengths == length) | (lengths == 2 * length))
            bits = np.zeros((len(some), length), np.uint8)
            for row, i in zip(bits, some, strict=True):
                row[:] = np.bitwise_xor.reduce(np.frombuffer(maps[i], np.uint8).reshape(-1, length))
            links += possible_links(ids[some], sizes[some], bits.view(np.uint64), percent)
        out.append([{"a": a, "b": b} for a, b in links])
    return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def distinct_sets(sketches: DataFrame) -> DataFrame:
    """One row for each set, that of the least key: ``set_id``, ``doc``, ``node``,
    ``set_size``, ``prefix`` and ``map``.

    Only documents whose set recurs are brought together. The others stay where
    they are, as prefixes and maps are most of what there is to move."""
    columns = ["doc", "node", "set_size", "prefix", "map"]
    known = sketches.where("set_size > 0 AND doc IS NOT NULL").withColumnRenamed("mark", "node").withColumn(
        "set_key", F.xxhash64("set_id"))
    recurring = known.groupBy("set_key").agg(F.count("*").alias("n")).where("n > 1").select("set_key")
    copies, single = split_by_ids(known, "set_key", recurring)
    least = copies.groupBy("set_id").agg(F.min(F.struct(*columns)).alias("least")).select("set_id", "least.*")
    return single.select("set_id", *columns).union(stage(least, "recurring-sets"))


def families(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of sets that can be linked."""
    entries = sets.select("node", F.explode("prefix").alias("shingle"))

    # Of shingles that the same sets share, one is enough. The least node and the
    # sum of all nodes' marks tell lists apart, and those of one node.
    # Few shingles recur, so entries move as they are, without the longer sums of their own.
    lists = entries.repartition("shingle").groupBy("shingle").agg(F.min("node").alias("least"), F.bit_xor(F.xxhash64("node")).alias("marks"))
    chosen = stage(lists.where(F.col("marks") != F.xxhash64("least")).groupBy("least", "marks").agg(
        F.min("shingle").alias("shingle")).select("shingle"), "lists")
    shared, _ = split_by_ids(entries, "shingle", chosen)
    members = stage(shared.join(chosen, "shingle").join(sets.select("node", "set_size", "map"), "node"), "list-members")
    blocks = members.groupBy("shingle").agg(F.ceil(F.sum(F.octet_length("map")) / BLOCK_BYTES).cast("int").alias("blocks"))
    compared = members.join(blocks, "shingle").withColumn("block", F.pmod(F.hash("node"), "blocks")).select(
        "shingle", "node", "set_size", "map", F.inline(block_pairs(F.col("blocks"), F.col("block")))).groupBy(
        "shingle", "low", "high").agg(F.collect_list(F.struct("node", "set_size", "map")).alias("members"))

    def found(lists: pa.Array) -> pa.Array:
        return links_in_lists(percent, lists)

    return components(compared.select(F.inline(F.arrow_udf(found, LINKS)("members"))))


def alike_documents(docs: DataFrame, percent: int = MIN_PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` (a long), ``n_shingles`` and
    ``component_id``, the least key of its group.

    A text without words, or NULL, has no shingles and is a group of its own.
    Other texts under a repeated key are documents of their own. A row without a
    key joins the group of its exact copies."""
    data = keyed_texts(docs, key, text)
    ranks = docs.sparkSession.sparkContext.broadcast(rarity(data))
    made = per_text(lambda: lambda text: sketch(ranks.value, percent, text), [
        ("set_size", "long"), ("set_id", "binary"), ("prefix", "array<long>"), ("map", "binary")], as_bytes=True)
    sketches = stage(with_fields(data, made(F.col("data")), ["doc", "mark"]), "sketches")
    sets = distinct_sets(sketches)
    family = families(sets, percent)
    heads = family.select(F.col("component").alias("node"), "component").distinct()
    nodes = stage(sets.select("node", "doc", "set_size").join(family.union(heads), "node"), "families")
    links = links_within(data, nodes, percent)
    return with_first(sketches, sets, links).select(
        F.col("doc").alias(key), F.col("set_size").alias("n_shingles"), F.coalesce("first.doc", "doc").alias("component_id"))
