"""Groups of near-duplicate documents by word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75, and a group is everything that links connect.

1. Every document gets 255 minima of universal hashes over its set, cut into
   51 bands of five. Two sets at 0.75 share at least one band in all but one
   case in a million.
2. In each band, documents with the same five minima are linked to the one
   with the least id, if their signatures agree enough. Those that are not
   close to it are also compared with each other. Connected components of
   these links are families, in which all links of step 3 lie.
3. Within a family, full sets decide which documents are linked. Copies of one
   set take part once. A large family is cut into blocks and every two blocks
   are compared, so that no task holds more than two. Only a forest of each
   comparison's links is returned, never all pairs.
4. Components of these links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm import words
from shelfline.llm.common import per_text, split_by_ids, stage, unused_name, with_fields
from shelfline.llm.components import components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, BAND_ROWS = 51, 5
# Signatures of two sets at 0.75 agree to 0.6 or more in all but one case in ten million.
PAIR_SIMILARITY = 0.6
FAMILY_SIMILARITY = 0.4
# Whatever forms a pair with a document this close to a third one is itself linked to that one.
CLOSE_SIMILARITY = 1 + FAMILY_SIMILARITY - PAIR_SIMILARITY
BLOCK_SHINGLES = 1 << 20
BLOCK_SIGNATURES = 1 << 12

_random = np.random.default_rng(2)
FACTORS = _random.integers(0, 1 << 32, (BANDS * BAND_ROWS, 1), dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, (BANDS * BAND_ROWS, 1), dtype=np.uint32)


def shingles(data: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a UTF-8 text, its letters
    A-Z in lower case. A shorter text is one shingle."""
    data = data.lower()
    items = words.hashes(data, *words.word_spans(data))
    return np.unique(words.windows(items, min(SHINGLE_WORDS, len(items)))) if len(items) else items


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over the set."""
    low = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    values = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(low, (values[at:at + 2048] * FACTORS + SHIFTS).min(axis=1), out=low)
    return low


def sketch(data: bytes) -> tuple:
    """Set size, a digest of the whole set, the band hashes and one byte of
    each minimum."""
    found = shingles(data)
    if not len(found):
        return 0, None, None, None
    low = minima(found)
    parts = low.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    band = np.arange(BANDS, dtype=np.uint64)
    for column in parts.T:
        band = words.mix(band * np.uint64(words.BASE) + column)
    return len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), band.view(np.int64), \
        low.astype(np.uint8).tobytes()


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The similarities that rows of signatures estimate."""
    share = np.count_nonzero(left == right, axis=1) / (BANDS * BAND_ROWS)
    return (share - 1 / 256) / (1 - 1 / 256)  # bytes also agree by chance


def signature_rows(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, BANDS * BAND_ROWS)


def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """The similarity that two signatures estimate."""
    return pa.array(estimate(signature_rows(left), signature_rows(right)), pa.float64())


def alike(ids: np.ndarray, signatures: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the signatures' pairs connect."""
    open_, links, reached = np.arange(len(ids)), [], []
    while len(open_):
        if reached:
            at = reached.pop()
        else:
            at, open_ = int(open_[0]), open_[1:]
        linked = estimate(signatures[open_], signatures[at]) >= PAIR_SIMILARITY
        if linked.any():
            links += [(int(ids[at]), int(ids[i])) for i in open_[linked]]
            reached += open_[linked].tolist()
            open_ = open_[~linked]
    return links


def alike_in_bands(groups: pa.Array) -> pa.Array:
    """The links within each list of ids and signatures."""
    out = []
    for group in groups:
        members = group.values
        links = alike(members.field("node").to_numpy(), signature_rows(members.field("signature")))
        out.append([{"a": a, "b": b} for a, b in links])
    return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def forest(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what similarities of ``percent`` or more connect:
    each document and the one from which it was reached."""
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    open_, links, marked = np.arange(len(sets)), [], np.zeros(len(values), np.int32)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    own = [places[s:e] for s, e in zip(starts[:-1], starts[1:], strict=True)]
    flat, first = places, starts[:-1]
    reached: list[int] = []
    while len(open_):
        if reached:
            at = reached.pop()
        else:
            at, open_ = int(open_[0]), open_[1:]
            flat, first = flat[sizes[at]:], first[1:] - sizes[at]
            if not len(open_):
                break
        marked[own[at]] = 1
        common = np.add.reduceat(marked[flat], first)
        marked[own[at]] = 0
        linked = 100 * common >= percent * (sizes[open_] + sizes[at] - common)
        if linked.any():
            links += [(int(ids[at]), int(ids[i])) for i in open_[linked]]
            reached += open_[linked].tolist()
            flat, open_ = flat[np.repeat(~linked, sizes[open_])], open_[~linked]
            first = np.concatenate([[0], np.cumsum(sizes[open_])])[:-1]
    return links


def linked_in_block(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The forest of one block pair's documents, given as id and text."""
    ids, sets = [], []
    for batch in batches:
        ids += batch.column("node").to_pylist()
        sets += [shingles(t) for t in batch.column("data").to_pylist()]
    links = forest(np.array(ids), sets, percent)
    yield pa.RecordBatch.from_arrays(
        [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def block_pairs(blocks: Column, block: Column) -> Column:
    """The ``low`` and ``high`` of every two of ``blocks`` blocks that hold a
    member of ``block``; a single block is compared with itself."""
    others = F.when(blocks == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), blocks - 1), block))
    return F.transform(others, lambda other: F.struct(
        F.least(block, other).alias("low"), F.greatest(block, other).alias("high")))


def families(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of sets that share bands and look alike."""
    members = sets.select("node", F.explode("bands").alias("band"))
    least = members.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    pairs = stage(members.join(least.select("band", "least"), "band").where("node > least").groupBy("node", "least").agg(
        F.collect_set("band").alias("shared")), "pairs")
    signed, _ = split_by_ids(sets.select("node", "signature"), "node", pairs.select("node").union(pairs.select("least")))
    marks = signed.dropDuplicates(["node"])
    similar = F.arrow_udf(agreement, "double")
    checked = stage(pairs.join(marks, "node").join(
        marks.select(F.col("node").alias("least"), F.col("signature").alias("least_signature")), "least").select(
        "node", "least", "shared", similar("signature", "least_signature").alias("share")), "checked-pairs")

    # What is not close to the least of its band can still pair with others there.
    others = checked.where(F.col("share") < CLOSE_SIMILARITY).select("node", F.explode("shared").alias("band"))
    sizes = others.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_SIGNATURES).cast("int").alias("blocks"),
                                       F.count("*").alias("n")).where("n > 1")
    placed = others.join(sizes, "band").withColumn("block", F.pmod(F.hash("node"), "blocks"))
    compared = placed.select("node", "band", F.inline(block_pairs(F.col("blocks"), F.col("block")))).join(
        marks, "node").groupBy("band", "low", "high").agg(F.collect_list(F.struct("node", "signature")).alias("members"))
    found = F.arrow_udf(alike_in_bands, "array<struct<a: long, b: long>>")
    return components(checked.where(F.col("share") >= FAMILY_SIMILARITY).select(
        F.col("node").alias("a"), F.col("least").alias("b")).union(compared.select(F.inline(found("members")))))


def links_within(data: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what full sets connect within each
    component of ``nodes`` (``node``, ``doc``, ``set_size``, ``component``).
    ``data`` has the texts by ``doc`` and ``mark``, which is a node's name."""
    blocks = nodes.groupBy("component").agg(
        F.ceil(F.sum("set_size") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    placed = nodes.join(blocks, "component").withColumn("block", F.pmod(F.hash("node"), "blocks"))
    pairs = placed.select("node", F.col("doc").alias("of"), "component",
                          F.inline(block_pairs(F.col("blocks"), F.col("block"))))
    members, _ = split_by_ids(data, "doc", nodes.select("doc"))
    texts = members.join(pairs, (members["doc"] == pairs["of"]) & (members["mark"] == pairs["node"])).select(
        "component", "low", "high", "node", "data")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return linked_in_block(percent, batches)

    return texts.groupBy("component", "low", "high").applyInArrow(linked, "a long, b long")


def with_first(sketches: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sketches`` (``doc``, ``mark``, ``set_size``, ``set_id``) with ``first``,
    the ``doc`` and ``node`` with the least key in a document's group, which
    ``links`` between ``sets`` make; NULL for documents without a set."""
    linked = components(links)
    linked = stage(linked.union(linked.select("component", "component").distinct()).join(
        sets.select("node", "doc"), "node"), "groups")
    first = linked.groupBy("component").agg(F.min(F.struct("doc", "node")).alias("first"))
    groups = linked.join(first, "component").select("node", "first")
    own = sets.select("set_id", "node", F.struct("doc", "node").alias("own")).join(groups, "node", "left").select(
        "set_id", F.coalesce("first", "own").alias("first"))
    return sketches.select("doc", "mark", "set_size", "set_id").join(own, "set_id", "left")


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, ``data`` and ``mark``, a hash of the text that tells rows of a
    repeated key apart."""
    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("data")).withColumn(
        "mark", F.xxhash64("data"))


def grouped(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per document: ``doc``, ``mark``, ``set_size``, ``least`` (the
    least key of its group) and ``kept``."""
    data = keyed_texts(docs, key, text)
    made = per_text(lambda: sketch, [("set_size", "long"), ("set_id", "binary"), ("bands", "array<long>"),
                                     ("signature", "binary")], as_bytes=True)
    sketches = stage(with_fields(data, made(F.col("data")), ["doc", "mark"]), "sketches")
    # One document of each set, with its family, goes on to the comparison.
    sets = stage(sketches.where("set_size > 0 AND doc IS NOT NULL").groupBy("set_id").agg(F.min(F.struct(
        "doc", F.col("mark").alias("node"), "set_size", "bands", "signature")).alias("least")).select(
        "set_id", "least.*"), "sets")
    family = families(sets)
    heads = family.select(F.col("component").alias("node"), "component").distinct()
    nodes = stage(sets.select("node", "doc", "set_size").join(family.union(heads), "node"), "families")
    return with_first(sketches, sets, links_within(data, nodes, MIN_PERCENT)).select(
        "doc", "mark", "set_size", F.coalesce("first.doc", "doc").alias("least"),
        (F.col("first").isNull() | F.coalesce((F.col("doc") == F.col("first.doc")) & (
            F.col("mark") == F.col("first.node")), F.lit(False))).alias("kept"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` (a long), ``n_shingles``,
    ``component_id`` (the least key of its group) and ``kept``, true for that
    one document.

    A text without words, or NULL, has no shingles and is a group of its own.
    Rows that repeat both key and text are one document; other texts under the
    same key are documents of their own. A row without a key joins the group of
    its exact copies."""
    return grouped(docs, key, text).select(
        F.col("doc").alias(key), F.col("set_size").alias("n_shingles"), F.col("least").alias("component_id"), "kept")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates of an earlier document:
    of each group the one with the least key stays, unchanged."""
    doc, mark = unused_name(docs, "dropped_key"), unused_name(docs, "dropped_mark")
    found = grouped(docs, key, text).where("NOT kept").select(F.col("doc").alias(doc), F.col("mark").alias(mark)).distinct()
    dropped = stage(found, "near-duplicates")
    may, rest = split_by_ids(docs, key, dropped)
    same = may[key].cast("long").eqNullSafe(F.col(doc)) & (F.xxhash64(may[text].cast("binary")) == F.col(mark))
    return rest.union(may.join(dropped, same, "left_anti"))
