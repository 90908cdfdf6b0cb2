"""Removal of passages that an earlier document already has.

A passage counts from 50 consecutive words. Most windows of 50 words occur
once, and a count-min sketch tells which: every task counts its documents'
windows in a sketch of its own, the sketches are merged, and the result never
gives a window fewer documents than it has. Only windows that may be in two
documents go on to be grouped exactly, so none is lost.

To keep the sketch small, neighbouring windows are counted together: each is
counted under the least hash among its 25-word runs, which equal windows
share. It is sized to the input up to ``MAX_SKETCH_CELLS``; past that it lets
more windows through, and the exact step still decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm import words
from shelfline.llm.common import split_by_ids, stage

WINDOW_WORDS = 50
RUN_WORDS = 25
ROWS = 2
SLICE_BITS = 20
MAX_SKETCH_CELLS = 1 << 29  # 64 MB for each row
BYTES_PER_CELL = 16  # text per cell: about four cells for each run that is counted


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (size - width)], values[size - width:])


def windows(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a text its hash and the run it is counted under."""
    items = words.hashes(data, *words.word_spans(data))
    found = words.windows(items, WINDOW_WORDS)
    if not len(found):
        return found, found
    return found, sliding_min(words.windows(items, RUN_WORDS), WINDOW_WORDS - RUN_WORDS + 1)


def cells(runs: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each run in a row of the sketch."""
    return (words.mix(runs + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.uint32)


def shared_cells(docs: DataFrame, bits: int) -> list[np.ndarray]:
    """The merged sketch: for each row, packed bits of the cells counted by
    two documents or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [np.unique(windows(t)[1]) for batch in batches for t in batch.column("data").to_pylist() if t]
        runs = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
        for row in range(ROWS):
            at = np.sort(cells(runs, row, bits))
            edges = np.flatnonzero(np.diff(at >> SLICE_BITS, prepend=-1)) if len(at) else []
            parts = np.split(at, edges[1:]) if len(at) else []
            yield pa.RecordBatch.from_arrays([
                pa.array([row] * len(parts), pa.int32()), pa.array([int(p[0]) >> SLICE_BITS for p in parts], pa.int32()),
                pa.array([(p & ((1 << SLICE_BITS) - 1)).tobytes() for p in parts], pa.binary())], ["row", "slice", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part in batch.to_pylist():
                total = counts.setdefault((part["row"], part["slice"]), np.zeros(1 << SLICE_BITS, np.uint8))
                at, n = np.unique(np.frombuffer(part["cells"], np.uint32), return_counts=True)
                total[at] = np.minimum(total[at] + np.minimum(n, 2), 2)  # two is all that matters
        for (row, part), total in counts.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([row], pa.int32()), pa.array([part], pa.int32()),
                pa.array([np.packbits(total > 1).tobytes()], pa.binary())], ["row", "slice", "cells"])

    schema = "row int, slice int, cells binary"
    merged = docs.select("data").mapInArrow(count, schema).repartition("row", "slice").mapInArrow(merge, schema)
    sketch = [np.zeros(1 << max(0, bits - 3), np.uint8) for _ in range(ROWS)]
    size = 1 << (SLICE_BITS - 3)
    for row, part, packed in merged.toLocalIterator():
        sketch[row][part * size:(part + 1) * size] = np.frombuffer(packed, np.uint8)
    return sketch


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc``, ``text_id`` and ``places``, the windows (by their first word)
    that also start in a document with a smaller id."""
    size = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    bits = min(max(size // BYTES_PER_CELL, 1 << SLICE_BITS), MAX_SKETCH_CELLS).bit_length()
    bits = min(bits, MAX_SKETCH_CELLS.bit_length() - 1)
    sketch = docs.sparkSession.sparkContext.broadcast(shared_cells(docs, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text_id, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, runs = windows(data or b"")
                may = np.ones(len(runs), bool)
                for row, shared in enumerate(sketch.value):
                    at = cells(runs, row, bits)
                    may &= (shared[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
                at = np.flatnonzero(may)
                if len(at):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(at), doc)), pa.array(np.full(len(at), text_id)), pa.array(at.astype(np.int32)),
                        pa.array(found[at].view(np.int64)), pa.array((runs[at] >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                        ["doc", "text_id", "place", "hash", "run"])

    known = docs.where("doc IS NOT NULL").select("doc", "text_id", "data")
    found = stage(known.mapInArrow(candidates, "doc long, text_id long, place int, hash long, run int"), "windows")
    first = found.groupBy("hash", "run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return found.join(first.select("hash", "run", "first"), ["hash", "run"]).where("doc > first").groupBy(
        "doc", "text_id").agg(F.collect_list("place").alias("places"))


def kept_words(data: bytes, places: list[int] | None) -> tuple[list[bytes], int]:
    """The words outside the windows at ``places``, and how many there were."""
    found = data.split()
    if not places:
        return found, len(found)
    marks = np.zeros(len(found), bool)
    marks[places] = True
    inside = words.covered(marks, WINDOW_WORDS, len(found))
    return [w for w, gone in zip(found, inside.tolist(), strict=True) if not gone], len(found)


def _with_places(docs: DataFrame, key: str, text: str) -> DataFrame:
    data = F.col(text).cast("binary")
    plain = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(data).alias("text_id"), data.alias("data"))
    places = stage(repeated_windows(plain).withColumnsRenamed({"doc": "repeat_doc", "text_id": "repeat_text"}), "repeats")
    may, rest = split_by_ids(docs, key, places.select("repeat_doc"))
    same = (may[key] == places["repeat_doc"]) & (F.xxhash64(may[text].cast("binary")) == places["repeat_text"])
    none = F.lit(None).cast("array<int>").alias("places")
    return rest.select(*docs.columns, none).union(may.join(places, same, "left").select(*docs.columns, "places"))


def repeat_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed`` and
    ``kept_sha256``, of the words that stay, joined by one space.

    A word goes if it lies in a window of 50 words that also starts in a
    document with a smaller key. NULL texts have no words. Rows of one key
    don't count against each other, and rows without a key lose nothing."""
    def digest(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = [(n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest())
                for kept, n in map(kept_words, (t or b"" for t in texts.to_pylist()), places.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))],
            names=["n_words", "n_removed", "kept_sha256"])

    made = F.arrow_udf(digest, "n_words long, n_removed long, kept_sha256 string")
    found = _with_places(docs.select(key, text), key, text)
    return found.select(key, made(F.col(text).cast("binary"), "places").alias("made")).select(key, "made.*")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from their texts, whose remaining
    words are joined by one space; other texts stay as they are."""
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), places.to_pylist(), strict=True)
        return pa.array([None if t is None else b" ".join(kept_words(t, p)[0]).decode() if p else t.decode()
                         for t, p in pairs], pa.string())

    made = F.arrow_udf(cut, "string")
    found = _with_places(docs, key, text)
    return found.withColumn(text, made(F.col(text).cast("binary"), "places")).select(*docs.columns)
