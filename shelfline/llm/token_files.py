"""Token ids in binary shard files with constant-time access by document key.

A shard file holds the raw ids of its documents in ascending key order, each
document followed by the end id, then an index and a footer:

    ids | end id | ids | end id | ... | index | footer | end id

The index is a numpy archive: the documents' keys and the offset of each in
ids, and a minimal perfect hash that maps a key to its first document, with a
fingerprint that turns away keys of other files. The footer gives the index's
length. Ids take two bytes when the vocabulary allows it, else four.

Spark writes the files with its text writer, the end id being the line
separator, so they are committed like any other output and can live in any
store that Spark writes to.
"""

from __future__ import annotations

import io
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfline.llm import perfect_hash
from shelfline.llm.bpe import MARKS, default_tokenizer, splits_plainly
from shelfline.llm.common import stage
from shelfline.session import run_folder

FOOTER = struct.Struct("<4sHHIQ")  # mark, bytes of an id, unused, shard number, bytes of the index
MARK = b"ids1"
TEXT_SLICE = 1 << 20
REMEMBERED_WORDS = 700_000
MARKED_WORD = re.compile(f"([A-Za-z]*)([{re.escape(MARKS)}]*)".encode())


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    Words end at ASCII white space, where the tokenizer always splits."""

    def __init__(self, source: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        added = (t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values())
        self.plain = splits_plainly(self.tokenizer, MARKS) and not any(map(MARKED_WORD.fullmatch, added))
        self.kind = {2: "H", 4: "I"}[self.width]
        self.words: dict[bytes, bytes] = {b"": b""}
        self.older: dict[bytes, bytes] = {}

    def packed(self, ids: list[int]) -> bytes:
        return array(self.kind, ids).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``width`` bytes."""
        split = [t.split() for t in texts]
        if len(self.words) > REMEMBERED_WORDS:  # words still in use come back from the older half
            self.words, self.older = {b"": b""}, self.words
        new = set().union(*split).difference(self.words)
        known = {w for w in new if w in self.older}
        self.words.update((w, self.older[w]) for w in known)
        new -= known
        # Letters with marks after them have the ids of the letters in lower case, then of the marks.
        # Letters are one piece, so the tokenizer's model takes them as they are.
        marked = {w: (m[1].lower(), m[2]) for w in new if (m := MARKED_WORD.fullmatch(w))} if self.plain else {}
        model = self.tokenizer.model
        letters = {part for part, _ in marked.values()}.difference(self.words)
        self.words.update((w, self.packed([t.id for t in model.tokenize(w.decode())])) for w in letters)
        parts = list(new.difference(marked).union(marks for _, marks in marked.values()).difference(self.words))
        made = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in parts], add_special_tokens=False)
        self.words.update((w, self.packed(e.ids)) for w, e in zip(parts, made, strict=True))
        self.words.update((w, self.words[part] + self.words[marks]) for w, (part, marks) in marked.items())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def loaded(source: str) -> WordEncoder:
    return WordEncoder(source)


def slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """``texts`` in order, in lists of about a megabyte."""
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t)
        if size >= TEXT_SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def footed_index(keys: list[int | None], lengths: list[int], width: int, shard: int) -> bytes:
    """Index and footer of a shard with these documents, in file order."""
    nulls = sum(k is None for k in keys)  # they come first
    known = np.array(keys[nulls:], np.int64)
    distinct, first = np.unique(known, return_index=True)
    index = perfect_hash.build(distinct.view(np.uint64))
    number = perfect_hash.numbers(index, distinct.view(np.uint64))
    documents, marks = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.uint32)
    documents[number] = first + nulls
    marks[number] = perfect_hash.fingerprints(distinct.view(np.uint64))
    out = io.BytesIO()
    np.savez(out, **index, keys=known, nulls=np.int64(nulls), documents=documents, fingerprints=marks,
             offsets=np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))
    return out.getvalue() + FOOTER.pack(MARK, width, 0, shard, out.tell())


class TokenFile:
    """One shard file, read from its bytes."""

    def __init__(self, data: bytes):
        for width in (2, 4):
            foot = data[-FOOTER.size - width:-width]
            if len(foot) == FOOTER.size and foot[:4] == MARK and FOOTER.unpack(foot)[1] == width:
                break
        else:
            raise ValueError("not a token file: its footer is missing")
        _, self.width, _, self.shard, size = FOOTER.unpack(foot)
        end = len(data) - width - FOOTER.size
        self.index = dict(np.load(io.BytesIO(data[end - size:end]), allow_pickle=False))
        self.payload = np.frombuffer(data, f"<u{width}", int(self.index["offsets"][-1]))

    @property
    def keys(self) -> list[int | None]:
        """The key of each document in file order."""
        return [None] * int(self.index["nulls"]) + self.index["keys"].tolist()

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key, or -1 where the file has none."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        number = perfect_hash.numbers(self.index, keys)
        hit = number >= 0
        hit[hit] = self.index["fingerprints"][number[hit]] == perfect_hash.fingerprints(keys[hit])
        out = np.full(len(keys), -1, np.int64)
        out[hit] = self.index["documents"][number[hit]]
        # Among the keys of other files a fingerprint can agree by chance.
        known = self.index["keys"]
        out[hit] = np.where(known[out[hit] - int(self.index["nulls"])] == keys[hit].view(np.int64), out[hit], -1)
        return out

    def places(self, keys: Sequence[int]) -> list[int]:
        """All documents with one of ``keys``; those of a repeated key stand
        side by side."""
        wanted = np.unique(np.array(keys, np.int64))
        first = self.find(wanted)
        count = np.searchsorted(self.index["keys"], wanted, "right") - np.searchsorted(self.index["keys"], wanted)
        return [at + i for at, n in zip(first.tolist(), count.tolist(), strict=True) if at >= 0 for i in range(n)]

    def all_found(self) -> list[int]:
        """All documents, those with a key by way of the index."""
        return [*range(int(self.index["nulls"])), *self.places(self.index["keys"])]

    def ids(self, document: int) -> np.ndarray:
        """The ids of a document, end id included."""
        start, end = self.index["offsets"][document:document + 2]
        return self.payload[start:end]


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` and write them to ``path``, shards and documents in
    ascending ``key`` order (NULL first; repeated keys stay side by side).

    ``end_id`` follows every document; it must be below 128. A NULL text
    counts as empty and gives the end id alone."""
    source = Path(tokenizer or default_tokenizer()).read_text()
    width = loaded(source).width

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, lengths = loaded(source), [], []
        for batch in batches:
            keys += batch.column(0).to_pylist()
            for part in slices([t or b"" for t in batch.column(1).to_pylist()]):
                made = encoder.encode(part)
                lengths += [len(ids) // width + 1 for ids in made]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["ids"])
        if keys:
            last = footed_index(keys, lengths, width, TaskContext.get().partitionId())
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary())], ["ids"])

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("data"))
    ordered = ordered.repartitionByRange(F.col("key")).sortWithinPartitions("key")
    lines = ordered.mapInArrow(encode, "ids binary").select(F.col("ids").cast("string"))
    lines.write.option("lineSep", chr(end_id) + "\0" * (width - 1)).option("compression", "none").text(path)


def read_token_files(spark: SparkSession, path: str, keys: Sequence[int] | None = None) -> DataFrame:
    """Documents of the files under ``path``: ``shard``, ``doc_id``, ``start``
    (ids before it in its shard) and ``ids``, all of them or those with one of
    the given ``keys``, which each file looks up in its index."""
    return _read(spark, path, keys, "ids binary", lambda ids: ids.astype("<u4").tobytes(), pa.binary())


def _read(spark, path, keys, column, value, kind) -> DataFrame:
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                if not len(data := content.as_py()):
                    continue
                file = TokenFile(data)
                own, offsets = file.keys, file.index["offsets"]
                places = file.all_found() if keys is None else file.places(keys)
                for at in range(0, len(places), 1000):
                    part = places[at:at + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([file.shard] * len(part), pa.int32()), pa.array([own[i] for i in part], pa.int64()),
                        pa.array(offsets[part], pa.int64()), pa.array(np.diff(offsets)[part], pa.int64()),
                        pa.array([value(file.ids(i)) for i in part], kind)], ["shard", "doc_id", "start", "n_tokens", "v"])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(documents, f"shard int, doc_id long, start long, n_tokens long, {column}")


def token_file_report(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write ``docs`` as token files in the shared folder and report what the
    files hold: per document ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian
    32-bit integers), end ids included."""
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'token-files')}/shards"
    write_token_files(docs, path, tokenizer, end_id, key, text)
    found = stage(_read(spark, path, None, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()),
                        pa.int64()), "token-files")
    shards = found.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ids_before"))
    return found.join(starts, "shard").select(
        "doc_id", (F.col("ids_before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
