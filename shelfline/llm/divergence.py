"""How far the word use of each source lies from its language and from the
other sources of the language.

Postings are built in memory, block by block, in one pass over the texts:
how often each source uses a term and in how many documents. A full block is
handed on as a run sorted by language and term, cut by term hash into shards.
Each shard's runs are merged through a heap into the frequencies of its terms.

A term's share in a source is smoothed, so terms that a source lacks have a
share too. The distance between two sources sums over all terms, but only
terms that both use are looked at together: the sums for the rest follow from
each source's own shares, and the shared terms stream by as corrections.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import merge
from itertools import groupby, repeat
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfline.llm.common import stage

# Upper case becomes lower case; other ASCII characters that are no letters part terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
MIN_DOCS = 30
TOP_TERMS = 50
SCALE, EXTRA = 1_000_000_000, 5
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20  # text for each shard of terms
HELD_PAIRS = 1 << 21
# A run names its sources once; a term's uses are pairs of a place in that list and a count.
USE = np.dtype([("source", "<u4"), ("n", "<u8")])
RUN = {"shard": pa.int64(), "sources": pa.list_(pa.string()), "terms": pa.list_(pa.binary()), "docs": pa.list_(pa.int64()),
       "uses": pa.list_(pa.binary())}


def sorted_run(block: list[tuple[str, str, bytes]], shards: int) -> pa.RecordBatch:
    """The postings of a block of texts: one row for each shard, sorted by
    term. A term is followed by a zero byte and its language."""
    langs, names = (sorted({row[i] for row in block}) for i in (0, 1))
    text_lang, text_source = (np.searchsorted(np.array(values, object), [row[i] for row in block])
                              for i, values in enumerate((langs, names)))
    words = pc.ascii_split_whitespace(pa.array([data for *_, data in block], pa.binary()).cast(pa.string(), safe=False))
    encoded = words.flatten().dictionary_encode()
    terms, size = encoded.dictionary.cast(pa.binary()), max(1, len(encoded.dictionary))
    if not len(encoded):
        return pa.RecordBatch.from_arrays([pa.array([], kind) for kind in RUN.values()], list(RUN))
    text = np.repeat(np.arange(len(block)), pc.list_value_length(words).to_numpy())
    found, n = np.unique(text * size + encoded.indices.to_numpy(), return_counts=True)
    text, term = np.divmod(found, size)
    spelled = terms.to_pylist()
    term_shard = np.array([crc32(t) % shards if t else -1 for t in spelled])
    rank = np.empty(size, np.int64)
    rank[pc.sort_indices(terms).to_numpy()] = np.arange(size)

    def starts(*columns: np.ndarray) -> np.ndarray:
        """Where a row differs from the one before it."""
        new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        return np.flatnonzero(np.concatenate([[True], new]))

    lang, source = text_lang[text], text_source[text]
    order = np.lexsort((source, lang, rank[term], term_shard[term]))
    order = order[np.searchsorted(term_shard[term][order], 0):]  # an empty word stands beside white space
    term, lang, source, n = (c[order] for c in (term, lang, source, n))
    use = starts(term, lang, source) if len(term) else np.zeros(0, np.int64)
    uses = np.empty(len(use), USE)
    uses["source"], uses["n"] = source[use], np.add.reduceat(n, use) if len(use) else 0
    first = starts(term, lang) if len(term) else use
    keys = pc.binary_join_element_wise(terms.take(pa.array(term[first])), pa.array(
        [x.encode() for x in langs], pa.binary()).take(pa.array(lang[first])), b"\0")
    places = np.append(np.searchsorted(use, first), len(uses)) * USE.itemsize
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(uses)])
    parts, ends = np.unique(term_shard[term[first]], return_index=True)
    ends = pa.array(np.append(ends, len(first)), pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array(parts, pa.int64()), pa.array([names] * len(parts), RUN["sources"]), pa.ListArray.from_arrays(ends, keys),
        pa.ListArray.from_arrays(ends, pa.array(np.diff(np.append(first, len(term))), pa.int64())),
        pa.ListArray.from_arrays(ends, packed)], list(RUN))


def sorted_runs(shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings of all documents, in blocks that fit in memory."""
    block: list[tuple[str, str, bytes]] = []
    held = 0
    for batch in batches:
        for lang, source, data in zip(*batch.columns, strict=True):
            block.append((lang.as_py(), source.as_py(), data.as_py().translate(TERM_BYTES)))
            held += len(block[-1][2])
            if held >= BLOCK_BYTES:
                yield sorted_run(block, shards)
                block, held = [], 0
    if block:
        yield sorted_run(block, shards)


def merged(min_docs: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequencies of the terms that enough documents use. Rows come
    sorted by shard; only one shard's runs are held at a time."""
    def runs() -> Iterator[tuple]:
        for batch in batches:
            for shard, *run in zip(*batch.columns, strict=True):
                names, *columns = run
                yield shard.as_py(), zip(*(c.values.to_pylist() for c in columns), repeat(names.as_py()))

    for _, group in groupby(runs(), itemgetter(0)):
        kept = []
        for key, entries in groupby(merge(*(run for _, run in group), key=itemgetter(0)), itemgetter(0)):
            parts = list(entries)
            if sum(docs for _, docs, _, _ in parts) >= min_docs:
                counts = Counter()
                for _, _, uses, names in parts:
                    for source, n in np.frombuffer(uses, USE).tolist():
                        counts[names[source]] += n
                term, _, lang = key.decode().partition("\0")
                kept.append((lang, term, [{"source": s, "n": n} for s, n in counts.items()]))
        yield pa.RecordBatch.from_arrays([
            pa.array([k[0] for k in kept], pa.string()), pa.array([k[1] for k in kept], pa.string()),
            pa.array([k[2] for k in kept], pa.list_(pa.struct([("source", pa.string()), ("n", pa.int64())])))],
            ["lang", "term", "uses"])


def term_frequencies(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang``, ``term`` and ``uses`` (source and count) of every term in at
    least ``min_docs`` documents of its language; ``docs`` has the columns
    ``lang``, ``source`` and ``data``."""
    size = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    runs = docs.select("lang", "source", "data").mapInArrow(
        lambda batches: sorted_runs(shards, batches), from_arrow_schema(pa.schema(RUN)))
    return runs.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        lambda batches: merged(min_docs, batches), "lang string, term string, uses array<struct<source: string, n: long>>")


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in whole billionths, rounded up."""
    part = F.lit(SCALE).cast("decimal(38,0)") * (count + EXTRA)
    return F.when(terms > 0, 1 + F.call_function("div", part, (total + EXTRA * terms).cast("decimal(38,0)")))


def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that two sources share change in their distance, summed for
    each two sources as far as memory allows."""
    def summed(keys: list[np.ndarray], values: list[np.ndarray]) -> pa.RecordBatch:
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, at, np.concatenate(values))
        left, right = np.divmod(found, len(names))
        return pa.RecordBatch.from_arrays(
            [langs.take(left), sources.take(left), sources.take(right), pa.array(total)], ["lang", "source", "item", "shared"])

    for batch in batches:
        uses = batch.column("uses")
        members, ends = uses.flatten(), np.cumsum([0, *uses.value_lengths().to_pylist()])
        if not len(members):
            continue
        lang = batch.column("lang").take(pa.array(np.repeat(np.arange(len(uses)), np.diff(ends))))
        names, group = {}, np.zeros(len(members), np.int64)
        for i, name in enumerate(zip(lang.to_pylist(), members.field("source").to_pylist(), strict=True)):
            group[i] = names.setdefault(name, len(names))
        langs, sources = (pa.array([name[i] for name in names], pa.string()) for i in (0, 1))
        p, z = (members.field(name).to_numpy() for name in ("p", "z"))
        keys, values, held = [], [], 0
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            rows = max(1, HELD_PAIRS // max(1, end - start))
            for at in range(start, end, rows):
                a, b = np.s_[at:min(at + rows, end), None], np.s_[None, start:end]
                values.append((np.abs(p[a] - p[b]) - np.abs(p[a] - z[b]) - np.abs(z[a] - p[b]) + np.abs(z[a] - z[b])).ravel())
                keys.append((group[a] * len(names) + group[b]).ravel())
                held += len(keys[-1])
                if held >= HELD_PAIRS:
                    yield summed(keys, values)
                    keys, values, held = [], [], 0
        if keys:
            yield summed(keys, values)


def source_distances(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, the sum
    of the differences between their shares over all terms."""
    listed = scored.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "z")).alias("uses"))
    shared = listed.select("lang", "uses").mapInArrow(
        corrections, "lang string, source string, item string, shared long").groupBy("lang", "source", "item").agg(
        F.sum("shared").alias("shared"))

    # A source's shares above its least one, and above the least one of another source.
    own = groups.join(scored.groupBy("lang", "source").agg(F.sum(F.col("p") - F.col("z")).alias("above")),
                      ["lang", "source"], "left").select("lang", "source", "terms", "z", F.coalesce("above", F.lit(0)).alias("above"))
    other = own.select("lang", *(F.col(c).alias(f"item_{c}") for c in ("source", "z", "above")))
    higher = scored.groupBy("lang", "source", "p", "z").agg(F.count("*").alias("n")).join(other, "lang").where(
        "p > item_z AND item_z > z").groupBy("lang", "source", F.col("item_source").alias("item")).agg(
        F.sum(F.expr("n * (p - item_z)")).alias("higher"))
    pairs = own.join(other, "lang").where("source <> item_source").withColumnRenamed("item_source", "item")
    swapped = higher.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("higher").alias("item_higher"))
    keys = ["lang", "source", "item"]
    one_sided = F.expr("""CASE WHEN z < item_z THEN item_above - above + 2 * coalesce(higher, 0)
        WHEN z > item_z THEN above - item_above + 2 * coalesce(item_higher, 0) ELSE above + item_above END""")
    return pairs.join(higher, keys, "left").join(swapped, keys, "left").join(shared, keys, "left").select(
        *keys, F.coalesce(F.col("terms") * F.abs(F.col("z") - F.col("item_z")) + one_sided + F.coalesce("shared", F.lit(0)),
                          F.lit(0)).cast("long").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, text: str = "text",
                      lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for
    every source of every language.

    Part ``pair`` names each other source of the language with the distance
    between the two. Part ``term`` names the ``top`` terms that the source uses
    most beyond their share in the language. Values are in billionths of the
    text; ranks go by falling value, then by item. Only terms in ``min_docs``
    documents of the language or more count.

    NULLs count as empty strings, so documents without a language or a source
    form groups of their own. Sources without such terms are at their smoothed
    shares; in a language without such terms all distances are 0. Repeated rows
    count again."""
    plain = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang, "lang"), (source, "source"), (text, "data")))).withColumn("data", F.col("data").cast("binary"))
    terms = stage(term_frequencies(plain, min_docs), "term-frequencies")
    uses = terms.select("lang", "term", F.expr("aggregate(uses, 0L, (sum, use) -> sum + use.n)").alias("lang_n"),
                        F.inline("uses"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(
        F.expr("aggregate(uses, 0L, (sum, use) -> sum + use.n)")).alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = stage(plain.select("lang", "source").distinct().join(langs, "lang", "left").join(
        totals, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("terms", none).alias("terms"), "lang_total", F.coalesce("total", none).alias("total")).withColumn(
        "z", share(none, F.col("total"), F.col("terms"))), "source-totals")
    scored = stage(uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "z", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")), "term-shares")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    named = scored.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    ranked = [(part, rows.withColumn("rank", F.row_number().over(order)))
              for part, rows in (("pair", source_distances(scored, groups)), ("term", named))]
    return ranked[0][1].withColumn("part", F.lit("pair")).unionByName(
        ranked[1][1].where(F.col("rank") <= top).withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")
