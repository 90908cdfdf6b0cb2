"""Benchmark passages in documents, found even with some words exchanged.

Spaced seeds look at a few words of an 11-word window and ignore the others,
so an exchanged word that falls on an ignored place does not hide a passage.
Seeds of every window of the benchmark and of the documents are joined; around
each hit the words of both are then compared one by one.

Everything is built-in Spark functions. Both sides of the join carry a window's
few words, never a whole text. The benchmark's seeds are written to a table first,
so Spark knows their size: while they are small it sends them to every task and
documents stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import stage, unused_name

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Places of an 11-word window that count; the others may differ.
MASKS = ((0, 1, 2, 4, 7, 9, 10), (0, 2, 3, 5, 6, 8, 10))
SPAN = 11
MARGIN = 4  # words compared on each side of a hit
FULL_RUN = 13  # so many equal words in a row are a passage, whatever stands around them
MIN_SHARE = 0.75
AROUND = SPAN + 2 * MARGIN


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of ``text``, in order."""
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)
    return F.transform(F.array_remove(split, ""), lambda w: F.hash(w))


def with_seeds(df: DataFrame, words: str, place: str, around: str) -> DataFrame:
    """A row for each mask and window of array ``words``, with the window's
    ``place``, its ``seed`` and the words ``around`` it, NULL where the text has
    none; texts shorter than a window have no rows."""
    # No window, no rows: a NULL list is exploded into none.
    last, margin = F.size(words) - SPAN, F.array_repeat(F.lit(None).cast("int"), MARGIN)
    padded = df.withColumn("padded_words", F.concat(margin, words, margin)).withColumn(
        place, F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    spots = padded.select(*(c for c in df.columns if c != words), place,
                          F.slice("padded_words", F.col(place) + 1, AROUND).alias(around))
    of_masks = (F.xxhash64(F.lit(m), *(F.get(around, F.lit(MARGIN + k)) for k in mask)) for m, mask in enumerate(MASKS))
    return spots.select("*", F.explode(F.array(*of_masks)).alias("seed"))


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
          item: str = "item_id", item_text: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """Every benchmark item found in a document: ``key``, ``text_hash`` (tells
    rows of a repeated key apart), ``item``, ``first_word`` (word number of
    the first hit) and ``share``, the greatest part of the item's up to 19
    words around a hit that agree; 13 equal words in a row count as 1.

    Texts are compared as lower-case words without punctuation. NULL texts
    hold nothing; items or documents under 11 words have no window and are
    never reported; equal rows are reported once."""
    items = benchmark.select(F.col(item).alias("found_item"), word_hashes(F.col(item_text)).alias("words"))
    known = stage(with_seeds(items, "words", "item_place", "item_around"), "benchmark-seeds")
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"),
                        word_hashes(F.col(text)).alias("words"))
    hits = with_seeds(texts, "words", "place", "around").join(known, "seed")

    def equal(first: int, last: int) -> Column:
        return F.size(F.filter(F.sequence(F.lit(MARGIN + first), F.lit(MARGIN + last)),
                               lambda k: F.get("around", k) == F.get("item_around", k)))

    compared = F.size(F.array_compact("item_around"))
    share = F.when(equal(0, FULL_RUN - 1) == FULL_RUN, 1.0).otherwise(equal(-MARGIN, SPAN + MARGIN - 1) / compared)
    # Shares are filtered after the grouping: as a condition of the join they
    # would be worked out in its inner loop.
    return hits.select("key", "text_hash", "found_item", "place", share.alias("share")).groupBy("key", "text_hash", "found_item").agg(
        F.min("place").alias("first_word"), F.max("share").alias("share")).where(F.col("share") >= min_share).select(
        F.col("key").alias(key), "text_hash", F.col("found_item").alias(item), "first_word", "share")


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", **options) -> DataFrame:
    """One row per document that holds benchmark passages: ``key``,
    ``n_items``, ``items`` (their ids as text), ``first_word`` and the best
    ``share``. Clean documents have no row."""
    found = leaks(docs, benchmark, key, item=item, **options)
    ids = F.array_join(F.array_sort(F.collect_set(F.col(item).cast("string"))), ",")
    return found.groupBy(key).agg(
        F.count_distinct(item).cast("int").alias("n_items"), ids.alias("items"),
        F.min("first_word").alias("first_word"), F.max("share").alias("share"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, unchanged."""
    doc, mark = unused_name(docs, "leak_key"), unused_name(docs, "leak_hash")
    found = leaks(docs, benchmark, key, text).select(F.col(key).alias(doc), F.col("text_hash").alias(mark))
    same = docs[key].eqNullSafe(F.col(doc)) & (F.xxhash64(docs[text]) == F.col(mark))
    return docs.join(found, same, "left_anti")
