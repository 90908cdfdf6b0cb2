"""Quality rules on repetition and symbols, measured on whole texts.

Repetition is measured as coverage: rolling hashes of several n-gram lengths
mark every word inside an n-gram that occurs more than once in the text, and
the share of the text's characters in marked words is compared with a limit.
Shorter n-grams repeat by chance more easily, so they get higher limits.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm import words
from shelfline.llm.common import per_text, with_fields

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_WORDS = 0.5
REPEAT_WINDOW = 3
# Largest share of characters inside repeated n-grams, by n-gram length.
NGRAM_LIMITS = {5: 0.30, 7: 0.25, 10: 0.20}
MAX_LINE_SHARE = 0.30
MAX_SYMBOLS_PER_WORD = 0.10

FIELDS = [("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"),
          ("n_repeat_words", "long"), ("base_failed", "boolean"), ("kept", "boolean"),
          ("line_share", "double"), ("ngram_shares", "string")]


def repeated_lines(data: bytes) -> tuple[int, int]:
    """How many lines with a word equal an earlier line, and their bytes."""
    seen, count, size = set(), 0, 0
    for line in data.split(b"\n"):
        if line in seen:
            count += 1
            size += len(line)
        elif line.strip():
            seen.add(line)
    return count, size


def measure(limits: dict[int, float], data: bytes) -> tuple:
    """The measures and the verdict for one text, in the order of FIELDS."""
    starts, ends = words.word_spans(data)
    n = len(starts)
    # Bytes that continue a character don't count, so sums give characters.
    first = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    chars = first[ends] - first[starts]
    total = int(chars.sum())
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    dup_lines, dup_bytes = repeated_lines(data)
    items = words.hashes(data, starts, ends)

    def inside(size: int) -> np.ndarray:
        return words.covered(words.repeated(words.windows(items, size)), size, n)

    repeats = int(inside(REPEAT_WINDOW).sum()) if n >= REPEAT_WINDOW else 0
    failed = n < MIN_WORDS or repeats > MAX_REPEAT_WORDS * n
    shares = {size: float(chars[inside(size)].sum() / total) if n >= size else 0.0 for size in limits}
    line_share = dup_bytes / len(data) if data else 0.0
    kept = (not failed and symbols <= MAX_SYMBOLS_PER_WORD * n and line_share <= MAX_LINE_SHARE
            and all(shares[size] <= limit for size, limit in limits.items()))
    return (n, total, symbols, dup_lines, repeats, failed, kept, line_share,
            ",".join(f"{size}:{share:.4f}" for size, share in shares.items()))


def quality_report(docs: DataFrame, limits: dict[int, float] | None = None, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per document with its measures and ``kept``, the verdict.

    A document fails with fewer than 50 words, with over half of its words in
    repeated three-word windows, with more than one symbol for ten words, or
    when repeated lines or n-grams cover too much of it. NULL and empty texts
    have no words and fail; repeated rows are reported once each."""
    made = per_text(lambda: partial(measure, limits or NGRAM_LIMITS), FIELDS, as_bytes=True)
    return with_fields(docs, made(F.col(text)), [key])


def keep_good(docs: DataFrame, limits: dict[int, float] | None = None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, unchanged."""
    made = per_text(lambda: partial(measure, limits or NGRAM_LIMITS), FIELDS, as_bytes=True)
    return docs.where(made(F.col(text))["kept"])
