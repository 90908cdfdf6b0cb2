"""Byte-pair encoding and decoding with a tokenizer file.

A word's symbols form a doubly linked list; a heap holds the merge rank of
each neighbouring pair. The lowest rank is merged first, pairs with a symbol
that has changed since are skipped when they come up, and only the merged
symbol's two new pairs are added. Decoding looks up each id's vocabulary
string and joins them.

The file's own normaliser and splitter decide what a word is. Texts are cut at
ASCII white space first, which is never part of a word, so words seen before
come from a bounded memory. What the file makes of each Latin letter is asked
once, so words of such letters with marks after them are cut without it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfline.llm.common import per_text, with_fields

REMEMBERED_BYTES = 40 << 20  # of words, for each of two generations
REMEMBERED_PIECES = 8 << 20  # of parts of other words
ENTRY_BYTES = 190  # what a remembered word takes besides its own and its ids' bytes
TOKENIZER_FILE = "word_bpe_49k.json"


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # without the apostrophe, which can begin an ending such as 's
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ſ"  # without the one letter that becomes two in lower case
PLAIN_WORD = re.compile(f"([{LATIN}]*)([{re.escape(MARKS)}]*)")


def splits_plainly(parts: Tokenizer, marks: str) -> bool:
    """Whether the tokenizer lowers A-Z, keeps letters together and cuts off
    any of ``marks`` after them. Plain words then need no further look at its rules."""
    letters = string.ascii_lowercase
    return all([piece for piece, _ in parts.pre_tokenizer.pre_tokenize_str(
        parts.normalizer.normalize_str(letters.upper() + letters + mark))] == [letters * 2, mark] for mark in marks)


def written_letters(parts: Tokenizer) -> dict[int, str]:
    """How the tokenizer writes each small Latin letter. Empty if it does not
    lower the others, or writes letters that stand together in another way."""
    def pieces(text: str) -> list[str]:
        return [piece for piece, _ in parts.pre_tokenizer.pre_tokenize_str(parts.normalizer.normalize_str(text))]

    letters = re.findall(f"[{LATIN}]", "".join(map(chr, range(0x180))))
    written = {ord(c): "".join(pieces(c)) for c in letters if c == c.lower()}
    together = "".join(letters)
    return written if pieces(together) == [together.lower().translate(written)] else {}


class Remembered(dict):
    """A dictionary that works missing values out and keeps the recent ones.

    At ``limit`` bytes it becomes the older generation and starts afresh;
    entries still in use move over, the others go with the next change."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.older, self.held = make, limit, {}, 0

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.make(key)
        if self.held >= self.limit:
            self.older, self.held = dict(self), 0
            self.clear()
        self[key] = value
        self.held += len(key) + len(value) + ENTRY_BYTES
        return value


class BytePairs:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, source: str):
        model = json.loads(source)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.ids: dict[str, int] = model["model"]["vocab"]
        self.suffix = model["model"].get("end_of_word_suffix") or ""
        pairs = [tuple(pair) for pair in pairs]
        self.ranks = {(self.ids[left], self.ids[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [self.ids[left + right] for left, right in pairs]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        strings = self.ids | self.special
        self.strings = [""] * (max(strings.values(), default=-1) + 1)
        for token, i in strings.items():
            self.strings[i] = token
        self.parts = Tokenizer.from_str(source)
        self.letters = written_letters(self.parts)
        self.plain = (bool(self.letters) and splits_plainly(self.parts, MARKS)
                      and not any(map(PLAIN_WORD.fullmatch, self.special)))
        self.pieces = Remembered(self.merge, REMEMBERED_PIECES)
        self.words = Remembered(self.word, REMEMBERED_BYTES)

    def merge(self, piece: str) -> bytes:
        """The ids of one piece, as little-endian 32-bit integers."""
        symbols = [*map(self.ids.get, piece[:-1]), self.ids.get(piece[-1] + self.suffix)]
        rank_of, size = self.ranks.get, len(symbols)
        ranks = [*map(rank_of, pairwise(symbols)), None]  # of each symbol with the one after it
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        # An entry is rank * size + place: the lowest rank comes first, then the leftmost place.
        heap = [rank * size + i for i, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), size)
            if ranks[i] != rank:
                continue  # one of the two has been merged since
            merged = symbols[i] = self.merged[rank]
            j = after[i]
            symbols[j] = ranks[j] = ranks[i] = None
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                if (rank := rank_of((merged, symbols[k]))) is not None:
                    ranks[i] = rank
                    heappush(heap, rank * size + i)
            h = before[i]
            if h >= 0:
                ranks[h] = rank = rank_of((symbols[h], merged))
                if rank is not None:
                    heappush(heap, rank * size + h)
        return array("I", [s for s in symbols if s is not None]).tobytes()

    def word(self, word: bytes) -> bytes:
        """The ids of a run without ASCII white space."""
        text, out = word.decode("utf-8", "replace"), []
        if self.plain and (m := PLAIN_WORD.fullmatch(text)) and m[1]:
            letters, marks = m[1].lower(), m[2]
            if letters == text:
                return self.merge(letters.translate(self.letters))
            return self.words[letters.encode()] + (self.words[marks.encode()] if marks else b"")
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            elif part:
                plain = self.parts.normalizer.normalize_str(part)
                out += [self.pieces[piece] for piece, _ in self.parts.pre_tokenizer.pre_tokenize_str(plain)]
        return b"".join(out)

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a UTF-8 text."""
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.split())), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of ``ids``, joined by a space as the file
        names no decoder of its own."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def loaded(source: str) -> BytePairs:
    """One encoder per Python worker, kept between tasks."""
    return BytePairs(source)


def token_digests(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, its number of tokens, the SHA-256 of its
    ids (little-endian 32-bit) and of the text decoded from them. A NULL text
    counts as empty and has no tokens; repeated rows are kept.

    ``tokenizer`` is a local path to the tokenizer file on the driver, by
    default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    source = Path(tokenizer or default_tokenizer()).read_text()

    def make():
        pairs = loaded(source)

        def digest(data: bytes) -> tuple:
            ids = pairs.encode(data)
            decoded = pairs.decode(ids).encode()
            return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return digest

    made = per_text(make, [("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string")], as_bytes=True)
    return with_fields(docs, made(F.col(text)), [key])


def with_token_ids(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with its texts replaced by their token ids: every column but
    ``text``, then ``ids`` and ``n_tokens`` (which replace columns of the same
    names)."""
    source = Path(tokenizer or default_tokenizer()).read_text()

    def make():
        pairs = loaded(source)
        return lambda data: ((ids := pairs.encode(data)).astype(np.int32), len(ids))

    made = per_text(make, [("ids", "array<int>"), ("n_tokens", "long")], as_bytes=True)
    kept = [c for c in docs.columns if c not in (text, "ids", "n_tokens")]
    return with_fields(docs, made(F.col(text)), kept)
