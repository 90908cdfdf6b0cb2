"""Token counts that follow edits without encoding whole texts again.

A text is held as a tree over segments of a few hundred characters, each cut
after white space, where the tokenizer always splits. Every node knows the
characters and tokens below it. An edit walks down to the segments it touches
and only these are encoded again; if the white space between two segments is
gone, the next one joins in. Then the sums above them are brought up to date.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.bpe import default_tokenizer
from shelfline.llm.token_files import loaded

# Up to 512 characters, then on to the end of the word and the white space after it.
SEGMENT = re.compile(r"[\s\S]{1,512}[^\x20\t-\r]*[\x20\t-\r]*")
WHITE = " \t\n\v\f\r"

Edit = tuple[int, int, str]  # start, end, new text


class SegmentTree:
    """The segments of one text with sums of their characters and tokens.

    ``count`` gives the token counts of a list of texts. Node 1 is the root,
    node ``i`` has the children ``2 * i`` and ``2 * i + 1``, and the leaves
    start at ``self.leaves``."""

    def __init__(self, text: str, count: Callable[[list[str]], list[int]]):
        self.count = count
        self.segments = SEGMENT.findall(text) or [""]
        self.leaves = 1 << (len(self.segments) - 1).bit_length()
        spare = [0] * (self.leaves - len(self.segments))
        self.chars = [0] * self.leaves + [len(s) for s in self.segments] + spare
        self.tokens = [0] * self.leaves + count(self.segments) + spare
        self.encoded = 0  # characters encoded again since
        for node in range(self.leaves - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The segment with character ``at`` and the character's place in it;
        the end of the text belongs to the last segment."""
        node = 1
        while node < self.leaves:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.leaves, at

    def edit(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of the characters ``start:end``; places
        past the end of the text mean its end."""
        size = self.chars[1]
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        (first, left), (last, right) = self.find(start), self.find(end)
        text = self.segments[first][:left] + new + self.segments[last][right:]
        # What was put in place may now touch the words on either side.
        while first and self.segments[first - 1][-1:] not in tuple(WHITE):
            first -= 1
            text = self.segments[first] + text
        while text[-1:] not in tuple(WHITE) and last + 1 < len(self.segments):
            last += 1
            text += self.segments[last]
        changed = range(first, last + 1)
        self.encoded += len(text)
        for i in changed:
            self.segments[i] = text if i == first else ""
            self.chars[self.leaves + i] = len(self.segments[i])
            self.tokens[self.leaves + i] = self.count([text])[0] if i == first else 0
        nodes = {(self.leaves + i) // 2 for i in changed} - {0}
        while nodes:
            for node in nodes:
                self._sum(node)
            nodes = {node // 2 for node in nodes} - {0}

    @property
    def text(self) -> str:
        return "".join(self.segments)


def edited_token_counts(docs: DataFrame, edits: str = "edits", tokenizer: str | None = None, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_tokens_before``, ``n_tokens`` after
    its edits, ``n_chars`` after them and ``n_encoded``, the characters that
    had to be encoded again.

    ``edits`` names an array of structs (start, end, replacement), applied in
    order, each to the text that the ones before it left; places count code
    points. NULL texts are empty, NULL edits are none, a NULL replacement
    deletes."""
    source = Path(tokenizer or default_tokenizer()).read_text()

    def run(texts: pa.Array, changes: pa.Array) -> pa.Array:
        encoder, rows = loaded(source), []

        def count(parts: list[str]) -> list[int]:
            return [len(ids) // encoder.width for ids in encoder.encode([p.encode() for p in parts])]

        for t, own in zip(texts.to_pylist(), changes.to_pylist(), strict=True):
            tree = SegmentTree(t or "", count)
            before = tree.tokens[1]
            for e in own or []:
                if e is not None:
                    tree.edit(e["start"] or 0, e["end"] or 0, e["replacement"] or "")
            rows.append((before, tree.tokens[1], tree.chars[1], tree.encoded))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names=names)

    names = ["n_tokens_before", "n_tokens", "n_chars", "n_encoded"]
    made = F.arrow_udf(run, ", ".join(f"{n} long" for n in names))
    return docs.select(key, made(text, edits).alias("made")).select(key, "made.*")
