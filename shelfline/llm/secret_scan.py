"""Secrets in texts, also inside encoded layers.

A text is scanned as it stands, then unwrapped: escapes (``%41``,
``\\u0041``, ``\\x41``, ``\\"``) are decoded, base64 runs are decoded, compressed
payloads inflated. Every layer goes on a worklist, is scanned and unwrapped
in turn until nothing new appears; a layer already seen at the same place is
skipped, so texts that decode into themselves end too. A secret found in a
layer is reported at the characters of the original text it came from.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import per_text, with_fields

KINDS = ("assign", "access", "hex")

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
MIN_VALUE = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")

# %25 and \u005c encode the escape characters themselves; a chain of them is undone in one step.
# Text quoted more than once has several backslashes before each escape.
ESCAPE = re.compile(
    r"""%(?:25)+|(?:%[0-9A-Fa-f]{2})+|(?<!\\)\\++(?:(?:u005[cC])+|u[0-9A-Fa-f]{4}(?:\\++u[0-9A-Fa-f]{4})*"""
    r"""|x[0-9A-Fa-f]{2}(?:\\++x[0-9A-Fa-f]{2})*|["'/nr])""")
QUOTED = {"n": "\n", "r": "\r", '"': '"', "'": "'", "/": "/"}
MIN_BASE64 = 22  # characters that hold 16 bytes, the shortest secret
BASE64_RUN = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_BASE64},}}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
# Lines of base64 with nothing but line breaks between them.
WRAPPED_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[\r\n]++[A-Za-z0-9+/_-]++)++")
PRINTABLE_RUN = re.compile(rb"[\t\n\r\x20-\x7e]{16,}")
COMPRESSED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda", b"BZh", b"\xfd7zXZ")
# The same first bytes in base64, at every place.
ENCODED_COMPRESSED = re.compile(r"(?=H4sI|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]|Qlpo|/Td6WF)")
DAMAGED = (zlib.error, OSError, EOFError, lzma.LZMAError)
PROBE = 1024  # characters that tell a payload from chance
INFLATED_PIECE = 8 << 20
PIECE_OVERLAP = 64 << 10

Span = tuple[int, int, int]  # start, index in KINDS, end


def find(text: str) -> list[Span]:
    """Secrets that stand in ``text`` itself, by start then kind."""
    found = [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= MIN_VALUE]
    return sorted(found)


class Layer:
    """A decoded text with the place in its parent of each of its pieces.

    ``pieces`` holds (start in this text, start in the parent, end in the
    parent, whether the piece was copied unchanged)."""

    def __init__(self, text: str, pieces: list[tuple[int, int, int, bool]] | None = None, parent: Layer | None = None):
        self.text, self.pieces, self.parent = text, pieces or [], parent
        self.starts = [p[0] for p in self.pieces]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that ``start:end`` came from."""
        layer = self
        while layer.parent is not None:
            at, source, _, copied = layer.pieces[bisect_right(layer.starts, start) - 1]
            to_at, to_source, to_end, to_copied = layer.pieces[bisect_right(layer.starts, max(start, end - 1)) - 1]
            start = source + start - at if copied else source
            end = to_source + end - to_at if to_copied else to_end
            layer = layer.parent
        return start, end


def unescape(run: str) -> str:
    """The text one run of escapes stands for."""
    if run[0] == "%":
        return "%" if re.fullmatch(r"%(25)+", run) else bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
    escape = run.lstrip("\\")
    if escape in QUOTED:
        return QUOTED[escape]
    if re.fullmatch(r"(?:u005[cC])+", escape):
        return "\\"
    units = bytes.fromhex(re.sub(r"\\*[ux]", "", escape))
    return units.decode("utf-8" if escape[0] == "x" else "utf-16-be", "replace")


def engine_for(data: bytes):
    """A decompressor of the kind that the first bytes name."""
    if data.startswith(b"BZh"):
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data.startswith(b"\xfd7zXZ") else zlib.decompressobj(47)


def opens(data: bytes) -> bool:
    """Whether the start of a payload can be decompressed."""
    try:
        engine_for(data).decompress(data, PIECE_OVERLAP)
    except DAMAGED:
        return False
    return True


def inflate(chunks: Iterable[bytes], taken: list[int]) -> Iterator[bytes]:
    """The content of a compressed payload that comes in ``chunks``, in pieces of
    bounded size. ``taken[0]`` counts the bytes the payload takes. What stands
    before a damaged place is given, nothing after it."""
    engine = None
    try:
        for chunk in chunks:
            engine = engine or engine_for(chunk)
            taken[0] += len(chunk)
            while piece := engine.decompress(chunk, INFLATED_PIECE):
                chunk = getattr(engine, "unconsumed_tail", b"")
                if engine.eof:
                    taken[0] -= len(engine.unused_data)
                yield piece
                if engine.eof:
                    return
    except DAMAGED:
        return


def inflated_texts(data: bytes) -> Iterator[tuple[str, int]]:
    """The text of a compressed payload in overlapping pieces, each with the
    number of bytes the payload takes as far as known. Payloads compressed more
    than once are unpacked as a stream, so no layer is held whole; one that
    unpacks to itself is given as it is."""
    taken, seen, tail = [0], {data[:INFLATED_PIECE]}, b""
    pieces = inflate([data], taken)
    first = next(pieces, b"")
    while first.startswith(COMPRESSED) and first not in seen and opens(first):
        seen.add(first)
        pieces = inflate(chain([first], pieces), [0])
        first = next(pieces, b"")
    for piece in chain([first], pieces):
        if piece:
            yield (tail + piece).decode("utf-8", "replace"), taken[0]
            tail = (tail + piece)[-PIECE_OVERLAP:]


def from_base64(run: str) -> bytes:
    run = run[:-1] if len(run) % 4 == 1 else run
    return binascii.a2b_base64(run + "=" * (-len(run) % 4))


def decoded(text: str, lines: list[tuple[int, int]]) -> Iterator[tuple[str, list[tuple[int, int, int, bool]]]]:
    """Readable texts in the base64 run that ``lines`` of ``text`` form
    together, each with its pieces: one for each line it came from."""
    run = "".join(text[start:end] for start, end in lines).replace("-", "+").replace("_", "/")
    if len(run) < MIN_BASE64:
        return
    starts = [0, *accumulate(end - start for start, end in lines[:-1])]
    for shift in range(4):  # characters before the payload can belong to the same run
        first_bytes = [max(0, -(-6 * (at - shift) // 8)) for at in starts]
        for m in PRINTABLE_RUN.finditer(from_base64(run[shift:])):
            first, last = bisect_right(first_bytes, m.start()) - 1, bisect_left(first_bytes, m.end())
            yield m[0].decode("ascii"), [
                (max(0, first_bytes[i] - m.start()), *lines[i], False) for i in range(first, last)]
    for m in ENCODED_COMPRESSED.finditer(run):
        if opens(from_base64(run[m.start():m.start() + PROBE])):
            first = bisect_right(starts, m.start()) - 1
            for inner, size in inflated_texts(from_base64(run[m.start():])):
                last = bisect_left(starts, m.start() + -(-8 * size // 6)) - 1
                yield inner, [(0, lines[first][0], lines[last][1], False)]


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers directly inside ``layer``."""
    text = layer.text
    if "%" in text or "\\" in text:
        out, pieces, at, size = [], [], 0, 0
        for m in ESCAPE.finditer(text):
            if m.start() > at:
                pieces.append((size, at, m.start(), True))
                out.append(text[at:m.start()])
                size += m.start() - at
            plain = unescape(m[0])
            if plain:
                pieces.append((size, m.start(), m.end(), False))
                out.append(plain)
                size += len(plain)
            at = m.end()
        if at:
            if at < len(text):
                pieces.append((size, at, len(text), True))
                out.append(text[at:])
            yield Layer("".join(out), pieces, layer)
    runs = [[m.span()] for m in BASE64_RUN.finditer(text)]
    if "\n" in text or "\r" in text:
        runs += [[line.span() for line in BASE64_LINE.finditer(text, *m.span())] for m in WRAPPED_RUN.finditer(text)]
    for lines in runs:
        for inner, pieces in decoded(text, lines):
            yield Layer(inner, pieces, layer)


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets standing in ``text``, and those together with the ones found
    in its encoded layers, each sorted by start, then kind."""
    base = find(text)
    spans, work, seen = set(base), [Layer(text)], {(hash(text), 0, len(text))}
    while work:
        for layer in unwrap(work.pop()):
            key = (hash(layer.text), *layer.origin(0, len(layer.text)))
            if key in seen:
                continue
            seen.add(key)
            for start, kind, end in find(layer.text):
                start, end = layer.origin(start, end)
                spans.add((start, kind, end))
            work.append(layer)
    return base, sorted(spans)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _digest(text: str) -> tuple:
    base, spans = scan(text)
    counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
    return *counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans), len(spans) - len(base)


def _redacted(marker: str, text: str) -> tuple:
    out, at = [], 0
    for start, _, end in scan(text)[1]:
        if start >= at:
            out += [text[at:start], marker]
        at = max(at, end)
    out.append(text[at:])
    return ("".join(out),)


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, the number of secrets of each kind that
    stand in the text, the SHA-256 of their list, all secrets as
    ``kind:start:end`` and how many of them only decoding revealed.

    Positions count code points, ends are exclusive. Documents with a NULL or
    empty text have no secrets; repeated rows are reported once each."""
    found = per_text(lambda: _digest, [("n_assign", "long"), ("n_access", "long"), ("n_hex", "long"),
                                       ("base_sha256", "string"), ("spans", "string"), ("n_decoded", "long")])
    return with_fields(docs, found(F.col(text)), [key])


def redact_secrets(docs: DataFrame, marker: str = "[secret]", text: str = "text") -> DataFrame:
    """``docs`` with every secret, or the encoded run that holds it, replaced
    by ``marker``. All rows and other columns stay; NULL texts stay NULL."""
    clean = per_text(lambda: lambda t: _redacted(marker, t), [("text", "string")])
    column = F.col(text)
    return docs.withColumn(text, F.when(column.isNotNull(), clean(column)["text"]))
