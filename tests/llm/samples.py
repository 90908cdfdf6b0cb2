"""Small tables of documents, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, row int, size string"


def prose(seed: int, n: int) -> list[str]:
    """``n`` invented words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(n)]


def odd_rows() -> list[tuple]:
    """NULLs, an empty text, white space alone, a repeated row, a long text."""
    long = " ".join(prose(1, 3000))
    return [(1, None, 1, "a"), (2, "", None, None), (3, " \n\t ", 3, "c"), (4, "One word", 4, "d"), (4, "One word", 4, "d"),
            (None, "no key here", 6, "f"), (7, long, 7, "g"), (8, long, 8, "h")]
