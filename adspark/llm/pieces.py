"""Cutting texts at spaces, and remembering what each piece gave.

Byte-level tokenizers never join text across a space that precedes another
character, so a text's tokens are those of its pieces in turn. Words repeat,
so most pieces are looked up instead of encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from sys import getsizeof

GAP = re.compile(r" (?=\S)")
WIDE_GAP = re.compile(r" \s")
LONG = 1 << 20


def stretches(text: str) -> Iterator[str]:
    """The beginning of the text, then what follows in stretches of about 1 MB.

    Each stretch followed a space, which is left out, and another character.
    """
    cut = GAP.search(text)
    yield text[: cut.start()] if cut else text
    while cut:
        at = cut.end()
        cut = GAP.search(text, at + LONG) if len(text) - at > LONG else None
        yield text[at : cut.start()] if cut else text[at:]


def pieces(text: str) -> Iterator[list[str]]:
    """The text cut at each space that another character follows, in lists for about 1 MB of text each.

    The first list holds the beginning alone. All later pieces followed a
    space, which is left out.
    """
    parts = stretches(text)
    yield [next(parts)]
    for part in parts:
        yield GAP.split(part) if WIDE_GAP.search(part) else part.split(" ")


class Remembered(dict):
    """Values of ``make(key)`` for the keys seen, in about ``most_bytes`` of memory.

    Once half of that is full, its entries become the older half and the older
    half before is forgotten; what is used again moves back, so common keys stay.
    """

    def __init__(self, make: Callable, most_bytes: int = 96 << 20):
        super().__init__()
        self.make, self.older, self.size, self.half = make, {}, 0, most_bytes // 2

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self.size += getsizeof(key) + getsizeof(value) + 100
        if self.size > self.half:
            self.older = dict(self)
            self.clear()
            self.size = 0
        self[key] = value
        return value
