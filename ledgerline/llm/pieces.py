"""Remember results for pieces of text that a tokenizer never joins.

The split patterns of byte-level tokenizers attach a single blank to the word
after it. So a blank between two characters that are no white space always
begins a new token, whatever stands further left or right. Texts can be cut at
such blanks, and a piece that occurs again needs no second encoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable

STABLE = re.compile(r"(?<=\S)\s(?=\S)")
STABLE_BLANK = re.compile(r"(?<=\S) (?=\S)")


class Unstable(Exception):
    """A text has a blank at which it can't be cut."""


class Memo(dict):
    """What ``apply`` returns for each key; it is emptied when it holds ``limit`` of them."""

    def __init__(self, apply: Callable, limit: int = 500_000):
        super().__init__()
        self.apply, self.limit = apply, limit

    def __missing__(self, key: str):
        if len(self) >= self.limit:
            self.clear()
        out = self[key] = self.apply(key)
        return out


class PieceMemo(Memo):
    """What ``apply`` returns for a piece with the blank before it."""

    def __missing__(self, piece: str):
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise Unstable
        return self.keep(piece)

    def keep(self, piece: str):
        if len(self) >= self.limit:
            self.clear()
        out = self[piece] = self.apply(" " + piece)
        return out

    def results(self, text: str) -> list:
        """The results for a text's pieces, in order."""
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise Unstable
            return [self.apply(first), *map(self.__getitem__, rest)]
        except Unstable:
            first, *rest = STABLE_BLANK.split(text)
            return [self.apply(first), *(self[x] if x in self else self.keep(x) for x in rest)]
