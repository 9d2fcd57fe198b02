"""What byte-level vocabularies share: the letters that stand for bytes, and a fast split of plain text."""

from __future__ import annotations

import re
from collections.abc import Callable

_OWN = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes shown as themselves
_REST = [b for b in range(256) if b not in _OWN]
BYTE_LETTERS = str.maketrans({b: chr(256 + i) for i, b in enumerate(_REST)})

# Letters on whose class every Unicode version agrees.  The fast splits below
# hold for texts of these and ASCII; the library splits all others.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
plain = re.compile(f"[\x00-\x1b\x20-\x7f{LETTERS}]+").fullmatch
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
split_bare = re.compile(rf"{_ENDINGS}|[{LETTERS}]+|[0-9]|[^\s{LETTERS}0-9]+").findall


def byte_letters(word: str, encoding: str = "utf-8") -> str:
    """The word's bytes as the letters that vocabulary files use for them."""
    return word.encode(encoding).decode("latin-1").translate(BYTE_LETTERS)


class Remembered(dict):
    """A function's results by argument; forgets all of them when it holds ``most``."""

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        made = self[key] = self.make(key)
        return made
