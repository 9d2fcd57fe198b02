"""Token ids of whole texts as little-endian 32-bit bytes, as the tokenizers library gives them.

A byte-level vocabulary whose merges are numbered in the order they apply is
handed to tiktoken, which finds the same ids several times faster and keeps no
cache of words.  Other vocabularies, and texts that spell out a special token or
have an endless gap, go to the tokenizers library itself.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

from ladle.llm.vocabulary import byte_letters

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary's byte strings by id, if their ids alone say which merge comes first."""
    split, model = spec["pre_tokenizer"] or {}, spec["model"]
    if (spec["normalizer"] is not None or split.get("type") != "ByteLevel" or not split["use_regex"]
            or split["add_prefix_space"] or model["type"] != "BPE"):
        return None
    vocabulary = model["vocab"]
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    single = {byte_letters(bytes([b]).decode("latin-1"), "latin-1"): bytes([b]) for b in range(256)}
    order = [vocabulary[m] for m in merges]
    if order != sorted(set(order)) or not all(letter in vocabulary for letter in single):
        return None
    return {b"".join(single[letter] for letter in token): vocabulary[token] for token in [*single, *merges]}


LONG_GAP = 20_000
long_gap = re.compile(rf"\s{{{LONG_GAP}}}").search  # more white space than the fast split can hold


class TextIds:
    """Encodes texts with a vocabulary file's rules."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.library = Tokenizer.from_str(vocabulary)
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = byte_ranks(spec)
        self.fast = ranks and tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def text(self, text: str | None) -> bytes:
        """The ids that the library gives for the whole text, without added special tokens."""
        if not text:
            return b""
        if self.fast and not any(s in text for s in self.special) and not (len(text) > LONG_GAP and long_gap(text)):
            ids = self.fast.encode_ordinary(text)
        else:
            ids = self.library.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def text_ids(vocabulary: str) -> TextIds:
    """One encoder per Python worker."""
    return TextIds(vocabulary)
