"""Encode texts word by word, keeping each word's result for the next texts.

Byte-level tokenizers split a text into parts, a space going with the word after
it, and encode each part by itself. A border before a space that precedes a
visible character always is a border between parts, so a text can first be cut
there, which is cheap. Most of the stretches between such borders were seen
before; the others are split by the tokenizer's own pattern, and most of their
parts were seen before too.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice

import regex

# How the byte-level tokenizers split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE_BEFORE_SPACE = re.compile(r" \s")
_BORDER = re.compile(r" (?=\S)")


def stretches(text: str) -> list[str]:
    """Cut ``text`` at its borders; the space at a border is left out."""
    return _BORDER.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")


class Cache(dict):
    """Results of ``encode`` for short strings. At most ``limit`` are held, so its memory is
    bounded whatever the texts hold. The newer half is the dictionary itself. When that is
    full it becomes the older half, of which only what is asked for again stays."""

    def __init__(self, encode: Callable[[str], bytes], limit: int) -> None:
        super().__init__()
        self.encode, self.limit, self.older = encode, limit, {}

    def __missing__(self, key: str) -> bytes:
        result = self.older.get(key)
        if result is None:
            result = self.encode(key)
        if len(key) <= 64:
            if len(self) >= self.limit // 2:
                self.older = dict(self)
                self.clear()
            self[key] = result
        return result


class TextEncoder:
    """Encodes whole texts, given how to encode one part to bytes. It holds at most ``held``
    stretches with the space before them, and as many parts of others; about 50 MB each
    for 250,000."""

    def __init__(self, encode: Callable[[str], bytes], pattern: str = SPLIT_PATTERN, held: int = 500_000) -> None:
        split = regex.compile(pattern).findall
        part = Cache(encode, held).__getitem__
        # The usual pattern keeps a space and the letters after it in one part.
        one_part = pattern == SPLIT_PATTERN

        def spaced(text: str) -> bytes:
            if one_part and text.isascii() and text.isalpha():
                return encode(" " + text)
            first, *rest = split(" " + text)
            # A word is held once, whether or not a mark follows it.
            word = first[1:]
            start = self.after_space(word) if one_part and word.isascii() and word.isalpha() else part(first)
            return start + b"".join(map(part, rest))

        self.stretch = lambda text: b"".join(map(part, split(text)))
        self.after_space = Cache(spaced, held).__getitem__

    def __call__(self, text: str) -> bytes:
        first, *rest = stretches(text)
        return self.stretch(first) + b"".join(map(self.after_space, rest))
