"""Hashes of words, worked out once for each distinct word of a batch."""

from __future__ import annotations

import xxhash


class WordHashes(dict):
    """Maps words (text or UTF-8) to their unsigned 64-bit hashes; keep one for a batch of rows, so that it stays small."""

    def __missing__(self, word: str | bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found
