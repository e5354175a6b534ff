"""Tokenizers applied to texts one segment at a time, with repeated segments remembered.

A segment is what stands between two single spaces.  Natural text repeats its
words so often that looking up a remembered segment replaces most of the work
of tokenizing.  The memory belongs to the Python worker process, is bounded,
and holds nothing that a lost executor couldn't rebuild.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any

MOST_REMEMBERED = 800_000
LONGEST_REMEMBERED = 64


def tokenizer_folder(folder: str | None = None) -> str:
    """Folder with the vocabulary files: the argument, else the setting TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Any:
    """The tokenizer of a vocabulary file, once per worker process."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return Tokenizer.from_file(path)


class SegmentMemory(dict):
    """Maps segments to what ``encode`` gives for them, for a bounded number of short segments."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Any]]) -> None:
        super().__init__()
        self.encode = encode

    def learn(self, segments: Iterable[str]) -> dict[str, Any]:
        """Remember ``segments``; returns those too long to be kept beyond this call."""
        wanted = set(segments)
        new = [s for s in wanted if s not in self]
        if len(self) + len(new) > MOST_REMEMBERED:
            self.clear()
            new = list(wanted)
        found = dict(zip(new, self.encode(new), strict=True))
        long = {s: v for s, v in found.items() if len(s) > LONGEST_REMEMBERED}
        self.update((s, v) for s, v in found.items() if s not in long)
        return long
