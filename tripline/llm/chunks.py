"""Cutting texts where no token crosses, so that repeated chunks are encoded once.

The vocabularies used here never merge a word with the space that follows it.
A text's tokens are therefore those of its chunks, each a word with the space
before it, and most chunks of a corpus have been seen before.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: A run of spaces stays with the next word, as tokens can hold several.
RUN_AND_WORD = re.compile(r" *[^ ]+| +\Z")
#: Remembered chunks of one worker; about 100 MB.
REMEMBERED = 400_000


class ChunkMemory(dict):
    """Values of chunks, each computed when first asked for, and forgotten when there are too many."""

    def __init__(self, compute: Callable[[str], bytes], most: int = REMEMBERED):
        super().__init__()
        self.compute = compute
        self.most = most

    def __missing__(self, chunk: str) -> bytes:
        value = self[chunk] = self.compute(chunk)
        return value

    def trim(self) -> None:
        """Start anew if the memory is full."""
        if len(self) > self.most:
            self.clear()


def words_after_run(text: str) -> list[str]:
    """Chunks for vocabularies in which any run of spaces can precede a word.

    One space is put before the text, as these vocabularies do, and the first
    space of every chunk is left out.
    """
    if "  " in text or text[:1] == " ":
        return [chunk[1:] for chunk in RUN_AND_WORD.findall(" " + text)]
    return text.split(" ") if text else []
