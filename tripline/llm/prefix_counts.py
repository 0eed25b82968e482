"""Exact token counts of every prefix of every text.

Where a text is cut decides how its last words are tokenised, so the count of
a prefix cannot be read off the tokens of the whole.  The counts of all
prefixes follow from one pass of dynamic programming: the encoding of a
prefix is that of a shorter prefix plus one last token, and only one last
token is consistent with the merges.  Stored as one signed byte per
character, the steps between neighbouring counts answer how many tokens any
prefix has, and where a text must end to fit a budget, with no re-encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripline.llm.chunks import REMEMBERED, ChunkMemory, words_after_run

#: The character that stands for a space inside tokens.
SPACE = "▁"


class PrefixCounter:
    """Counts for a sentencepiece BPE vocabulary with byte fallback."""

    def __init__(self, model: str):
        library = SentencePieceProcessor(model_file=model)
        ids = range(library.get_piece_size())
        self.score = {library.id_to_piece(i): library.get_score(i) for i in ids
                      if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        self.longest = max(map(len, self.score))
        self.apart: dict[tuple[str, str], bool] = {}
        self.steps = ChunkMemory(self.chunk_steps)

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text: the best-scored neighbours merge first, from the left."""
        parts = list(text)
        while True:
            joined = [self.score.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            best = max((s for s in joined if s is not None), default=None)
            if best is None:
                return parts
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def stays_apart(self, before: str, last: str) -> bool:
        """Whether two neighbouring tokens are what their joined text encodes to."""
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        fits = self.apart[before, last] = self.merged(before + last) == ([before, last] if before else [last])
        return fits

    def chunk_steps(self, chunk: str) -> bytes:
        """Changes of the count along a space and the chunk, one signed byte per character."""
        text = SPACE + chunk.replace(" ", SPACE)
        score, apart = self.score, self.apart
        counts, ends, steps = [0], [""], bytearray()
        for end in range(1, len(text) + 1):
            last = text[end - 1:end]
            # Of the tokens that end here, just one is consistent with the tokens before it.
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = text[start:end]
                if token in score or token == last:
                    fits = apart.get((ends[start], token))
                    if fits is None:
                        fits = self.stays_apart(ends[start], token)
                    if fits:
                        break
            else:
                token = self.merged(text[:end])[-1]
                start = end - len(token)
            cost = 1 if token in score else len(token.encode("utf-8", "surrogatepass"))
            counts.append(counts[start] + cost)
            ends.append(token)
            steps.append(counts[-1] - counts[-2] & 255)
        return bytes(steps)

    def text_steps(self, texts: list[str | None]) -> list[bytes]:
        """Steps of whole texts; the first byte is for the space that encoding puts before a text."""
        chunks = [words_after_run((t or "").replace(SPACE, " ")) for t in texts]
        self.steps.trim()
        return [b"".join(map(self.steps.__getitem__, c)) for c in chunks]


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token count of every prefix, from the empty one to the whole text."""
    counts = np.frombuffer(steps, dtype=np.int8).cumsum(dtype=np.int64)
    return np.concatenate([[0], counts[1:]])


def longest_prefix(counts: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    return int(np.flatnonzero(counts <= budget)[-1])


@lru_cache(1)
def counter_of(model: str) -> PrefixCounter:
    """The worker's copy of a vocabulary, loaded once."""
    return PrefixCounter(model)


def count_tokens(docs: DataFrame, model: str, budget: int, id_col: str = "doc_id", text_col: str = "text",
                 keep_steps: bool = False) -> DataFrame:
    """Size of every text in tokens, and how much of it fits a budget.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` (more tokens than ``budget``) and ``n_chars_within``, the
    length of the longest prefix with at most ``budget`` tokens.  With
    ``keep_steps`` the column ``steps`` stores the counts of all prefixes for
    later questions (``prefix_counts``).  ``model`` is the path of a
    sentencepiece BPE vocabulary that every executor can read.  Counts leave
    out begin and end tokens.  A null text counts as an empty one: zeros.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(model)
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                texts = batch.column(1).to_pylist()
                steps = counter.text_steps(texts)
                counts = [prefix_counts(s) for s in steps]
                columns = {
                    "id": batch.column(0),
                    "n_bytes": pa.array([len((t or "").encode("utf-8", "surrogatepass")) for t in texts], pa.int64()),
                    "n_tokens": pa.array([c[-1] for c in counts], pa.int64()),
                    "n_chars_within": pa.array([longest_prefix(c, budget) for c in counts], pa.int64()),
                }
                if keep_steps:
                    columns["steps"] = pa.array(steps, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_bytes long, n_tokens long, n_chars_within long" + ", steps binary" * keep_steps
    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"),
                          "n_chars_within", *["steps"] * keep_steps)
