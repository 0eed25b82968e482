"""Token ids in Arrow files of equal-length sequences, ready for training.

Documents are encoded, closed with an end id, laid end to end in id order and
cut into sequences of one length.  Each file is an Arrow IPC file whose
batches hold two fixed-size-list columns: ``ids``, and a ``mask`` that is true
for a token and false for the padding after the file's last one.  Sequence n of a
memory-mapped file is a view at a computed place; nothing is decoded or
copied.  A second file beside it, ``*.docs.arrow``, tells where each document
lies.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tripline.llm.chunks import ChunkMemory
from tripline.llm.storage import keep, new_file, open_file
from tripline.sources.workspace import new_run_folder

#: Sequences of one record batch.
BATCH_ROWS = 256
#: How these vocabularies split a text before they merge bytes, for texts without a rare character.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")
#: The library itself splits texts that go beyond Latin letters and ASCII.
RARE = re.compile(rf"[^\t\n\r -~{LETTERS}]")
#: Byte-level vocabularies write each byte as a character: printable Latin-1 as itself, the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SYMBOLS = {b: b for b in PRINTABLE} | {b: 0x100 + n for n, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


def id_type(n_ids: int) -> np.dtype:
    """The smallest type that holds all ids: two bytes for up to 65,536 of them."""
    return np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")


class Encoder:
    """Ids of a byte-level BPE vocabulary, in the smallest type that holds them."""

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_file(vocabulary)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.model = self.library.model
        self.kind = id_type(self.library.get_vocab_size())
        self.parts = ChunkMemory(self._merge)

    def _merge(self, part: str) -> bytes:
        symbols = part.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return array(self.kind.char, [t.id for t in self.model.tokenize(symbols)]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, special tokens in it included."""
        if RARE.search(text) or any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=self.kind)
        self.parts.trim()
        return np.frombuffer(b"".join(map(self.parts.__getitem__, PARTS.findall(text))), dtype=self.kind)


@lru_cache(1)
def encoder_of(vocabulary: str) -> Encoder:
    """The worker's copy of a vocabulary, loaded once."""
    return Encoder(vocabulary)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches."""

    def __init__(self, sink, length: int, kind: np.dtype):
        self.length = length
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BATCH_ROWS * self.length:
            self._write(self.n_waiting // self.length * self.length)

    def close(self) -> None:
        if self.n_waiting:
            self._write(self.n_waiting)
        self.file.close()

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n
        padding = -n % self.length
        columns = np.pad(ids[:n], (0, padding)), np.pad(np.ones(n, dtype=bool), (0, padding))
        batch = pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns], schema=self.schema)
        for at in range(0, len(batch), BATCH_ROWS):
            self.file.write_batch(batch.slice(at, BATCH_ROWS))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, length: int = 2048,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the token ids in ascending order of the documents' integer ids.

    Returns one row per file, in the order of the ids: ``file`` (path without
    ending), ``n_docs``, ``n_ids`` and ``first``, the number of ids in earlier
    files.  ``vocabulary`` is the path of a byte-level BPE vocabulary that
    every executor can read, ``folder`` a location that they all can write
    to.  Null and empty texts are just an end id.  Documents with a null id
    come first; rows that repeat an id stay neighbours.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = encoder_of(vocabulary), TaskContext.get().partitionId()
        end = np.array([end_id], dtype=encoder.kind)
        name, n_docs, n_ids = f"part-{number:05d}", 0, 0
        places = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        with new_file(folder, f"{name}.arrow") as sink, new_file(folder, f"{name}.docs.arrow") as index:
            sequences, docs_file = SequenceWriter(sink, length, encoder.kind), pa.ipc.new_file(index, places)
            for whole in batches:
                for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                    sizes = []
                    for text in batch.column(1).to_pylist():
                        ids = encoder.encode(text or "")
                        sequences.add(ids)
                        sequences.add(end)
                        sizes.append(len(ids) + 1)
                    starts = n_ids + np.cumsum([0, *sizes])
                    docs_file.write_batch(pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array(starts[:-1]), pa.array(sizes, pa.int64())], schema=places))
                    n_docs, n_ids = n_docs + len(sizes), int(starts[-1])
            sequences.close()
            docs_file.close()
        yield pa.RecordBatch.from_pylist([{"number": number, "file": f"{folder}/{name}", "n_docs": n_docs, "n_ids": n_ids}])

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    files = keep(ordered.mapInArrow(run, "number long, file string, n_docs long, n_ids long"), "token-files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("file", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))


def document_ids(sequences: pa.ipc.RecordBatchFileReader, sizes: Iterator[int]) -> Iterator[list[np.ndarray]]:
    """The ids of neighbouring documents of the given sizes, each as views into the batches."""
    number, left = 0, np.empty(0, dtype="<u2")
    for size in sizes:
        parts = []
        while size > len(left):
            parts.append(left)
            size -= len(left)
            left = sequences.get_batch(number).column(0).flatten().to_numpy()
            number += 1
        parts.append(left[:size])
        left = left[size:]
        yield parts


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document in token files: id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            with open_file(row["file"] + ".arrow") as ids_file, open_file(row["file"] + ".docs.arrow") as docs_file:
                sequences, docs = pa.ipc.open_file(ids_file), pa.ipc.open_file(docs_file)
                indexes = (docs.get_batch(i) for i in range(docs.num_record_batches))
                sizes = (n for i in range(docs.num_record_batches) for n in docs.get_batch(i).column(2).to_pylist())
                documents = document_ids(sequences, sizes)
                for index in indexes:
                    sums = []
                    for _ in range(len(index)):
                        value = 0
                        for part in next(documents):
                            value = crc32(part.astype("<u4"), value)
                        sums.append(value)
                    yield pa.RecordBatch.from_arrays(
                        [index.column(0), pa.array(index.column(1).to_numpy() + row["first"]), index.column(2), pa.array(sums, pa.int64())],
                        names=["id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "first").repartition(max(1, files.count()))
    return spread.mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long")


def encode_corpus(docs: DataFrame, vocabulary: str, end_id: int, length: int = 2048, folder: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token files of ``docs`` and return what they hold, one row per document.

    Without ``folder`` the files go to a new one on the session's shared storage.
    """
    folder = folder or new_run_folder(docs.sparkSession, "token-ids")
    files = write_token_files(docs, folder, vocabulary, end_id, length, id_col, text_col)
    return read_documents(files).withColumnRenamed("id", id_col)
