"""Web archives whose records can be read one at a time.

Many tools compress a whole WARC file as one gzip stream, which can only be
read from its start.  ``normalise`` inflates such a file once, writes every
record again as a gzip member of its own, and puts an index of the members'
places beside the file.  Pages written by ``write_archives`` become response
records, or revisit records where an equal payload is stored already.
"""

from __future__ import annotations

import json
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from gzip import GzipFile
from hashlib import sha1
from io import BytesIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import keep, new_file, open_file
from tripline.sources.workspace import new_run_folder

GZIP = 16 + zlib.MAX_WBITS
#: Seconds that compression takes matter more for the stream that is read just once.
STREAM_LEVEL, MEMBER_LEVEL = 1, 6
ID_PREFIX = "urn:page:"


def digest(payload: bytes) -> str:
    """SHA-1 as archives write it, in base 32."""
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<{ID_PREFIX}{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``first_id``: the same HTTP headers without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    head = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        **({"WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~")} if url else {}),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        **({} if first_id is None else {
            "WARC-Refers-To": _record_id(first_id), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def headers(stream) -> dict[str, str]:
    """Header fields up to the empty line, with lower-case names."""
    fields = {}
    while (line := stream.readline()).strip():
        key, _, value = line.decode("utf-8", "replace").partition(":")
        fields[key.strip().lower()] = value.strip()
    return fields


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and whole text of each record of an uncompressed archive."""
    while line := stream.readline():
        if line.strip():  # the version line; empty lines end the record before
            fields = headers(stream)
            block = stream.read(int(fields["content-length"]))
            head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
            yield fields, line.rstrip() + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def normalise_file(source: str, folder: str, name: str) -> int:
    """Write ``folder/name.warc.gz`` with one member per record, and its index ``name.idx``."""
    n = place = 0
    with (open_file(source) as packed, GzipFile(fileobj=packed) as stream,
          new_file(folder, f"{name}.warc.gz") as out, new_file(folder, f"{name}.idx") as index):
        for fields, text in records(stream):
            packer = zlib.compressobj(MEMBER_LEVEL, wbits=GZIP)
            member = packer.compress(text) + packer.flush()
            out.write(member)
            index.write(json.dumps({"offset": place, "length": len(member), "id": fields.get("warc-record-id")}).encode() + b"\n")
            n, place = n + 1, place + len(member)
    return n


def normalise(files: DataFrame, folder: str) -> DataFrame:
    """Normalise the archives named in the column ``file``; each is one task.

    Returns the new ``file`` (without ending) and its ``n_records``.  Files
    already cut into members are accepted too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for b in batches for f in b.column(0).to_pylist()):
            name = file.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".warc")
            yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "n_records": normalise_file(file, folder, name)}])

    return keep(_spread(files.select("file")).mapInArrow(run, "file string, n_records long"), "warc-files")


def _spread(files: DataFrame) -> DataFrame:
    return files.repartition(max(1, files.count()))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a record into whole-file gzip archives; returns their names in ``file``.

    Of pages with equal payloads, that with the smallest id is a response and
    the others refer to it; rows that repeat this id are all responses.  A
    null page is an empty one.  Pages without an id refer to an equal page
    that has one.  ``date`` is written as the time of capture.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    payloads = rows.select("id", F.sha1("html").alias("sha"))
    first = payloads.groupBy("sha").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
    revisits = keep(payloads.join(first, "sha").where(~F.col("id").eqNullSafe(F.col("first")))
                    .select(F.col("id").alias("again"), "sha", "first").distinct(), "revisits")
    marked = rows.join(revisits, F.col("id").eqNullSafe(F.col("again")) & (F.sha1("html") == F.col("sha")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, packer = f"pages-{TaskContext.get().partitionId():05d}.warc.gz", zlib.compressobj(STREAM_LEVEL, wbits=GZIP)
        with new_file(folder, name) as out:
            for batch in batches:
                for values in zip(*(c for c in batch.columns), strict=True):
                    page_id, url, html, first_id = (v.as_py() for v in values)
                    out.write(packer.compress(record(page_id, url, html.encode("utf-8", "surrogatepass"), first_id, date)))
            out.write(packer.flush())
        yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}"}])

    return keep(marked.select("id", "url", "html", "first").mapInArrow(run, "file string"), "warc-files")


def _page_id(name: str | None) -> int | None:
    digits = (name or "").strip("<>").removeprefix(ID_PREFIX)
    return int(digits) if digits else None


def read_members(file: str, places: Iterable[tuple[int, int]]) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Header fields, full payload size and stored payload of the records at the given offsets and lengths."""
    with open_file(f"{file}.warc.gz") as archive:
        for offset, length in places:
            archive.seek(offset)
            stream = BytesIO(zlib.decompress(archive.read(length), GZIP))
            stream.readline()
            fields = headers(stream)
            block = BytesIO(stream.read(int(fields["content-length"])))
            block.readline()
            yield fields, int(headers(block)["content-length"]), block.read()


def read_archives(files: DataFrame, with_html: bool = True) -> DataFrame:
    """One row per record of normalised archives, read by the places in their indexes.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload,
    also for revisits, which store none and name another page in
    ``refers_to``.  ``html`` is null for them, or for all ``with_html=False``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for b in batches for f in b.column(0).to_pylist()):
            with open_file(f"{file}.idx") as index:
                places = [(p["offset"], p["length"]) for p in map(json.loads, index.read().splitlines())]
            for at in range(0, len(places), 512):
                rows = []
                for fields, size, payload in read_members(file, places[at:at + 512]):
                    kind = fields["warc-type"]
                    stored = fields["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and (digest(payload) != stored or len(payload) != size):
                        raise ValueError(f"damaged record {fields['warc-record-id']} in {file}")
                    rows.append((_page_id(fields["warc-record-id"]), size, stored, kind, _page_id(fields.get("warc-refers-to")),
                                 payload.decode("utf-8", "surrogatepass") if with_html and kind == "response" else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])
    return _spread(files.select("file")).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


def archive_pages(pages: DataFrame, folder: str | None = None, with_html: bool = False, **columns: str) -> DataFrame:
    """Write pages to normalised archives and return what these hold, one row per page.

    Without ``folder`` the archives go to the session's shared storage.
    """
    folder = folder or new_run_folder(pages.sparkSession, "warc")
    return read_archives(normalise(write_archives(pages, f"{folder}/streams", **columns), f"{folder}/records"), with_html)
