"""Removing passages that an earlier document already has.

The search goes from cheap to exact.  Every window of a text has one marked
phrase, chosen by its words alone, so a passage that recurs brings its marked
phrases with it.  Phrases seen in two documents are compiled into
Aho-Corasick automata, one for each shard of the documents, and every text is
streamed through the automaton of its shard.  Only windows around a phrase
found there can recur; the first document of each of them is looked up, and
what later documents repeat is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripline.llm.storage import keep
from tripline.llm.winnowing import gram_hashes, merged, winnow

PHRASE_WORDS = 8
#: Characters of text in a shard; its automaton takes a few times as many bytes at most.
SHARD_CHARS = 32_000_000
#: Most tasks that shards are dealt to; beyond it, a task has several shards, one after the other.
MOST_TASKS = 20_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, separated by ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def marked_phrases(words: list[bytes], window: int) -> list[str]:
    """Phrases such that every window of the text has one, wherever the window stands."""
    if len(words) < window:
        return []
    chosen = winnow(gram_hashes(_hashes(words), PHRASE_WORDS), window - PHRASE_WORDS + 1)
    return [b" ".join(words[i:i + PHRASE_WORDS]).decode("utf-8", "surrogatepass") for i in chosen.tolist()]


def near_phrases(automaton: ahocorasick.Automaton, words: list[bytes], window: int) -> np.ndarray:
    """Starts of the windows that hold a phrase of the automaton."""
    text = (b" " + b" ".join(words) + b" ").decode("utf-8", "surrogatepass")
    ends = [end for end, _ in automaton.iter(text)]  # at the space after the phrase
    if not ends:
        return np.empty(0, dtype=np.int64)
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4") == 32)
    after = np.searchsorted(spaces, ends)  # number of the word after each phrase
    change = np.zeros(len(words) + 2, dtype=np.int64)
    np.add.at(change, np.maximum(after - window, 0), 1)
    np.add.at(change, after - PHRASE_WORDS + 1, -1)
    return np.flatnonzero(change.cumsum()[:len(words) - window + 1] > 0)


def _phrases(docs: DataFrame, window: int) -> DataFrame:
    """Rows ``(shard, phrase)``: marked phrases of two or more documents, for every shard that has one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 512) for i in range(0, whole.num_rows, 512)):
                found = [marked_phrases(words_of(t), window) for t in batch.column("text").to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("shard").take(pa.array(rows)), batch.column("id").take(pa.array(rows)),
                     pa.array([p for f in found for p in f], pa.string())], names=["shard", "id", "phrase"])

    marked = docs.select("shard", "id", "text").mapInArrow(run, "shard int, id long, phrase string")
    return (marked.groupBy("phrase").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.collect_set("shard").alias("shards"))
            .where("first < last").select(F.explode("shards").alias("shard"), "phrase"))


def _candidates(docs: DataFrame, copies: DataFrame, window: int, shards: int) -> DataFrame:
    """Per document that may repeat something: ``copied`` if its text is another's, or starts and hashes of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, whole_copies, ready, shard = ahocorasick.Automaton(), set(), False, None
        for whole in batches:
            for batch in (whole.slice(i, 512) for i in range(0, whole.num_rows, 512)):
                out = []
                for r in batch.to_pylist():
                    if r["shard"] != shard:
                        automaton, whole_copies, ready, shard = ahocorasick.Automaton(), set(), False, r["shard"]
                    if r["phrase"] is not None:
                        automaton.add_word(f" {r['phrase']} ", True)
                        continue
                    if r["text"] is None:
                        whole_copies.add((r["id"], r["text_hash"]))
                        continue
                    if not ready:  # phrases and copies come before all texts of the shard
                        automaton.make_automaton()
                        ready = True
                    key = r["id"], r["text_hash"]
                    words = words_of(r["text"])
                    if len(words) < window:
                        continue
                    if key in whole_copies:
                        out.append((*key, len(words), [], []))
                    elif len(automaton) and len(starts := near_phrases(automaton, words, window)):
                        hashes = gram_hashes(_hashes(words), window)[starts]
                        out.append((*key, 0, starts.tolist(), hashes.view(np.int64).tolist()))
                columns = zip(*out, strict=True) if out else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    schema = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("copied", pa.int32()),
                        ("starts", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64()))])
    none = F.lit(None)
    rows = (_phrases(docs, window).select("shard", none.cast("long").alias("id"), none.cast("long").alias("text_hash"),
                                          none.cast("string").alias("text"), "phrase")
            .unionByName(copies.select("shard", "id", "text_hash", none.cast("string").alias("text"), none.cast("string").alias("phrase")))
            .unionByName(docs.select("shard", "id", "text_hash", "text", none.cast("string").alias("phrase"))))
    tasks = min(shards, MOST_TASKS)
    ready = rows.repartitionById(tasks, F.pmod("shard", F.lit(tasks))).sortWithinPartitions("shard", F.col("text").isNotNull())
    return ready.mapInArrow(run, "id long, text_hash long, copied int, starts array<int>, hashes array<long>")


def _first_seen(windows: DataFrame) -> DataFrame:
    """Per hash that occurs in several documents, the ``first`` of them, and the number ``n`` of its windows."""
    return (windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
            .where("first < last").select("hash", "first", "n"))


def _repeats(windows: DataFrame, total: int, tasks: int) -> DataFrame:
    """Windows that an earlier document has too.

    A hash with more windows than a task should get is frequent.  There are
    fewer of these than tasks, so they are sent to all windows; only the
    others are shuffled.  Frequent hashes are searched in crowded cells of a
    histogram alone.
    """
    fair = total // tasks
    crowded = windows.groupBy(F.pmod("hash", F.lit(8 * tasks)).alias("cell")).count().where(F.col("count") > fair).select("cell")
    in_crowded = windows.join(F.broadcast(crowded), F.pmod("hash", F.lit(8 * tasks)) == F.col("cell"), "left_semi")
    frequent = F.broadcast(keep(_first_seen(in_crowded).where(F.col("n") > fair).drop("n"), "frequent-passages"))
    others = windows.join(frequent, "hash", "left_anti")
    return (windows.join(frequent, "hash").unionByName(others.join(_first_seen(others).drop("n"), "hash"))
            .where("id > first").drop("first"))


def repeated_spans(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id, text_hash, starts, copied)`` for documents that repeat an earlier one.

    ``starts`` are the first words of windows that also occur in a document
    with a smaller id; ``copied`` is the number of words if the whole text
    does.  Documents without an id neither repeat others nor are repeated.
    """
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), chars // SHARD_CHARS + 1)
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int").alias("shard"))
    texts = rows.select("shard", "id", "text_hash", F.md5("text").alias("digest"))
    first = texts.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = texts.join(first, "digest").where("id > first").select("shard", "id", "text_hash")

    found = keep(_candidates(rows, copies, window, shards), "repeat-candidates")
    windows = found.where("copied = 0").select("id", "text_hash", F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select(
        "id", "text_hash", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash"))
    total = found.agg(F.sum(F.size("starts"))).first()[0] or 0
    repeats = (_repeats(windows, total, min(shards, MOST_TASKS))
               .groupBy("id", "text_hash").agg(F.collect_list("start").alias("starts")).withColumn("copied", F.lit(0)))
    return repeats.unionByName(found.where("copied > 0").select("id", "text_hash", F.col("starts"), "copied").distinct())


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the words removed that repeat an earlier document.

    A word goes if it lies in ``window`` neighbouring words that also occur,
    in the same order, in a document with a smaller id.  All windows are
    judged on the texts as given.  Returns one row per input row: the id,
    ``n_words``, ``n_removed``, ``kept_text`` (the other words, joined by one
    space) and ``kept_sha256`` of its UTF-8 bytes.  Null texts have no words;
    documents without an id stay whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 512) for i in range(0, whole.num_rows, 512)):
                out = []
                for text, starts, copied in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                    words = words_of(text)
                    gone = [(0, copied)] if copied else merged((s, s + window) for s in starts or [])
                    kept, at = [], 0
                    for a, b in gone:
                        kept += words[at:a]
                        at = b
                    kept = b" ".join(kept + words[at:] if gone else words)
                    out.append((len(words), sum(b - a for a, b in gone), kept.decode("utf-8", "surrogatepass"), sha256(kept).hexdigest()))
                columns = zip(*out, strict=True) if out else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True))],
                    names=["id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    spans = repeated_spans(docs, window, id_col, text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.xxhash64(text_col).alias("key_hash"), F.col(text_col).alias("text"))
    joined = rows.join(spans, (F.col("key") == F.col("id")) & (F.col("key_hash") == F.col("text_hash")), "left")
    return (joined.select("key", "text", "starts", "copied")
            .mapInArrow(run, "id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
            .withColumnRenamed("id", id_col))
