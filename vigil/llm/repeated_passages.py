"""Remove passages that repeat across documents.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. Spark
brings equal hashes together; a window that also starts in a document with a
smaller id is marked, and marked windows merge into maximal intervals of words
to remove. The first document to hold a passage keeps it.

Windows travel packed: a task sends one row for each hash bucket, with eight
bytes a window and about two for its place. Before sending, the task compares
its own documents, so a passage that a third of all documents share reaches
its bucket once a task and not once a document.

Two different windows share a 64-bit hash with probability 2**-64: among a
billion windows the chance of any false match is about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import shared_folder, stored
from vigil.llm.wordhash import mixed, text_slices, window_hashes, words_of
from vigil.operators.joins import broadcast_if_small

WIDTH = 50
_SENT_WINDOWS = 500_000
_BUCKET_CHARS = 5_000_000
_COLUMNS = ("docs", "counts", "places", "hashes")
_PACKED = "bucket int, docs binary, counts binary, places binary, hashes binary"
_SCHEMA = pa.schema([("bucket", pa.int32())] + [(c, pa.binary()) for c in _COLUMNS])


def _planes(x: np.ndarray) -> bytes:
    """Integers byte plane by byte plane, which compresses better."""
    return x.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(x: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _runs(docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    at = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.zeros(0, np.int64)
    return at, np.diff(np.r_[at, len(docs)])


def _later(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each window's hash also occurs in a document with a smaller id."""
    order = np.argsort(hashes, kind="stable")
    at, n = _runs(hashes[order])
    later = np.empty(len(hashes), dtype=bool)
    later[order] = docs[order] > np.repeat(np.minimum.reduceat(docs[order], at), n)
    return later


def _packed(buckets: np.ndarray, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray | None) -> list[tuple]:
    """A row for each bucket with the ids of its documents, how many windows each has, and the windows."""
    order = np.argsort(buckets, kind="stable")
    rows = []
    for i, k in zip(*_runs(buckets[order])):
        own = order[i:i + k]
        at, n = _runs(docs[own])
        rows.append((int(buckets[own[0]]), docs[own][at].tobytes(), _planes(n), _planes(places[own]),
                     b"" if hashes is None else hashes[own].tobytes()))
    return rows


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs = np.repeat(np.frombuffer(row["docs"], np.int64), _from_planes(row["counts"]))
    return docs, _from_planes(row["places"]), np.frombuffer(row["hashes"], np.uint64)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], type=f.type) for i, f in enumerate(_SCHEMA)], schema=_SCHEMA)


def _bucket_of(x: np.ndarray, buckets: int) -> np.ndarray:
    return ((x >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)


def _windows(width: int, buckets: int):
    def packed(parts: list, turn: int) -> pa.RecordBatch:
        docs, places, hashes = (np.concatenate(x) for x in zip(*parts))
        known = _later(hashes, docs)
        rows = _packed(np.full(int(known.sum()), turn % buckets), docs[known], places[known], None)
        docs, places, hashes = docs[~known], places[~known], hashes[~known]
        return _batch(rows + _packed(_bucket_of(hashes, buckets), docs, places, hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, turn = [], 0, 0
        for batch, data, offsets in text_slices(batches, "text"):
            words = words_of(data, offsets)
            hashes = window_hashes(words.hashes, width)
            n = np.diff(words.first)
            at = np.arange(len(hashes)) - np.repeat(words.first[:-1], n)[:len(hashes)]
            whole = at + width <= np.repeat(n, n)[:len(hashes)]
            ids = np.repeat(batch.column("doc_id").to_numpy(), n)[:len(hashes)]
            if whole.any():
                parts.append((ids[whole], at[whole].astype(np.int32), hashes[whole]))
                size += int(whole.sum())
            if size >= _SENT_WINDOWS:
                yield packed(parts, turn + int(ids[0]))
                parts, size, turn = [], 0, turn + 1
        if parts:
            yield packed(parts, turn + int(parts[0][0][0]))

    return run


def _repeats(buckets: int):
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows of one bucket that start in an earlier document too, packed by document."""
        known, compared = [], []
        for batch in batches:
            for row in batch.to_pylist():
                docs, places, hashes = _unpacked(row)
                if len(hashes):
                    compared.append((docs, places, hashes))
                else:
                    known.append((docs, places))
        if compared:
            docs, places, hashes = (np.concatenate(x) for x in zip(*compared))
            later = _later(hashes, docs)
            known.append((docs[later], places[later]))
        docs, places = (np.concatenate(x) for x in zip(*known))
        order = np.argsort(docs, kind="stable")
        docs, places = docs[order], places[order]
        yield _batch(_packed(_bucket_of(mixed(docs.view(np.uint64)), buckets), docs, places, None))

    return repeats


def _merged(width: int):
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Maximal intervals of words covered by the marked windows of each document."""
        docs, places = (np.concatenate(x) for x in zip(*[_unpacked(r)[:2] for b in batches for r in b.to_pylist()]))
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order].astype(np.int64)
        new = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + width)])
        last = np.r_[new[1:] - 1, len(docs) - 1]
        at, n = _runs(docs[new])
        spans = pa.StructArray.from_arrays([pa.array(places[new], pa.int32()), pa.array(places[last] + width, pa.int32())],
                                           names=["start", "end"])
        yield pa.RecordBatch.from_arrays([pa.array(docs[new][at]), pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(n)], pa.int32()), spans)], names=["doc_id", "spans"])

    return merged


def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Cut word intervals out of texts, each word with the white space after it."""
    kept, n_words, n_removed = [], [], []
    table = pa.RecordBatch.from_arrays([text, spans], names=["text", "spans"])
    for batch, data, offsets in text_slices([table], "text"):
        words = words_of(data, offsets)
        first = words.first.tolist()
        for d, (own, cuts) in enumerate(zip(batch.column("text"), batch.column("spans").to_pylist())):
            n, removed, at, parts = first[d + 1] - first[d], 0, int(offsets[d]), []
            for cut in cuts or ():
                a, b = min(cut["start"], n), min(cut["end"], n)
                if a < b:
                    parts.append(data[at:words.starts[first[d] + a]])
                    at = int(words.starts[first[d] + b] if b < n else offsets[d + 1])
                    removed += b - a
            if removed:
                parts.append(data[at:offsets[d + 1]])
                kept.append(np.concatenate(parts).tobytes().decode("utf-8"))
            else:
                kept.append(own.as_py())
            n_words.append(n)
            n_removed.append(removed)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
        names=["text", "n_words", "n_removed"])


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Word intervals of each document that an earlier document already holds.

    Returns doc_id and spans, an ordered list of disjoint (start, end) word
    positions, for documents that have any. Documents without an id or with
    fewer than ``width`` words have none. An id names one text; exact copies of
    a row change nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // _BUCKET_CHARS + 1)
    marked = texts.mapInArrow(_windows(width, buckets), _PACKED).groupBy("bucket").applyInArrow(_repeats(buckets), _PACKED)
    return marked.groupBy("bucket").applyInArrow(_merged(width), "doc_id long, spans array<struct<start:int,end:int>>")


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the columns n_words and n_removed.

    n_words counts the words before removal. Texts without a repeated passage,
    null ones included, stay as they are; columns named n_words or n_removed
    are replaced.
    """
    spans = stored(repeated_spans(docs, width), shared_folder(docs.sparkSession), "repeated_spans")
    spans = broadcast_if_small(spans.select(F.col("doc_id").alias("_span_doc"), F.col("spans").alias("_spans")))
    without = F.arrow_udf(_without, "struct<text:string,n_words:bigint,n_removed:bigint>")
    cut = docs.drop("n_words", "n_removed").join(spans, F.col("doc_id") == F.col("_span_doc"), "left").withColumn(
        "_cut", without("text", "_spans"))
    columns = [F.col("_cut.text").alias("text") if c == "text" else F.col(c) for c in docs.columns
               if c not in ("n_words", "n_removed")]
    return cut.select(*columns, "_cut.n_words", "_cut.n_removed")
