"""Document fingerprints made of improbable features.

Every window of 32 bytes is ranked by its surprisal, the entropy it takes to
write the window with the byte pairs of the whole corpus. A window is a feature
if it is the rarest of its neighbourhood for long enough. Features go into a
chain of Bloom filters of 2048 bits, 160 to a filter. Two fingerprints are alike
as far as their filters share more bits than chance would have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.wordhash import mixed, range_hashes, text_slices

_WINDOW = 32
_NEAR = 32
_POPULAR = 8
_BITS = 2048
_FEATURES = 160


def pair_surprisal(docs: DataFrame) -> np.ndarray:
    """Bits, in hundredths, that each pair of bytes takes after its first byte, counted over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for _, data, _ in text_slices(batches, "text"):
            total += np.bincount(data[:-1].astype(np.uint16) << 8 | data[1:], minlength=1 << 16)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(some, pa.int32()), "n": total[some]})

    counts = np.ones(1 << 16)
    for r in docs.select("text").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[r["pair"]] += r["n"]
    square = counts.reshape(256, 256)
    return np.round(-100 * np.log2(square / square.sum(axis=1, keepdims=True))).astype(np.int64).ravel()


def _features(data: np.ndarray, surprisal: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows in the order of the text; a short text is one feature, an empty one has none."""
    if len(data) < _WINDOW + _NEAR:
        return range_hashes(data.astype(np.uint64) + np.uint64(1), np.array([0]), np.array([len(data)])) if len(data) else (
            np.zeros(0, np.uint64))
    sums = np.zeros(len(data), dtype=np.int64)
    np.cumsum(surprisal[data[:-1].astype(np.uint16) << 8 | data[1:]], out=sums[1:])
    rarity = sums[_WINDOW - 1:] - sums[:len(sums) - _WINDOW + 1]
    # The rarest window of each neighbourhood, the first of equals: running minima from both ends of fixed blocks.
    n = len(rarity)
    key = np.full(-(-n // _NEAR) * _NEAR, np.iinfo(np.int64).max)
    key[:n] = (-rarity << 32) + np.arange(n)
    blocks = key.reshape(-1, _NEAR)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    rarest = np.minimum(behind[:n - _NEAR + 1], ahead[_NEAR - 1:n]) & 0xFFFFFFFF
    at = np.flatnonzero(np.r_[True, rarest[1:] != rarest[:-1]])
    chosen = rarest[at[np.diff(np.r_[at, len(rarest)]) >= _POPULAR]]
    if not len(chosen):
        chosen = rarest[:1]
    return range_hashes(data.astype(np.uint64) + np.uint64(1), chosen, chosen + _WINDOW)


def fingerprint(data: np.ndarray, surprisal: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters of a text's bytes: a row of 2048 bits for each filter."""
    features = _features(data, surprisal)
    if not len(features):
        return np.zeros((0, _BITS), dtype=bool)
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    bits = np.zeros((-(-len(features) // _FEATURES), _BITS), dtype=bool)
    chain = np.arange(len(features)) // _FEATURES
    hashes = mixed(features)
    for k in range(5):
        bits[chain, (hashes >> np.uint64(11 * k) & np.uint64(_BITS - 1)).astype(np.int64)] = True
    return bits


def likeness(x: np.ndarray, y: np.ndarray) -> float:
    """How alike two fingerprints are, from 0 to 1.

    Each filter of the shorter chain takes its best match in the other one: the
    bits in common beyond those expected by chance, as a share of the most there
    could be. Fingerprints that are equal, empty ones too, are at 1.
    """
    if x.shape == y.shape and (x == y).all():
        return 1.0
    if not len(x) or not len(y):
        return 0.0
    if len(x) > len(y):
        x, y = y, x
    a, b = x.sum(axis=1).astype(float), y.sum(axis=1).astype(float)
    both = x.astype(np.float32) @ y.astype(np.float32).T
    chance = a[:, None] * b / _BITS
    most = np.minimum(a[:, None], b)
    return float(np.clip((both - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(axis=1) @ a / a.sum())


def _neighbours(surprisal):
    """Compare each document with its edited text and with the next document of the sorted rows."""
    def text_of(own: str) -> np.ndarray:
        return np.frombuffer(own.encode("utf-8"), np.uint8)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, last = surprisal.value, None
        for batch in batches:
            rows = []
            for part, doc, text, ahead in zip(*(batch.column(c) for c in ("part", "doc_id", "text", "ahead"))):
                part, doc, text, ahead = part.as_py(), doc.as_py(), text.as_py() or "", ahead.as_py()
                print_ = fingerprint(text_of(text), table)
                if last and last[0] == part:
                    _, before, old, old_print = last
                    n = len(old)
                    edited = old[:n - n // 3] + text[:n // 3]
                    edited_print = fingerprint(text_of(edited), table)
                    rows.append((before, n, edited, np.packbits(old_print).tobytes(), np.packbits(edited_print).tobytes(),
                                 likeness(old_print, edited_print), likeness(old_print, print_)))
                last = None if ahead else (part, doc, text, print_)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()))],
                names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return compare


def fingerprint_robustness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and measure how it stands an edit, and how far it is from another text.

    The next document is the one with the next smaller doc_id; after the last
    comes the first. The edited text has its last third replaced by the start of
    the next document. Returns doc_id, n_chars, edited (the text), fingerprint and
    edited_fingerprint (the filters' bits), near_edited and near_next (0 to 1). A
    null text is empty; a row without an id has the smallest place. Equal texts
    have equal fingerprints.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    surprisal = spark.sparkContext.broadcast(pair_surprisal(rows))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    cuts = rows.select(key.alias("k")).agg(F.percentile_approx("k", [i / parts for i in range(1, parts)] or [0.5], 10000)).first()[0]
    cuts = sorted(set(cuts or []), reverse=True)
    # Part p holds the ids above cut p and up to cut p - 1; each part also gets the first document of the one after it.
    part = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda c: c >= key)) if cuts else F.lit(0)
    placed = rows.withColumn("part", part)
    firsts = placed.groupBy("part").agg(F.max(key).alias("k")).orderBy("part").collect()
    ahead = {r["k"]: firsts[i - 1]["part"] for i, r in enumerate(firsts)}
    also = F.create_map(*[F.lit(x) for pair in ahead.items() for x in pair])[key] if ahead else F.lit(None).cast("int")
    spread = placed.withColumn("also", also).select("doc_id", "text", F.explode(F.when(F.col("also").isNull(), F.array(
        F.struct("part", F.lit(False).alias("ahead")))).otherwise(F.array(
            F.struct("part", F.lit(False).alias("ahead")), F.struct(F.col("also").alias("part"), F.lit(True).alias("ahead"))))).alias("to"))
    ordered = spread.select("doc_id", "text", "to.*").repartitionById(max(1, len(cuts) + 1), F.col("part").cast("int")).sortWithinPartitions(
        "part", "ahead", F.desc("doc_id"), "text")
    return ordered.mapInArrow(_neighbours(surprisal), "doc_id long, n_chars long, edited string, fingerprint binary, "
                              "edited_fingerprint binary, near_edited double, near_next double")
