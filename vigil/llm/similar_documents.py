"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Rare-first prefix filtering: every set is ordered by how rare its n-grams are
in the corpus. Two sets that reach the threshold share an n-gram among the
first few of each, so only those few are joined. A shared prefix n-gram makes
a candidate only if the sizes (length filter) and the places of the n-gram
(positional filter) still allow the threshold; each distinct candidate is
verified once, with a suffix filter before the exact count.

Groups of copies never turn into all their pairs. Equal sets are one class.
Then each set is compared with one centre of every prefix n-gram that it
shares, the set that has the n-gram earliest; only sets that stay apart from
the centre's component are compared with the others. No link between
different components is lost, so the components are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.llm.storage import shared_folder, stored
from vigil.llm.wordhash import mixed, range_hashes, text_slices, words_of
from vigil.operators.joins import broadcast_if_small

_PART = 1 << 16
_KEPT_BITS = np.uint64((1 << 56) - 1)


def _ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams (a shorter text is one whole) and where each text's begin."""
    words = words_of(data, offsets, lower=True)
    count = np.diff(words.first)
    grams = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    first = np.r_[0, np.cumsum(grams)]
    starts = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], grams)
    width = np.repeat(np.minimum(count, n), grams)
    return mixed(range_hashes(words.hashes, starts, starts + width) + width.astype(np.uint64)), first


def _counter(grams: np.ndarray, counters: int) -> np.ndarray:
    """The counter of each n-gram: the upper bits of its hash."""
    return (grams >> np.uint64(64 - (counters.bit_length() - 1))).astype(np.int64)


def ngram_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How common n-grams are in all of ``docs``, by hash: eight times the binary logarithm of their number.

    The table has a counter for every 128 bytes of text, between a million and
    64 million of them, so that rare n-grams still differ from common ones in a large corpus.
    Each partition adds at most 255 to a counter.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = 1 << min(26, max(20, (size // 128).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, dtype=np.uint8)
        for _, data, offsets in text_slices(batches, "text"):
            own, times = np.unique(_counter(_ngrams(data, offsets, n)[0], counters), return_counts=True)
            total[own] = np.minimum(total[own] + times, 255)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(range(counters // _PART), pa.int32()), "counts": [x.tobytes() for x in total.reshape(-1, _PART)]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PART, dtype=np.int64)
        for batch in batches:
            for x in batch.column("counts"):
                total += np.frombuffer(x.as_buffer(), np.uint8)
        rank = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "counts": [rank.tobytes()]})

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    table = np.zeros(counters, dtype=np.uint8)
    for row in rows:
        table[row["part"] * _PART:(row["part"] + 1) * _PART] = np.frombuffer(row["counts"], np.uint8)
    return table


def _ranked_sets(n: int, table) -> Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]:
    """Each text's set as ascending integers, rarest n-gram first: how common it is, then 56 bits of its hash."""
    def sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        grams, first = _ngrams(data, offsets, n)
        grams = (table.value[_counter(grams, len(table.value))].astype(np.uint64) << np.uint64(56)) | (
            grams & _KEPT_BITS)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(grams[a:b])

    return sets


def _signatures(n: int, percent: int, table):
    sets = _ranked_sets(n, table)

    def signatures(text: pa.Array) -> pa.Array:
        size, key, prefix = [], [], []
        for _, data, offsets in text_slices([pa.RecordBatch.from_arrays([text], names=["text"])], "text"):
            for own in sets(data, offsets):
                size.append(len(own))
                key.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                prefix.append(own[:len(own) - -(-percent * len(own) // 100) + 1].view(np.int64))
        return pa.StructArray.from_arrays([pa.array(size, pa.int64()), pa.array(key, pa.binary()),
                                           pa.array(prefix, pa.list_(pa.int64()))], names=["size", "key", "prefix"])

    return F.arrow_udf(signatures, "struct<size:bigint,key:binary,prefix:array<bigint>>")


def _whole_sets(n: int, table):
    sets = _ranked_sets(n, table)

    def whole(text: pa.Array) -> pa.Array:
        return pa.array([own.tobytes() for _, data, offsets in text_slices(
            [pa.RecordBatch.from_arrays([text], names=["text"])], "text") for own in sets(data, offsets)], pa.binary())

    return F.arrow_udf(whole, "binary")


def _reaches(percent: int):
    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        needed = -(-percent * (len(x) + len(y)) // (100 + percent))
        apart = len(x) + len(y) - 2 * needed
        # Suffix filter: between the same cuts, sets with few differences have about as many members.
        cuts = y[16::16]
        parts = np.diff(np.r_[0, np.searchsorted(x, cuts), len(x)]) - np.diff(np.r_[0, np.arange(len(y))[16::16], len(y)])
        if np.abs(parts).sum() > apart:
            return False
        both = np.sort(np.concatenate([x, y]), kind="stable")
        return int((both[1:] == both[:-1]).sum()) >= needed

    def reaches(xs: pa.Array, ys: pa.Array) -> pa.Array:
        return pa.array([similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64))
                         for x, y in zip(xs, ys)], pa.bool_())

    return F.arrow_udf(reaches, "boolean")


def _possible(percent: int, x: str, y: str) -> Column:
    """Length and positional filters for members x and y that share an n-gram."""
    size = [F.col(f"{s}.size") for s in (x, y)]
    left = F.least(*[F.col(f"{s}.size") - F.col(f"{s}.place") for s in (x, y)])
    return ((F.least(*size) * 100 >= F.greatest(*size) * percent)
            & (left * (100 + percent) >= (size[0] + size[1]) * percent))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Words are runs of characters other than space and 0x09-0x0D, with A-Z as
    a-z; a text with fewer than ``n`` words is one n-gram. Returns doc_id,
    n_shingles (size of the set) and component_id, the smallest doc_id that
    links reach. A document without words, null text included, is alone; so is
    one without an id, whose component_id is null. Repeated rows are repeated.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = spark.sparkContext.broadcast(ngram_counts(texts, n))
    signed = stored(texts.select("doc_id", _signatures(n, percent, table)("text").alias("s")).select("doc_id", "s.*"),
                    folder, "signatures")
    classes = stored(signed.where("size > 0 and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc"), F.first("size").alias("size"), F.first("prefix").alias("prefix")), folder, "classes")

    # Dealt out once, for both finding the centres and joining them.
    prefixes = classes.select("doc", "size", F.posexplode("prefix").alias("place", "gram")).repartition("gram")
    centres = prefixes.groupBy("gram").agg(F.min(F.struct("place", "doc", "size")).alias("c"), F.count("*").alias("n")).where(
        "n > 1").select("gram", "c")
    shared = stored(prefixes.join(centres, "gram"), folder, "shared_ngrams")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs.distinct(), folder, f"{name}_pairs")
        ids = broadcast_if_small(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
        sets = stored(texts.join(ids, "doc_id", "left_semi").select(
            "doc_id", _whole_sets(n, table)("text").alias("grams")), folder, f"{name}_sets")
        x = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("x"))
        y = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("y"))
        return stored(pairs.join(x, "a").join(y, "b").where(_reaches(percent)("x", "y")).select("a", "b"), folder, name)

    near = links(shared.alias("x").withColumn("y", F.col("c")).where("doc != c.doc").where(
        _possible(percent, "x", "y")).select(F.col("doc").alias("a"), F.col("c.doc").alias("b")), "links_to_centres")
    grouped = components(near, folder, "near")

    own = grouped.select(F.col("node").alias("doc"), F.col("component").alias("own"))
    centre = grouped.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    placed = stored(shared.withColumn("centre", F.col("c.doc")).join(own, "doc", "left").join(centre, "centre", "left").select(
        "gram", "doc", "size", "place", "centre", F.coalesce("own", "doc").alias("own"),
        F.coalesce("main", "centre").alias("main")), folder, "placed")
    apart, others = placed.where("own != main and doc != centre").alias("x"), placed.where("doc != centre").alias("y")
    rest = apart.join(others, F.expr("x.gram = y.gram and x.own != y.own and (y.own = y.main or x.doc < y.doc)")
                      & _possible(percent, "x", "y"))
    far = links(rest.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")), "links_apart")
    if not far.isEmpty():
        grouped = components(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).union(far), folder, "all")

    by_key = classes.join(grouped, classes["doc"] == grouped["node"], "left").select(
        "key", F.coalesce("component", "doc").alias("component_id"))
    return signed.join(by_key, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
