"""Pack tokenized documents into as few training sequences as possible.

Only how many pieces there are of each length matters, so the plan is made
from the length histogram. A configuration is a multiset of lengths that fits
one sequence. The linear program "use as few configurations as cover every
length" is solved by multiplicative weights: each round prices the lengths,
finds the most valuable configuration by knapsack dynamic programming, and
lowers the weights of what it covers. Rounding the solution down leaves few
pieces over; they are packed by filling sequences as full as their lengths
allow. The plan has a few thousand entries whatever the size of the corpus;
Spark then gives every piece its own place in it.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import shared_folder, stored
from vigil.llm.token_ids import word_tokenizer
from vigil.llm.wordhash import text_slices

_ROUNDS = 400
_SLICE = 1 << 20  # bytes of text that are tokenized together


def most_valuable(values: np.ndarray, size: int) -> Counter:
    """The multiset of lengths of total ``size`` at most with the highest value (unbounded knapsack).

    ``values[l]`` is the value of one piece of length l; entry 0 is ignored.
    """
    best = np.zeros(size + 1)
    took = np.zeros(size + 1, dtype=np.int64)
    lengths = np.flatnonzero(values[1:] > 0) + 1
    worth = values[lengths]
    fits = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(1, size + 1):
        if n := fits[room]:
            total = best[room - lengths[:n]] + worth[:n]
            pick = int(np.argmax(total))
            best[room], took[room] = total[pick], lengths[pick]
    found, room = Counter(), size
    while room and took[room]:
        found[int(took[room])] += 1
        room -= int(took[room])
    return found


def _fullest(left: np.ndarray, size: int) -> Counter:
    """Lengths with pieces left that fill one sequence as far as possible, the longest piece among them."""
    longest = int(np.flatnonzero(left)[-1])
    config, room = Counter({longest: 1}), size - longest
    while room > 0:
        lengths = np.flatnonzero(left[:room + 1])
        lengths = lengths[[left[x] > config[int(x)] for x in lengths]] if len(lengths) else lengths
        if not len(lengths):
            break
        # A pair of pieces that fills the room exactly beats the longest single one.
        pair = lengths[np.isin(room - lengths, lengths)]
        pair = [x for x in pair if x * 2 != room or left[x] - config[int(x)] > 1]
        piece = int(pair[-1]) if len(pair) else int(lengths[-1])
        config[piece] += 1
        room -= piece
    return config


def configurations(histogram: np.ndarray, size: int, rounds: int = _ROUNDS) -> list[tuple[int, Counter]]:
    """How often to use which configuration so that every piece has exactly one place.

    ``histogram[l]`` counts the pieces of length l, up to ``size``.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan: list[tuple[int, Counter]] = []
    if left[size]:
        plan.append((int(left[size]), Counter({size: 1})))
        left[size] = 0
    if not left.any():
        return plan
    # Multiplicative weights: lengths that the chosen configurations cover least gain weight.
    demand = left.astype(float)
    lengths = np.flatnonzero(left)
    weights = np.log(np.maximum(lengths, 1) / size)
    chosen: dict[tuple, float] = {}
    covered = np.zeros(len(lengths))
    for _ in range(rounds):
        values = np.zeros(size + 1)
        values[lengths] = np.exp(weights - weights.max()) / demand[lengths]
        config = most_valuable(values, size)
        counts = np.array([config[int(x)] for x in lengths], dtype=float)
        share = counts / demand[lengths]
        step = 1 / share.max()  # as many copies as use up the first of its lengths
        key = tuple(sorted(config.items()))
        chosen[key] = chosen.get(key, 0) + step
        covered += step * share
        weights -= 0.1 * step * share
    scale = 1 / max(covered.min(), covered.mean() / 2, 1e-9)
    for key, amount in sorted(chosen.items(), key=lambda x: (-sum(a * n for a, n in x[0]), -x[1], x[0])):
        config = Counter(dict(key))
        if sum(a * n for a, n in key) < size:
            continue  # not full: its pieces may fill a sequence together with others
        copies = min(math.floor(amount * scale), *(int(left[a]) // n for a, n in key))
        if copies > 0:
            plan.append((copies, config))
            for a, n in key:
                left[a] -= copies * n
    while left.any():
        config = _fullest(left, size)
        copies = min(int(left[a]) // n for a, n in config.items())
        plan.append((copies, config))
        for a, n in config.items():
            left[a] -= copies * n
    return plan


@dataclass
class Places:
    """Where the pieces of each length go: entry i covers pieces from number ``start[i]`` of its length."""

    key: np.ndarray
    start: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    numbers: int = field(default=1 << 44)

    @staticmethod
    def of(plan: list[tuple[int, Counter]]) -> Places:
        used, rows, sequence = Counter(), [], 0
        for copies, config in plan:
            offset = 0
            for length, n in sorted(config.items(), reverse=True):
                rows.append((length, used[length], n, sequence, offset))
                used[length] += copies * n
                offset += length * n
            sequence += copies
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        return Places(table[:, 0] * (1 << 44) + table[:, 1], table[:, 1], table[:, 2], table[:, 3], table[:, 4])

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the piece with this number among those of its length."""
        i = np.searchsorted(self.key, length * self.numbers + number, side="right") - 1
        copy, nth = np.divmod(number - self.start[i], self.each[i])
        return self.sequence[i] + copy, self.offset[i] + nth * length


def _pieces(path: str, size: int):
    def pieces(text: pa.Array) -> pa.Array:
        tokenizer, rows, ends = word_tokenizer(path), [], [0]
        for batch, _, _ in text_slices([pa.RecordBatch.from_arrays([text], names=["text"])], "text", _SLICE):
            ids, first = tokenizer.encode(batch.column("text"))
            for a, b in zip(first[:-1], first[1:]):
                own = np.append(ids[a:b], 0).astype("<u4")
                rows += [(k, k * size, len(x), zlib.crc32(x.tobytes())) for k, x in
                         enumerate(own[i:i + size] for i in range(0, len(own), size))]
                ends.append(len(rows))
        values = pa.StructArray.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 4, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
            names=["piece", "start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return F.arrow_udf(pieces, "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """Place every document of ``docs``, followed by id 0, in sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a word tokenizer (see ``token_ids``), by
    default word_bpe_49k.json in $TOKENIZER_DIR. Only documents longer than
    ``size`` are cut, into pieces of ``size``. A null text is empty and has one
    token. Returns doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, a row for each piece; repeated rows get places of their own.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = shared_folder(spark)
    cut = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(_pieces(path, size)("text")).alias("p"))
    # Pieces of one length are numbered in parts, so that a length that a third of all pieces have is no single group.
    parts = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = stored(cut.select("doc_id", "p.*").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int")),
                    folder, "pieces")
    groups = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    lengths = groups.groupBy("length").agg(F.sum("n").alias("n")).collect()
    histogram = np.zeros(size + 1, dtype=np.int64)
    for row in lengths:
        histogram[row["length"]] = row["n"]
    places = spark.sparkContext.broadcast(Places.of(configurations(histogram, size)))

    def placed(length: pa.Array, number: pa.Array) -> pa.Array:
        found = places.value.find(length.to_numpy(), number.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], names=["sequence_id", "offset"])

    before = groups.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"))
    numbered = pieces.withColumn("nth", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1).join(before, ["length", "part"])
    found = numbered.withColumn("place", F.arrow_udf(placed, "struct<sequence_id:bigint,offset:bigint>")(
        "length", F.col("before") + F.col("nth")))
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
