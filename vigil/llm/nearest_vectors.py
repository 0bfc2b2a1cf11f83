"""Exact top-k search by inner product over whole vector tables.

Vectors are dealt into blocks by descending length. Components are rotated by
the singular vectors of the whole table, so that the first few hold most of an
inner product. A block is skipped for a query if even parallel vectors of its
length could not reach the query's k-th best score; within a block, the
partial sum over the first rotated components plus the Cauchy-Schwarz bound of
the rest decides which vectors get their exact products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import shared_folder, stored

_BLOCK = 8192
_QUERIES = 1024
_PACKED = "block long, longest double, ids binary, vectors binary"


def _packed(rows: int, width: int):
    """Pack sorted rows (id, vector) into blocks: one row holds the ids and the padded vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, number = np.zeros(0, np.int64), np.zeros((0, width)), 0

        def block(n: int) -> pa.RecordBatch:
            own = vectors[:n]
            return pa.RecordBatch.from_pydict({
                "block": [int(ids[0]) * 4096 + number % 4096], "longest": [float(np.sqrt((own ** 2).sum(axis=1).max()))],
                "ids": [ids[:n].tobytes()], "vectors": [own.tobytes()]})

        for batch in batches:
            column = batch.column("v")
            sizes = np.diff(np.asarray(column.offsets))
            new = np.zeros((batch.num_rows, width))
            new[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
            ids, vectors = np.r_[ids, batch.column("id").to_numpy()], np.r_[vectors, new]
            while len(ids) >= rows:
                yield block(rows)
                ids, vectors, number = ids[rows:], vectors[rows:], number + 1
        if len(ids):
            yield block(len(ids))

    return pack


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    own = query[order]
    at = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else np.zeros(0, np.int64)
    place = np.arange(len(own)) - np.repeat(at, np.diff(np.r_[at, len(own)]))
    return order[place < k]


def _search(k: int, width: int, rotation):
    first = max(1, width // 4)

    def exact(q: np.ndarray, v: np.ndarray) -> np.ndarray:
        # Whole numbers below 2^53 stay exact as doubles, in any order of adding.
        if width * np.abs(q).max(initial=0) * np.abs(v).max(initial=0) < 2.0 ** 53:
            return (q @ v.T).astype(np.int64)
        return q.astype(np.int64) @ v.astype(np.int64).T

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation.value
        for batch in batches:
            for row in batch.to_pylist():
                qid, vid = (np.frombuffer(row[c], np.int64) for c in ("q_ids", "ids"))
                q, v = (np.frombuffer(row[c], np.float64).reshape(-1, width) for c in ("q_vectors", "vectors"))
                least = np.frombuffer(row["least"], np.float64).copy() if row["least"] else np.full(len(qid), -np.inf)
                qr, vr = q @ turn, v @ turn
                q_rest, v_rest = (np.sqrt((x[:, first:] ** 2).sum(axis=1)) for x in (qr, vr))
                length = np.sqrt((v ** 2).sum(axis=1))
                order = np.argsort(-length, kind="stable")
                found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
                slack = 1e-9 * (1 + np.sqrt((q ** 2).sum(axis=1)) * length.max(initial=0))
                for at in range(0, len(order), 512):
                    own = order[at:at + 512]
                    bound = qr[:, :first] @ vr[own, :first].T + q_rest[:, None] * v_rest[own]
                    able = (bound >= (least - slack)[:, None]) & (qid[:, None] != vid[own])
                    asked, near = np.flatnonzero(able.any(axis=1)), np.flatnonzero(able.any(axis=0))
                    if not len(asked):
                        continue
                    able = able[np.ix_(asked, near)]
                    new = np.where(able, exact(q[asked], v[own[near]]), np.iinfo(np.int64).min)
                    able &= new >= least[asked, None]
                    if len(near) > k:
                        able &= new >= np.partition(new, -k, axis=1)[:, -k, None]
                    i, j = np.nonzero(able)
                    score = np.r_[found[2], new[i, j]]
                    query, ids = np.r_[found[0], asked[i]], np.r_[found[1], vid[own[near[j]]]]
                    kept = _best(query, ids, score, k)
                    found = query[kept], ids[kept], score[kept]
                    last = np.flatnonzero(np.bincount(found[0], minlength=len(qid)) == k)
                    ends = np.searchsorted(found[0], last, side="right") - 1
                    least[last] = np.maximum(least[last], found[2][ends])
                yield pa.RecordBatch.from_pydict({"query_id": qid[found[0]], "vec_id": found[1], "score": found[2]})

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Both tables have vec_id and embedding, an array of whole numbers; a query
    does not find the vector of its own id. Returns query_id, rank from 1,
    vec_id and score; ties go to the smaller vec_id, and fewer rows come back if
    there are fewer vectors. Rows without an id, and vectors that are null or
    hold null or non-finite values, take no part. A shorter vector counts as
    filled up with zeros. Scores must fit in 64 bits.
    """
    spark, folder = vectors.sparkSession, shared_folder(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.where(F.col("vec_id").isNotNull() & v.isNotNull() & ~bad).select(
            F.col("vec_id").cast("long").alias("id"), v.alias("v"),
            F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x).alias("length"))

    rows = usable(vectors)
    width, total = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count("*")).first()
    width = max(1, width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            sizes = np.diff(np.asarray(batch.column("v").offsets))
            own = np.zeros((batch.num_rows, width))
            own[np.arange(width) < sizes[:, None]] = batch.column("v").flatten().to_numpy()
            total += own.T @ own
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(width), pa.int32()), "sums": list(total)})

    sums = rows.select("v").mapInArrow(products, "i int, sums array<double>").select("i", F.posexplode("sums").alias("j", "x"))
    square = np.zeros((width, width))
    for r in sums.groupBy("i", "j").agg(F.sum("x").alias("x")).collect():
        square[r["i"], r["j"]] = r["x"]
    rotation = spark.sparkContext.broadcast(np.linalg.svd(square)[0])

    parts = max(1, -(-total // _BLOCK))
    blocks = stored(rows.repartitionByRange(parts, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id").select(
        "id", "v").mapInArrow(_packed(_BLOCK, width), _PACKED), folder, "blocks")
    asked = stored(usable(queries).select("id", "v").mapInArrow(_packed(_QUERIES, width), _PACKED), folder, "queries").select(
        F.col("block").alias("q_block"), F.col("longest").alias("q_longest"), F.col("ids").alias("q_ids"),
        F.col("vectors").alias("q_vectors"))

    result = "query_id long, vec_id long, score long"
    heads = blocks.select("block", "longest").orderBy(F.desc("longest"), "block").limit(1)
    top = blocks.join(heads.select("block"), "block", "left_semi")
    pairs = asked.withColumn("on", F.lit(1)).join(top.withColumn("on", F.lit(1)), "on").withColumn("least", F.lit(None).cast("binary"))
    begun = stored(pairs.repartition(max(1, parts), "q_block").select("q_ids", "q_vectors", "ids", "vectors", "least").mapInArrow(
        _search(k, width, rotation), result), folder, "longest")

    # Each query's k-th score so far goes along with its block to the other blocks of vectors.
    known = begun.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).where(F.col("n") >= k)
    ids = asked.select("q_block", F.posexplode(_ids("q_ids")).alias("place", "query_id"))
    least = ids.join(known, "query_id", "left").groupBy("q_block").agg(F.transform(F.sort_array(F.collect_list(F.struct(
        "place", F.coalesce(F.col("score").cast("double"), F.lit(float("-inf"))).alias("s")))), lambda x: x["s"]).alias("least"))
    ready = asked.join(least, "q_block").withColumn("bar", F.array_min("least")).withColumn("least", _doubles("least"))
    others = blocks.join(heads.select("block"), "block", "left_anti")
    sizes = others.select("block", "longest")
    todo = ready.select("q_block", "q_longest", "bar").join(sizes, F.col("q_longest") * F.col("longest") >= F.col("bar") - 1e-3)
    rest = todo.select("q_block", "block").join(ready, "q_block").join(others, "block").select(
        "q_ids", "q_vectors", "ids", "vectors", "least").mapInArrow(_search(k, width, rotation), result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return begun.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _ids(column: str):
    return F.arrow_udf(lambda x: pa.array([np.frombuffer(i.as_buffer(), np.int64) for i in x], pa.list_(pa.int64())),
                       "array<bigint>")(column)


def _doubles(column: str):
    return F.arrow_udf(lambda x: pa.array([np.array(i.as_py(), np.float64).tobytes() for i in x], pa.binary()), "binary")(column)
