"""Join and ranking helpers that stay safe at scale.

``broadcast_if_small`` broadcasts a dimension only after checking its row
count against a bound, and otherwise leaves the join to a shuffle (where
adaptive execution can still split skewed keys). ``global_rank`` numbers
rows in a total order without pulling them into one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_BYTES_CONF = "vigil.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Bytes per value used to bound a row's width; strings count as 64 bytes.
_WIDTH = {"bigint": 8, "int": 4, "smallint": 2, "tinyint": 1, "double": 8, "float": 4,
          "boolean": 1, "date": 4, "timestamp": 8, "string": 64}


def row_width(df: DataFrame) -> int:
    """A per-row size estimate from the schema (16 bytes for types not listed)."""
    return sum(_WIDTH.get(f.dataType.simpleString(), 16) for f in df.schema.fields) + 8


def broadcast_limit(df: DataFrame) -> int:
    """Most rows of ``df`` that may be broadcast: the byte budget over the row width."""
    conf = df.sparkSession.conf.get(BROADCAST_BYTES_CONF, None)
    budget = int(conf) if conf else DEFAULT_BROADCAST_BYTES
    return max(1, budget // row_width(df))


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The default bound is ``vigil.broadcast.maxBytes`` (64 MiB) divided by the
    schema's row width. The check counts at most ``max_rows + 1`` rows, so it
    stops early on a large input. Beyond the bound the caller's join falls
    back to a shuffle join, where adaptive execution splits skewed keys.
    """
    limit = broadcast_limit(df) if max_rows is None else max_rows
    rows = df.limit(limit + 1).count()
    return F.broadcast(df) if rows <= limit else df


def global_rank(df: DataFrame, bucket: dict[str, Column], order: list[Column],
                name: str = "rank") -> DataFrame:
    """Add a 1-based position in the total order ``order`` (keys must be unique).

    ``bucket`` names columns, fixed functions of the row, whose descending order
    agrees with ``order``. Rows are numbered within their bucket; the rows of all
    earlier buckets come from a summary with one row per bucket. A bucket
    depends on the row alone, so a repeated task finds the same numbers.
    """
    keys = [f"_{k}" for k in bucket]
    rows = df.withColumns({f"_{k}": c for k, c in bucket.items()})
    before = Window.orderBy(*[F.desc(k) for k in keys]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.withColumn("_local", place).join(broadcast_if_small(offsets), keys)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop(*keys, "_local", "_offset").orderBy(*order))
