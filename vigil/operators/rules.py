"""Health bands, breach episodes, capacity alerts, retention and trends.

Rules over classified samples. The breach-episode rule finds runs of
consecutive samples above a threshold without ordering an item's whole
history in one task: samples are cut into fixed time buckets, runs are found
inside each (item, bucket) with a bounded window, and runs crossing bucket
edges are stitched through one summary row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil import DEFAULT_AS_OF
from vigil.functions.bands import (
    cpu_health_band,
    disk_usage_band,
    memory_free_band,
)
from vigil.functions.exact import key_clock, order_key
from vigil.functions.timeutil import DAY, HOUR, after, hour_floor

EPISODE_BUCKET_SECONDS = HOUR


def _band_counts(df: DataFrame, band) -> DataFrame:
    return (df.groupBy("host", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("samples"))
            .orderBy("host", "band"))


def _days(samples: DataFrame, as_of: int, days: float | None) -> DataFrame:
    return samples.filter(after("clock", as_of, None if days is None else int(DAY * days)))


def cpu_health_bands(samples: DataFrame, as_of: int = DEFAULT_AS_OF,
                     days: float | None = None) -> DataFrame:
    """Per (host, health band): count of cpu samples (idle, healthy, attention, critical, saturated)."""
    cpu = _days(samples, as_of, days).filter(F.col("metric_class") == "cpu")
    return _band_counts(cpu, cpu_health_band("value"))


def _free_percent(value_is: str):
    if value_is not in ("used", "free"):
        raise ValueError("value_is must be 'used' or 'free'")
    v = F.col("value")
    return (F.lit(100) - v) if value_is == "used" else v


def memory_free_bands(samples: DataFrame, value_is: str = "used", as_of: int = DEFAULT_AS_OF,
                      days: float | None = None) -> DataFrame:
    """Per (host, free-memory band): count of percent memory samples."""
    mem = (_days(samples, as_of, days)
           .filter((F.col("metric_class") == "memory") & (F.col("units") == "%")))
    return _band_counts(mem, memory_free_band(_free_percent(value_is)))


def disk_usage_bands(samples: DataFrame, as_of: int = DEFAULT_AS_OF,
                     days: float | None = None) -> DataFrame:
    """Per (host, disk band): count of percent disk samples (ok, cleanup, critical)."""
    disk = (_days(samples, as_of, days)
            .filter((F.col("metric_class") == "disk") & (F.col("units") == "%")))
    return _band_counts(disk, disk_usage_band("value"))


def local_runs(samples: DataFrame, threshold: float = 80,
               bucket_seconds: int = EPISODE_BUCKET_SECONDS,
               keys: tuple[str, ...] = ("itemid",)) -> DataFrame:
    """Runs of samples above ``threshold`` inside each (itemid, time bucket).

    Input: (itemid, clock, ns, value) with distinct (itemid, clock, ns).
    Within a bucket, ``grp`` counts the samples at or below the threshold up
    to each row, so consecutive breaching rows share it. Returns one row per
    local run: itemid, bucket, grp, start_clock, end_clock, samples,
    max_value, plus ``nb`` (non-breaching samples in the bucket), which tells
    whether the run touches the bucket's end (``grp == nb``). ``keys`` are
    the columns that identify a series (itemid, plus attributes of the item
    to carry along).
    """
    s = (samples.select(*keys, "clock", "ns", "value")
         .withColumn("bucket", F.floor(F.col("clock") / F.lit(bucket_seconds)).cast("long"))
         .withColumn("_calm", (F.col("value") <= threshold).cast("int")))
    part = Window.partitionBy(*keys, "bucket")
    ordered = part.orderBy("clock", "ns").rowsBetween(Window.unboundedPreceding, 0)
    s = (s.withColumn("grp", F.sum("_calm").over(ordered))
         .withColumn("nb", F.sum("_calm").over(part)))
    return (s.filter(F.col("_calm") == 0)
            .groupBy(*keys, "bucket", "grp")
            .agg(F.min("clock").alias("start_clock"), F.max("clock").alias("end_clock"),
                 F.count(F.lit(1)).alias("samples"), F.max("value").alias("max_value"),
                 F.max("nb").alias("nb")))


def bucket_calm_counts(samples: DataFrame,
                       bucket_seconds: int = EPISODE_BUCKET_SECONDS,
                       threshold: float = 80, keys: tuple[str, ...] = ("itemid",)) -> DataFrame:
    """Per (series, bucket) with samples: the number of samples at or below the threshold."""
    return (samples
            .withColumn("bucket", F.floor(F.col("clock") / F.lit(bucket_seconds)).cast("long"))
            .groupBy(*keys, "bucket")
            .agg(F.count_if(F.col("value") <= threshold).alias("nb")))


def stitch_runs(runs: DataFrame, buckets: DataFrame,
                keys: tuple[str, ...] = ("itemid",)) -> DataFrame:
    """Join local runs across bucket edges into whole runs.

    A run that starts a bucket (``grp == 0``) continues the run ending the
    latest earlier bucket that holds a non-breaching sample, through any
    all-breaching buckets between them. Its global key is that bucket and
    its last ``grp``; other runs key on their own (bucket, grp). The window
    here runs over one row per (item, bucket), not per sample.
    """
    prior = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    anchors = (buckets.withColumn(
        "_anchor", F.max(F.when(F.col("nb") > 0, F.struct("bucket", "nb"))).over(prior))
        .select(*keys, "bucket", "_anchor"))
    keyed = (runs.join(anchors, [*keys, "bucket"], "left")
             .withColumn("key_bucket", F.when(F.col("grp") > 0, F.col("bucket"))
                         .otherwise(F.coalesce(F.col("_anchor.bucket"), F.lit(-1))))
             .withColumn("key_grp", F.when(F.col("grp") > 0, F.col("grp"))
                         .otherwise(F.coalesce(F.col("_anchor.nb"), F.lit(0)))))
    return (keyed.groupBy(*keys, "key_bucket", "key_grp")
            .agg(F.min("start_clock").alias("start_clock"), F.max("end_clock").alias("end_clock"),
                 F.sum("samples").alias("samples"), F.max("max_value").alias("max_value")))


def breach_runs(samples: DataFrame, threshold: float = 80,
                bucket_seconds: int = EPISODE_BUCKET_SECONDS,
                keys: tuple[str, ...] = ("itemid",)) -> DataFrame:
    """All maximal runs above ``threshold`` per series: start_clock, end_clock, samples, max_value."""
    runs = local_runs(samples, threshold, bucket_seconds, keys)
    buckets = bucket_calm_counts(samples, bucket_seconds, threshold, keys)
    return stitch_runs(runs, buckets, keys).drop("key_bucket", "key_grp")


def cpu_breach_episodes(samples: DataFrame, threshold: float = 80, min_seconds: int = 600,
                        bucket_seconds: int = EPISODE_BUCKET_SECONDS) -> DataFrame:
    """Per cpu item, each unbroken run above ``threshold`` lasting more than ``min_seconds``."""
    cpu = (samples.filter(F.col("metric_class") == "cpu")
           .select("itemid", "host", "clock", "ns", "value"))
    # host depends on itemid only, so it rides along as a key instead of a later join
    runs = breach_runs(cpu, threshold, bucket_seconds, keys=("itemid", "host"))
    return (runs.filter((F.col("end_clock") - F.col("start_clock")) > min_seconds)
            .select("itemid", "host", "start_clock", "end_clock",
                    F.col("samples").cast("long").alias("samples"), "max_value"))


def capacity_alerts(samples: DataFrame, value_is: str = "used", min_free: float = 30,
                    max_used: float = 85) -> DataFrame:
    """Percent memory or disk items whose newest sample is past its limit."""
    pct = samples.filter(F.col("metric_class").isin("memory", "disk") & (F.col("units") == "%"))
    key = order_key("clock", "ns", F.when(F.col("value_kind") == "uint", 1).otherwise(0))
    newest = (pct.groupBy("itemid", "host", "item_name", "metric_class")
              .agg(F.max(key).alias("_k"), F.max_by("value", key).alias("value"))
              .withColumn("clock", key_clock("_k")))
    free = _free_percent(value_is)
    alert = (((F.col("metric_class") == "memory") & (free < F.lit(min_free)))
             | ((F.col("metric_class") == "disk") & (F.col("value") > F.lit(max_used))))
    return newest.filter(alert).select("itemid", "host", "item_name", "metric_class", "clock",
                                       "value")


def item_trends(raw: DataFrame) -> DataFrame:
    """Hourly count, min, avg and max per (itemid, value_kind) over both sample tables.

    ``raw`` is both tables unioned (value as double). Rows are hash-partitioned
    once on (itemid, value_kind, hour); removing repeated rows and the hourly
    aggregate both reuse that partitioning, so there is one shuffle, and a hot
    item is split by hour.
    """
    hourly = (raw.select("itemid", "value_kind", "clock", "ns", "value")
              .withColumn("hour", hour_floor("clock"))
              .repartition("itemid", "value_kind", "hour")
              .dropDuplicates(["itemid", "value_kind", "hour", "clock", "ns"]))
    return (hourly.groupBy("itemid", "value_kind", "hour")
            .agg(F.count(F.lit(1)).alias("num"), F.min("value").alias("value_min"),
                 F.avg("value").alias("value_avg"), F.max("value").alias("value_max")))


def cpu_percentiles_approx(samples: DataFrame, as_of: int = DEFAULT_AS_OF,
                           accuracy: int = 10_000) -> DataFrame:
    """Per host over 24 h: approximate cpu p50, p95 and p99 (rank error <= n/accuracy).

    ``percentile_approx`` merges per-partition quantile summaries, so a hot
    host is summarised in parallel.
    """
    cpu = samples.filter(after("clock", as_of, DAY) & (F.col("metric_class") == "cpu"))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (cpu.groupBy("host")
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("host", "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


# The greatest instant a timestamp column can hold (9999-12-31 23:59:59 UTC).
MAX_TIMESTAMP_SECONDS = 253402300799


def disk_fill_forecast(samples: DataFrame, as_of: int = DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Per percent disk item: least-squares trend of used space and the time it reaches 100.

    ``regr_slope``/``regr_intercept`` are algebraic aggregates; x is the
    clock relative to ``as_of`` to keep sums well-conditioned.
    """
    disk = samples.filter(after("clock", as_of, int(DAY * days))
                          & (F.col("metric_class") == "disk") & (F.col("units") == "%"))
    x = (F.col("clock") - F.lit(int(as_of))).cast("double")
    key = order_key("clock", "ns", F.when(F.col("value_kind") == "uint", 1).otherwise(0))
    fit = (disk.groupBy("itemid", "host", "item_name")
           .agg(F.count(F.lit(1)).alias("samples"),
                F.count_distinct("clock").alias("_clocks"),
                F.max_by("value", key).alias("last_value"),
                F.regr_slope("value", x).alias("_b"),
                F.regr_intercept("value", x).alias("_a"))
           .filter(F.col("_clocks") >= 2))
    reach = F.lit(float(as_of)) + (F.lit(100.0) - F.col("_a")) / F.col("_b")
    full_at = F.when((F.col("_b") > 0) & (reach > F.lit(float(as_of)))
                     & (reach <= F.lit(float(MAX_TIMESTAMP_SECONDS))),
                     F.timestamp_seconds(F.floor(reach)))
    return fit.select("itemid", "host", "item_name", "samples", "last_value",
                      (F.col("_b") * F.lit(float(DAY))).alias("slope_per_day"),
                      full_at.alias("full_at"))
