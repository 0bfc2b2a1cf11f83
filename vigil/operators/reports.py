"""CPU, memory and disk reports over classified samples.

Every report takes the classified samples (see
:func:`vigil.operators.samples.samples_by_class`, usually with no day limit)
and groups hosts by their technical name. Time windows are ``clock >
as_of - seconds`` with no upper bound.

Figures that the reports round are computed exactly: each value is read as
its nearest four-decimal number, sums are kept as scaled integers, and the
rounding to two decimals is half away from zero (see
:mod:`vigil.functions.exact`). Thresholds compare exact averages.

All aggregates are algebraic (count, sum, min, max, min_by, max_by), so
Spark combines them per partition before the shuffle; a host that owns a
large share of all samples reaches the final aggregate as one partial row
per input partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil import DEFAULT_AS_OF
from vigil.functions.bands import (
    CLASS_ALERT_THRESHOLDS,
    cpu_load_band,
    disk_status,
    trend_label,
)
from vigil.functions.exact import (
    BIG_INT,
    SCALE,
    clock_item_key,
    exact_sum,
    mean_of,
    round2,
    round2_difference,
    round2_mean,
    shortest_text,
    stddev_round2,
    sum_of_squares,
)
from vigil.functions.timeutil import DAY, HOUR, after, utc_day
from vigil.operators.joins import broadcast_if_small

SUSTAINED_CPU_TEXT = "ALERT: SUSTAINED HIGH CPU!"
GROWTH_PREFIX = "CPU growing exponentially! From "


def _exceeds(total: Column, count: Column, threshold: float) -> Column:
    """Exact test ``total / count > threshold`` on an :func:`exact_sum`."""
    limit = F.lit(Decimal(str(threshold)) * SCALE).cast("decimal(38,4)")
    return F.when(total["extreme"] == 0, total["scaled"] > (count.cast(BIG_INT) * limit)).otherwise(mean_of(total, count) > threshold)


def _window(samples: DataFrame, as_of: int, seconds: int | None,
            metric_class: str | None = None, host: str | None = None) -> DataFrame:
    df = samples.filter(after("clock", as_of, seconds))
    if metric_class is not None:
        df = df.filter(F.col("metric_class") == metric_class)
    if host is not None:
        df = df.filter(F.col("host") == host)
    return df


def _class_status(total: Column, count: Column,
                  thresholds: dict[str, float] = CLASS_ALERT_THRESHOLDS) -> Column:
    over = None
    for cls, limit in thresholds.items():
        term = (F.col("metric_class") == cls) & _exceeds(total, count, limit)
        over = term if over is None else (over | term)
    return F.when(over, F.lit("alert")).otherwise(F.lit("ok"))


def _class_summary(df: DataFrame) -> DataFrame:
    return (df.groupBy("host", "metric_class")
            .agg(F.count(F.lit(1)).alias("samples"),
                 exact_sum("value").alias("_t"),
                 F.min("value").alias("_min"),
                 F.max("value").alias("_max")))


def fleet_health(samples: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per (host, class) over 24 h: rounded avg, min, max, count and alert status."""
    agg = _class_summary(_window(samples, as_of, DAY))
    return (agg.select(
        "host", "metric_class",
        round2_mean(F.col("_t"), F.col("samples")).alias("avg_value"),
        round2("_min").alias("min_value"),
        round2("_max").alias("max_value"),
        F.col("samples").cast("long").alias("samples"),
        _class_status(F.col("_t"), F.col("samples")).alias("status"))
        .orderBy("host", "metric_class"))


def host_daily_health(samples: DataFrame, host: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """One host's 24 h per class: rounded avg, min, max and alert status."""
    agg = _class_summary(_window(samples, as_of, DAY, host=host))
    return (agg.select(
        "host", "metric_class",
        round2_mean(F.col("_t"), F.col("samples")).alias("avg_value"),
        round2("_min").alias("min_value"),
        round2("_max").alias("max_value"),
        _class_status(F.col("_t"), F.col("samples")).alias("status"))
        .orderBy("metric_class"))


def _cpu_moments(df: DataFrame) -> DataFrame:
    return (df.groupBy("host")
            .agg(F.count(F.lit(1)).alias("samples"),
                 exact_sum("value").alias("_t"),
                 sum_of_squares("value").alias("_q"),
                 F.avg("value").alias("_avg"), F.stddev_samp("value").alias("_sd"),
                 F.min("value").alias("_min"),
                 F.max("value").alias("_max")))


def _deviation() -> Column:
    exact = stddev_round2(F.col("samples"), F.col("_t.scaled"), F.col("_q"))
    return F.when(F.col("_t.extreme") == 0, exact).otherwise(F.round(F.coalesce("_sd", F.lit(0.0)), 2))


def cpu_stats_by_host(samples: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per host over 24 h: rounded cpu avg, min, max, sample standard deviation, count."""
    m = _cpu_moments(_window(samples, as_of, DAY, "cpu"))
    return (m.select(
        "host",
        round2_mean(F.col("_t"), F.col("samples")).alias("avg_cpu"),
        round2("_min").alias("min_cpu"),
        round2("_max").alias("max_cpu"),
        _deviation().alias("stddev_cpu"),
        F.col("samples").cast("long").alias("samples"))
        .orderBy(F.desc("avg_cpu"), "host"))


def cpu_comparison(samples: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per host over 24 h: unrounded cpu average and rounded standard deviation."""
    m = _cpu_moments(_window(samples, as_of, DAY, "cpu"))
    return (m.select(
        "host",
        F.col("_avg").alias("avg_cpu"),
        _deviation().alias("stddev_cpu"))
        .orderBy(F.desc("avg_cpu"), "host"))


def cpu_peaks(samples: DataFrame, threshold: float = 80, limit: int | None = 30) -> DataFrame:
    """Newest cpu samples above ``threshold``, any time (a top-k, not a full sort)."""
    peaks = (samples.filter((F.col("metric_class") == "cpu") & (F.col("value") > threshold))
             .select("host", "itemid", "item_name", "clock", "ns", "ts", "value")
             .orderBy(F.desc("clock"), F.desc("itemid"), F.desc("ns")))
    return peaks.limit(limit) if limit is not None else peaks


def recent_cpu_peaks(samples: DataFrame, threshold: float = 80, limit: int | None = 20) -> DataFrame:
    """The twenty newest cpu samples above 80, any time."""
    return cpu_peaks(samples, threshold, limit)


def disk_usage(samples: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per (host, disk item name) over 24 h: rounded avg and max, status by the maximum."""
    agg = (_window(samples, as_of, DAY, "disk")
           .groupBy("host", "item_name")
           .agg(F.count(F.lit(1)).alias("_n"), exact_sum("value").alias("_t"),
                F.max("value").alias("_max")))
    return (agg.select(
        "host", "item_name",
        round2_mean(F.col("_t"), F.col("_n")).alias("avg_value"),
        round2("_max").alias("max_value"),
        disk_status("_max").alias("status"))
        .orderBy(F.desc("max_value"), "host", "item_name"))


def _endpoints(df: DataFrame) -> DataFrame:
    order = clock_item_key("clock", "itemid", "ns")
    return (df.groupBy("host")
            .agg(F.min_by("value", order).alias("_first"),
                 F.max_by("value", order).alias("_last")))


def cpu_trend(samples: DataFrame, as_of: int = DEFAULT_AS_OF, hours: float = 6) -> DataFrame:
    """Per host: first and last cpu value in the window, difference and trend label."""
    e = _endpoints(_window(samples, as_of, int(HOUR * hours), "cpu"))
    return (e.select(
        "host",
        round2("_first").alias("first_cpu"),
        round2("_last").alias("last_cpu"),
        round2_difference("_last", "_first").alias("difference"),
        trend_label("_first", "_last").alias("trend"))
        .orderBy(F.desc("difference"), "host"))


def cpu_growth_alert(samples: DataFrame, host: str | None = None, as_of: int = DEFAULT_AS_OF,
                     hours: float = 4, factor: float = 1.5) -> DataFrame:
    """Hosts whose last cpu value in the window exceeds ``factor`` times the first."""
    e = _endpoints(_window(samples, as_of, int(HOUR * hours), "cpu", host))
    return (e.filter(F.col("_last") > F.col("_first") * F.lit(float(factor)))
            .select("host", F.col("_first").alias("first_cpu"), F.col("_last").alias("last_cpu"),
                    F.concat(F.lit(GROWTH_PREFIX), shortest_text("_first"), F.lit("% to "),
                             shortest_text("_last"), F.lit("%")).alias("message")))


def host_load_comparison(samples: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per host over 24 h: per class, sum of values / distinct clocks, 0 when absent.

    Two items sampled at one clock count once in the divisor. The clock
    level is aggregated first, so the divisor is a plain count.
    """
    w = _window(samples, as_of, DAY)
    per_clock = (w.groupBy("host", "metric_class", "clock")
                 .agg(exact_sum("value").alias("_t")))
    per_class = (per_clock.groupBy("host", "metric_class")
                 .agg(F.struct(F.sum("_t.scaled").alias("scaled"), F.sum("_t.extreme").alias("extreme")).alias("_t"),
                      F.count(F.lit(1)).alias("_n")))
    figures = []
    for cls in ("cpu", "memory", "disk"):
        sel = F.col("metric_class") == cls
        figures.append(F.coalesce(
            round2_mean(F.max(F.when(sel, F.col("_t"))), F.max(F.when(sel, F.col("_n")))),
            F.lit(0.0)).alias(cls))
    return (per_class.groupBy("host").agg(*figures)
            .orderBy(F.desc("cpu"), "host"))


def cpu_timeline(samples: DataFrame, host: str, as_of: int = DEFAULT_AS_OF, hours: float = 12,
                 limit: int | None = 720) -> DataFrame:
    """One host's cpu samples in the window, oldest first; the cap keeps the oldest."""
    rows = (_window(samples, as_of, int(HOUR * hours), "cpu", host)
            .select("clock", "ns", "itemid", "ts", "value", "item_name")
            .orderBy("clock", "itemid", "ns"))
    return rows.limit(limit) if limit is not None else rows


def cpu_latest_timeline(samples: DataFrame, host: str, as_of: int = DEFAULT_AS_OF,
                        hours: float = 1, limit: int | None = 60) -> DataFrame:
    """One host's cpu samples in the window, newest first; the cap keeps the newest."""
    rows = (_window(samples, as_of, int(HOUR * hours), "cpu", host)
            .select("clock", "ns", "itemid", "ts", "value")
            .orderBy(F.desc("clock"), F.desc("itemid"), F.desc("ns")))
    return rows.limit(limit) if limit is not None else rows


def sustained_cpu_alert(samples: DataFrame, as_of: int = DEFAULT_AS_OF, hours: float = 1,
                        threshold: float = 70, min_samples: int = 30) -> DataFrame:
    """Hosts whose cpu average over the window exceeds ``threshold`` with more than
    ``min_samples`` samples (all samples count, not only high ones)."""
    agg = (_window(samples, as_of, int(HOUR * hours), "cpu")
           .groupBy("host")
           .agg(F.count(F.lit(1)).alias("samples"), exact_sum("value").alias("_t")))
    return (agg.filter(_exceeds(F.col("_t"), F.col("samples"), threshold)
                       & (F.col("samples") > min_samples))
            .select("host", round2_mean(F.col("_t"), F.col("samples")).alias("avg_cpu"),
                    F.lit(SUSTAINED_CPU_TEXT).alias("alert"),
                    F.col("samples").cast("long").alias("samples")))


def executive_summary(samples: DataFrame, raw: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """One record: hosts and samples in 24 h, all-time cpu peaks and critical-disk hosts.

    ``samples`` are classified samples (no day limit); ``raw`` is both sample
    tables unioned (see :func:`vigil.operators.samples.raw_samples`). Each
    side is one global aggregate; the two one-row results are stacked and
    folded into one row, so no join is needed.
    """
    in_window = after("clock", as_of, DAY)
    classified = samples.agg(
        F.count_distinct(F.when(in_window, F.col("hostid"))).alias("hosts_24h"),
        F.lit(None).cast("long").alias("samples_24h"),
        F.count_if((F.col("metric_class") == "cpu") & (F.col("value") > 80)).alias("cpu_peaks"),
        F.count_distinct(F.when((F.col("metric_class") == "disk") & (F.col("value") > 85),
                                F.col("hostid"))).alias("critical_disk_hosts"))
    recent = (raw.filter(in_window).select("itemid", "clock", "ns").distinct()
              .agg(F.lit(None).cast("long").alias("hosts_24h"),
                   F.count(F.lit(1)).alias("samples_24h"),
                   F.lit(None).cast("long").alias("cpu_peaks"),
                   F.lit(None).cast("long").alias("critical_disk_hosts")))
    cols = ["hosts_24h", "samples_24h", "cpu_peaks", "critical_disk_hosts"]
    return (classified.unionByName(recent)
            .agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in cols])
            .withColumn("report_time", F.timestamp_seconds(F.lit(int(as_of)))))


def cpu_load_distribution(samples: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per (host, load band) over 24 h: the count of cpu samples."""
    return (_window(samples, as_of, DAY, "cpu")
            .groupBy("host", cpu_load_band("value").alias("band"))
            .agg(F.count(F.lit(1)).alias("samples"))
            .orderBy("host", "band"))


def host_cpu_summary(samples: DataFrame, host: str) -> DataFrame:
    """One host's cpu average (unrounded), minimum, maximum and count over all time."""
    return (samples.filter((F.col("host") == host) & (F.col("metric_class") == "cpu"))
            .groupBy("host")
            .agg(F.avg("value").alias("avg_cpu"), F.min("value").alias("min_cpu"),
                 F.max("value").alias("max_cpu"), F.count(F.lit(1)).alias("samples")))


def daily_figures(trends: DataFrame, stored: DataFrame, items: DataFrame) -> DataFrame:
    """Per host, class, units and UTC day: figures over all samples from their hourly trends, and how many are still stored.

    ``items`` names host, metric_class and units of each itemid.
    """
    daily = trends.groupBy("itemid", utc_day("hour").alias("day")).agg(
        F.sum("num").alias("num"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))
    left = stored.groupBy("itemid", "day").agg(F.count(F.lit(1)).alias("left"))
    return (daily.join(left, ["itemid", "day"], "left").join(broadcast_if_small(items), "itemid")
            .groupBy("host", "metric_class", "units", "day")
            .agg(F.sum("num").alias("samples"), (F.sum("total") / F.sum("num")).alias("avg_value"), F.min("low").alias("min_value"),
                 F.max("high").alias("max_value"), F.coalesce(F.sum("left"), F.lit(0)).alias("raw_samples")))


def memory_by_item(samples: DataFrame, limit: int | None = 10) -> DataFrame:
    """Per (host, memory item name), all time: count and unrounded average; first groups by name."""
    rows = (samples.filter(F.col("metric_class") == "memory")
            .groupBy("host", "item_name")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("value").alias("avg_value"))
            .orderBy("host", "item_name"))
    return rows.limit(limit) if limit is not None else rows
