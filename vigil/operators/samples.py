"""Classified samples: the input of every cpu, memory and disk report.

A sample row of ``history`` (floats) or ``history_uint`` (unsigned 64-bit)
is kept when its item is enabled and plain (status 0, flags 0), its name
classifies it as cpu, memory or disk, and its host is an addressed real host.

Plan shape: the clock window is pushed into both Parquet scans; the two
tables are unioned; the item dimension (items joined to hosts, small next to
the samples) is broadcast after a row-count check, so the sample side is
never shuffled for a join. Each table first drops the samples of other
items map-side (a semi-join to the broadcast item keys), then removes
repeated rows with a hash aggregate keyed by its own four fixed-width
columns, which spreads a hot item's rows across all partitions by clock.
Host and item attributes are attached after that shuffle, map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil import DEFAULT_AS_OF
from vigil.functions.classify import DEFAULT_CLASS_KEYWORDS, metric_class
from vigil.functions.timeutil import DAY, epoch_ts, utc_day
from vigil.operators.extracts import addressed_hosts
from vigil.operators.joins import broadcast_if_small

SAMPLE_KEY = ["itemid", "clock", "ns", "value_kind"]

CLASSIFIED_COLUMNS = [
    "hostid", "host", "itemid", "item_name", "key_", "units", "value_type", "metric_class",
    "value_kind", "clock", "ns", "ts", "value", "value_uint",
]


def classified_items(host_items: DataFrame, hosts: DataFrame, interface: DataFrame,
                     keywords=DEFAULT_CLASS_KEYWORDS) -> DataFrame:
    """Enabled plain items of addressed real hosts that classify as cpu, memory or disk."""
    items = (host_items.filter((F.col("status") == 0) & (F.col("flags") == 0))
             .select("itemid", "hostid", F.col("name").alias("item_name"), "key_",
                     F.coalesce("units", F.lit("")).alias("units"), "value_type",
                     metric_class("name", keywords).alias("metric_class"))
             .filter(F.col("metric_class").isNotNull()))
    h = addressed_hosts(hosts, interface).select("hostid", "host")
    return items.join(h, "hostid")


def raw_samples(history: DataFrame, history_uint: DataFrame) -> DataFrame:
    """Both sample tables in one shape: value as double, exact uint value, value_kind."""
    floats = history.select(
        "itemid", "clock", "ns", F.col("value").alias("value"),
        F.lit(None).cast("decimal(20,0)").alias("value_uint"), F.lit("float").alias("value_kind"))
    uints = history_uint.select(
        "itemid", "clock", "ns", F.col("value").cast("double").alias("value"),
        F.col("value").alias("value_uint"), F.lit("uint").alias("value_kind"))
    return floats.unionByName(uints)


def classify_samples(samples: DataFrame, items: DataFrame) -> DataFrame:
    """Attach host and item attributes to samples of classified items (map-side join)."""
    return (samples.join(broadcast_if_small(items), "itemid")
            .withColumn("ts", epoch_ts("clock"))
            .select(*CLASSIFIED_COLUMNS))


def samples_by_class(history: DataFrame, history_uint: DataFrame, host_items: DataFrame,
                     hosts: DataFrame, interface: DataFrame, as_of: int = DEFAULT_AS_OF,
                     days: int | None = 1, keywords=DEFAULT_CLASS_KEYWORDS,
                     items_where: Column | None = None) -> DataFrame:
    """All cpu, memory and disk samples with clock > as_of - 86400*days (None: all time).

    One row per distinct (itemid, clock, ns, value_kind); repeated rows count once.
    ``items_where`` restricts the item dimension (for example to one class or
    one host) before it meets the samples, so a report that needs a slice
    prunes the other samples map-side, ahead of the dedup shuffle.
    """
    items = classified_items(host_items, hosts, interface, keywords)
    if items_where is not None:
        items = items.filter(items_where)
    dim = broadcast_if_small(items)
    keys = dim.select("itemid")

    def distinct_rows(table: DataFrame) -> DataFrame:
        rows = table.select("itemid", "clock", "ns", "value")
        if days is not None:
            rows = rows.filter(F.col("clock") > F.lit(int(as_of - DAY * days)))
        return rows.join(keys, "itemid", "left_semi").distinct()

    samples = raw_samples(distinct_rows(history), distinct_rows(history_uint))
    return (samples.join(dim, "itemid")
            .withColumn("ts", epoch_ts("clock"))
            .select(*CLASSIFIED_COLUMNS))


def stored_samples(classified: DataFrame) -> DataFrame:
    """Reduce classified samples to the stored key (itemid, clock): the greatest ns wins.

    Ties on ns go to the uint row. The winner is picked with ``max_by`` over
    a long rank, a hash aggregate that combines partially before the
    shuffle. Adds ``day`` (UTC date of clock).
    """
    rank = (F.col("ns").cast("long") * 2
            + F.when(F.col("value_kind") == "uint", 1).otherwise(0)).alias("_r")
    # item attributes depend on itemid only, so grouping by them keeps the
    # groups and leaves fixed-width buffers for a hash aggregate
    attrs = ["hostid", "host", "item_name", "units", "metric_class"]
    best = (classified.withColumn("_r", rank)
            .groupBy("itemid", "clock", *attrs)
            .agg(F.max("_r").alias("_r"), F.max_by("value", "_r").alias("value"),
                 F.max_by("value_uint", "_r").alias("value_uint")))
    return best.select(
        "itemid", "clock", *attrs,
        F.when(F.col("_r") % 2 == 1, F.lit("uint")).otherwise(F.lit("float")).alias("value_kind"),
        "value", "value_uint", epoch_ts("clock").alias("ts"),
        F.floor(F.col("_r") / 2).cast("int").alias("ns"),
        utc_day("clock").alias("day"))
