"""Capacity alerts as intervals that late samples can split, join or move.

Samples are judged within an hour of an item. Each hour leaves one summary row: when it
begins, how many of its samples are calm, and its runs of bad ones.
Whole alerts are put together from these rows, so a late sample changes
one row, and no item's history is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.timeutil import HOUR
from vigil.operators.timeline import newest_before

CPU_LIMIT, DISK_LIMIT, LEAST_FREE = 80, 85, 30
CPU_SECONDS = 600


def excess(value_is: str = "used") -> Column:
    """How far a percent sample is past the limit of its class; a bad one is above 0."""
    if value_is not in ("used", "free"):
        raise ValueError("value_is must be 'used' or 'free'")
    free = F.lit(100) - F.col("value") if value_is == "used" else F.col("value")
    return (F.when(F.col("metric_class") == "cpu", F.col("value") - CPU_LIMIT)
            .when(F.col("metric_class") == "disk", F.col("value") - DISK_LIMIT)
            .when(F.col("metric_class") == "memory", F.lit(LEAST_FREE) - free))


def hour_of(clock: str = "clock") -> Column:
    return F.floor(F.col(clock) / F.lit(HOUR))


def alert_hours(samples: DataFrame) -> DataFrame:
    """Summary of each hour of an item: itemid, bucket, first_clock, calm, runs.

    ``samples`` has itemid, clock, ns, tie, value and excess, each sample once. A run knows how
    many calm samples the hour has before it, and the clock of the sample behind it, if that is in the same hour.
    """
    hour = Window.partitionBy("itemid", "bucket")
    order = hour.orderBy("clock", "ns", "tie")
    calm = F.coalesce(F.col("excess") <= 0, F.lit(True)).cast("int")
    judged = (samples.withColumn("bucket", hour_of()).withColumn("_calm", calm)
              .withColumn("before", F.sum("_calm").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("next", F.lead("clock").over(order)).withColumn("last", F.lead("clock").over(order).isNull()))
    # A calm sample closes the run before it; each piece has the calm samples up to it in common.
    pieces = judged.groupBy("itemid", "bucket", "before").agg(
        F.min("clock").alias("first_clock"), F.sum("_calm").alias("calm"), F.count_if(F.col("_calm") == 0).alias("bad"), F.struct(
            F.col("before"), F.min(F.when(F.col("_calm") == 0, F.struct("clock", "ns"))).alias("start"),
            F.max(F.when(F.col("_calm") == 0, F.col("clock"))).alias("end_clock"),
            F.when(~F.bool_or("last"), F.max("next")).alias("next_clock"),
            F.max(F.when(F.col("_calm") == 0, F.struct("excess", "value"))).alias("worst")).alias("run"))
    return pieces.groupBy("itemid", "bucket").agg(
        F.min("first_clock").alias("first_clock"), F.sum("calm").alias("calm"),
        F.collect_list(F.when(F.col("bad") > 0, F.col("run"))).alias("runs"))


def alerts(hours: DataFrame, samples: DataFrame, items: DataFrame) -> DataFrame:
    """Whole alerts from the summaries of :func:`alert_hours`, with the moments they were raised and cleared.

    A cpu alert is raised by its first sample more than ten minutes after its start, and there is none if it
    ends before; it is looked up in ``samples``. Other alerts are raised at once. ``items`` names host, item
    and class.
    """
    order = Window.partitionBy("itemid").orderBy("bucket")
    # A run that begins an hour goes on from the last hour with a calm sample.
    linked = hours.withColumn("following", F.lead("first_clock").over(order)).withColumn("anchor", F.max(F.when(
        F.col("calm") > 0, F.struct("bucket", "calm"))).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    begun = F.col("run.before") > 0
    pieces = linked.select("*", F.explode("runs").alias("run")).select(
        "itemid", "bucket", "run.*", F.coalesce("run.next_clock", "following").alias("cleared"),
        F.when(begun, F.struct("bucket", F.col("run.before").alias("calm"))).otherwise(F.col("anchor")).alias("first"))
    runs = pieces.groupBy("itemid", "first").agg(
        F.min("start").alias("start"), F.max("end_clock").alias("end_clock"), F.max("worst").alias("worst"),
        F.max_by("cleared", "bucket").alias("cleared_clock")).join(items, "itemid").select(
            "itemid", "host", "item_name", "metric_class", F.col("start.clock").alias("start_clock"), F.col("start.ns").alias("start_ns"),
            "end_clock", "cleared_clock", F.col("worst.value").alias("worst"))
    at_once = runs.where("metric_class != 'cpu'").withColumn("raised_clock", F.col("start_clock"))
    lasting = runs.where((F.col("metric_class") == "cpu") & (F.col("end_clock") - F.col("start_clock") > CPU_SECONDS))
    # The first sample after a moment is the newest one before it when time runs backwards.
    reverse = lasting.withColumns({"clock": -(F.col("start_clock") + CPU_SECONDS + 1), "ns": F.lit(0)})
    later = newest_before(reverse, samples.select("itemid", (-F.col("clock")).alias("clock"), F.lit(0).alias("ns"), F.lit(0).alias("tie"), "value"))
    columns = ["itemid", "host", "item_name", "metric_class", "start_clock", "start_ns", "raised_clock", "cleared_clock", "worst"]
    return at_once.select(*columns).unionByName(later.withColumn("raised_clock", -F.col("sample.clock")).select(*columns))
