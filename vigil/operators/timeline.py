"""Questions about an item's samples in order of time: the newest before a moment, and gaps between them.

No item's history is ever sorted in one task. Samples are ordered within
an hour of an item; what leads from one hour to another comes from one summary row per item and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.exact import order_key
from vigil.functions.timeutil import DAY, HOUR, epoch_ts
from vigil.operators.joins import broadcast_if_small

# Place of a moment among the samples of its own clock and ns: behind them.
_MOMENT = 9


def newest_before(moments: DataFrame, samples: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """As-of join: ``moments`` with ``sample``, the item's newest sample at or before (clock, ns).

    ``samples`` has itemid, clock, ns, tie (0 to 8, the greatest wins between samples of one clock and ns) and
    value. ``sample`` is a struct of clock and value, null if there is none. There is no
    limit to how far back it may lie.
    """
    bucket = F.floor(F.col("clock") / F.lit(bucket_seconds)).alias("bucket")
    asked = moments.select("itemid", "clock", "ns", bucket, F.struct(*moments.columns).alias("moment"))
    items = broadcast_if_small(asked.select("itemid").distinct())
    own = samples.select("itemid", "clock", "ns", "tie", "value", bucket).join(items, "itemid", "left_semi")
    hours = asked.select("itemid", "bucket").distinct()

    # Within the hour: only samples of an hour that is asked about are sorted.
    near = own.join(broadcast_if_small(hours), ["itemid", "bucket"], "left_semi")
    together = near.withColumn("moment", F.lit(None).cast(asked.schema["moment"].dataType)).unionByName(
        asked.select("*", F.lit(_MOMENT).alias("tie"), F.lit(None).cast("double").alias("value")))
    order = Window.partitionBy("itemid", "bucket").orderBy("clock", "ns", "tie").rowsBetween(Window.unboundedPreceding, 0)
    found = together.withColumn("sample", F.last(F.when(F.col("moment").isNull(), F.struct("clock", "value")), True).over(order)).where(
        "moment IS NOT NULL")

    # Before the hour: the newest sample of the last earlier hour that has any.
    key = order_key("clock", "ns", F.col("tie"))
    last = own.groupBy("itemid", "bucket").agg(F.max("clock").alias("clock"), F.max_by("value", key).alias("value")).select(
        "itemid", "bucket", F.struct("clock", "value").alias("sample"))
    earlier = Window.partitionBy("itemid").orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    before = (last.join(hours, ["itemid", "bucket"], "full").withColumn("earlier", F.last("sample", True).over(earlier))
              .select("itemid", "bucket", "earlier"))
    return found.select("itemid", "bucket", "moment", "sample").join(before, ["itemid", "bucket"], "left").select(
        "moment.*", F.coalesce("sample", "earlier").alias("sample"))


def intervals(samples: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Neighbouring distinct clocks of each item: itemid, gap_start, gap_end, gap_seconds."""
    clocks = samples.select("itemid", "clock").distinct().withColumn("bucket", F.floor(F.col("clock") / F.lit(bucket_seconds)))
    order = Window.partitionBy("itemid", "bucket").orderBy("clock")
    inside = clocks.withColumn("gap_start", F.lag("clock").over(order)).where("gap_start IS NOT NULL").select(
        "itemid", "gap_start", F.col("clock").alias("gap_end"))
    ends = clocks.groupBy("itemid", "bucket").agg(F.min("clock").alias("gap_end"), F.max("clock").alias("last"))
    between = ends.withColumn("gap_start", F.lag("last").over(Window.partitionBy("itemid").orderBy("bucket"))).where(
        "gap_start IS NOT NULL").select("itemid", "gap_start", "gap_end")
    return inside.unionByName(between).withColumn("gap_seconds", F.col("gap_end") - F.col("gap_start"))


def usual_intervals(found: DataFrame) -> DataFrame:
    """Median interval of each item (the lower of two middle ones), from how often it has each length.

    An item's different lengths add up to no more than its time, so a year
    of samples has fewer than 8,000 of them.
    """
    lengths = found.groupBy("itemid", "gap_seconds").agg(F.count(F.lit(1)).alias("n"))
    item = Window.partitionBy("itemid")
    upto = item.orderBy("gap_seconds").rowsBetween(Window.unboundedPreceding, 0)
    return (lengths.withColumn("upto", F.sum("n").over(upto)).withColumn("all", F.sum("n").over(item))
            .where(F.col("upto") * 2 >= F.col("all")).groupBy("itemid").agg(F.min("gap_seconds").alias("usual_seconds")))


def sample_gaps(samples: DataFrame, factor: float = 1.5) -> DataFrame:
    """Intervals longer than ``factor`` times the item's median interval: polls that were missed."""
    found = intervals(samples)
    return (found.join(broadcast_if_small(usual_intervals(found)), "itemid")
            .where(F.col("gap_seconds") > F.lit(float(factor)) * F.col("usual_seconds"))
            .select("itemid", "gap_start", "gap_end", "gap_seconds", "usual_seconds"))


def unusual_hours(samples: DataFrame, days: int = 28, min_days: int = 3, factor: float = 1.5) -> DataFrame:
    """Hours in which an item ran above ``factor`` times its median for that time of day, over up to ``days`` earlier days.

    ``samples`` are classified samples. An item has one row per day at each time of day.
    """
    start = (F.col("clock") - F.pmod("clock", F.lit(HOUR))).alias("start")
    hourly = samples.groupBy("itemid", "host", "item_name", "metric_class", start).agg(F.avg("value").alias("avg_value"))
    earlier = Window.partitionBy("itemid", F.pmod("start", F.lit(DAY))).orderBy("start").rangeBetween(-DAY * days, -DAY)
    judged = hourly.withColumn("_earlier", F.sort_array(F.collect_list("avg_value").over(earlier)))
    return (judged.withColumn("earlier_hours", F.size("_earlier").cast("long"))
            .withColumn("usual_value", F.get("_earlier", F.floor((F.col("earlier_hours") - 1) / 2).cast("int")))
            .where((F.col("earlier_hours") >= min_days) & (F.col("avg_value") > F.lit(float(factor)) * F.col("usual_value")))
            .select("itemid", "host", "item_name", "metric_class", epoch_ts("start").alias("hour"), "avg_value", "usual_value", "earlier_hours"))


def problem_context(event_log: DataFrame, trigger_functions: DataFrame, host_items: DataFrame, hosts: DataFrame,
                    samples: DataFrame) -> DataFrame:
    """For every problem event, the value that each item of its trigger had at that moment.

    ``samples`` are both sample tables in one shape (see :func:`vigil.operators.samples.raw_samples`).
    """
    problems = event_log.where("source = 0 AND object = 0 AND value = 1").select(
        "eventid", F.col("objectid").alias("triggerid"), "clock", "ns", "severity").dropDuplicates(["eventid"])
    uses = trigger_functions.select("triggerid", "itemid").distinct()
    ranked = samples.withColumn("tie", (F.col("value_kind") == "uint").cast("int"))
    found = newest_before(problems.join(broadcast_if_small(uses), "triggerid"), ranked)
    names = host_items.select("itemid", "hostid", F.col("name").alias("item_name")).join(hosts.select("hostid", "host"), "hostid", "left")
    return found.join(broadcast_if_small(names), "itemid", "left").select(
        "eventid", "triggerid", "itemid", "host", "item_name", "clock", "severity",
        F.col("sample.clock").alias("sample_clock"), F.col("sample.value").alias("value"))
