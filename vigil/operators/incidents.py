"""Trouble over time: incidents of connected problems, and how long services were down.

Problems and hosts can be few or dominate the event log, so nothing here orders all events of
a host or trigger in one task: neighbours are found within hours, and times are summed
per second before they are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.timeutil import DAY, HOUR
from vigil.operators.joins import broadcast_if_small
from vigil.operators.timeline import intervals, newest_before


def trigger_log(event_log: DataFrame) -> DataFrame:
    """Each event of a trigger once: eventid, triggerid, clock, ns, value, severity, name."""
    return event_log.where("source = 0 AND object = 0").select(
        "eventid", F.col("objectid").alias("triggerid"), "clock", "ns", "value", "severity", "name").dropDuplicates(["eventid"])


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: node, group.

    Every node takes the smallest group among its neighbours and then that
    group's own group, so chains shrink by half or more in each turn.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")).checkpoint()
    while True:
        near = both.join(groups.select(F.col("node").alias("b"), "group"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        step = groups.join(near, "node").select("node", "group", F.least("group", "near").alias("next"))
        above = groups.select(F.col("node").alias("next"), F.col("group").alias("above"))
        moved = step.join(above, "next", "left").select("node", F.col("group").alias("old"), F.least("next", "above").alias("group")).checkpoint()
        groups = moved.select("node", "group")
        if moved.where("old != group").isEmpty():
            return groups


def incidents(event_log: DataFrame, reach: DataFrame, gap: int = 300) -> DataFrame:
    """Problems that struck connected hosts close together, one row per incident.

    Two problems are linked if they share a host and are at most ``gap`` seconds apart. On one host, an unbroken
    chain of problems is a spell; problems of triggers on several hosts connect spells. ``reach`` holds the
    (triggerid, hostid) pairs.
    """
    problems = trigger_log(event_log).where("value = 1").join(
        broadcast_if_small(reach.select("triggerid", "hostid").distinct()), "triggerid").checkpoint()
    struck = problems.select(F.col("hostid").alias("itemid"), "clock").distinct()
    # A spell begins where the problem before it is far away.
    near = intervals(struck).where(F.col("gap_seconds") <= gap).select("itemid", F.col("gap_end").alias("clock"))
    begins = struck.join(near, ["itemid", "clock"], "left_anti").withColumns(
        {"ns": F.lit(0), "tie": F.lit(0), "value": F.lit(0.0)})
    spells = newest_before(struck.withColumn("ns", F.lit(0)), begins).select(F.col("itemid").alias("hostid"), "clock", F.col("sample.clock").alias("spell"))
    placed = problems.join(spells, ["hostid", "clock"]).checkpoint()
    # A spell is named by its smallest problem, which then stands for all of them.
    named = placed.groupBy("hostid", "spell").agg(F.min("eventid").alias("first"))
    member = placed.join(named, ["hostid", "spell"]).select("eventid", "first")
    groups = connected(member.select(F.col("eventid").alias("a"), F.col("first").alias("b")))
    order = F.struct("clock", "ns", "eventid")
    return placed.join(groups, F.col("eventid") == F.col("node")).groupBy(F.col("group").alias("incident_id")).agg(
        F.min("clock").alias("start_clock"), F.max("clock").alias("end_clock"), F.min_by("triggerid", order).alias("first_triggerid"),
        F.min_by("name", order).alias("first_name"), F.max("severity").alias("worst_severity"),
        F.count_distinct("eventid").alias("problems"), F.count_distinct("triggerid").alias("triggers"),
        F.count_distinct("hostid").alias("hosts"))


def problem_spans(events: DataFrame, min_severity: int) -> DataFrame:
    """Serious problems with the clock of their trigger's next recovery: triggerid, clock, until (null: still open)."""
    hour = Window.partitionBy("triggerid", "bucket").orderBy("clock", "ns", "eventid").rowsBetween(1, Window.unboundedFollowing)
    recovery = F.when(F.col("value") == 0, F.col("clock"))
    found = events.withColumn("bucket", F.floor(F.col("clock") / HOUR)).withColumn("until", F.first(recovery, True).over(hour))
    later = Window.partitionBy("triggerid").orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    hours = found.groupBy("triggerid", "bucket").agg(F.min(recovery).alias("first")).withColumn("next", F.first("first", True).over(later))
    return found.where((F.col("value") == 1) & (F.col("severity") >= min_severity)).join(hours, ["triggerid", "bucket"]).select(
        "triggerid", "clock", F.coalesce("until", "next").alias("until"))


def _levels(changes: DataFrame, keys: list[str], end: int) -> DataFrame:
    """How many are in trouble after each second with a change, and for how long: keys, clock, level, seconds.

    ``changes`` has one row per second at most, so a group is no longer than the time looked at.
    """
    order = Window.partitionBy(*keys).orderBy("clock")
    return changes.withColumn("level", F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "seconds", F.coalesce(F.lead("clock").over(order), F.lit(end)) - F.col("clock"))


def _changes(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of beginnings and ends per second."""
    moments = F.array(F.struct(F.col("clock"), F.lit(1).alias("change")), F.struct(F.col("until").alias("clock"), F.lit(-1).alias("change")))
    return spans.select(*keys, F.inline(moments)).groupBy(*keys, "clock").agg(F.sum("change").alias("change")).where("change != 0")


def service_outages(event_log: DataFrame, reach: DataFrame, tags: DataFrame, as_of: int, days: int = 30, min_severity: int = 4) -> DataFrame:
    """Per host tag, how long its hosts were in serious trouble in the last ``days`` days, and how many at once.

    ``tags`` holds (hostid, tag, value), ``reach`` the hosts of each trigger.
    """
    begin, end = int(as_of - DAY * days), int(as_of)
    spans = problem_spans(trigger_log(event_log), min_severity).select(
        "triggerid", F.greatest("clock", F.lit(begin)).alias("clock"), F.least("until", F.lit(end)).alias("until")).where("clock < until")
    tagged = broadcast_if_small(tags.select("hostid").distinct())
    hosts = spans.join(broadcast_if_small(reach.select("triggerid", "hostid").distinct().join(tagged, "hostid", "left_semi")), "triggerid")
    # A host's overlapping problems count once: only where its number of problems leaves or reaches 0 does its state change.
    trouble = _levels(_changes(hosts, ["hostid"]), ["hostid"], end).where("level > 0").select(
        "hostid", "clock", (F.col("clock") + F.col("seconds")).alias("until"))
    group = ["tag", "value"]
    levels = _levels(_changes(trouble.join(tags, "hostid"), group), group, end).where("level > 0")
    down = levels.groupBy(*group).agg(F.sum("seconds").alias("outage_seconds"), F.sum(F.col("seconds") * F.col("level")).alias("host_seconds"),
                                      F.max("level").alias("peak_hosts"))
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("outage_seconds", "host_seconds", "peak_hosts")]
    return tags.groupBy(*group).agg(F.count_distinct("hostid").alias("hosts")).join(down, group, "left").select(
        *group, "hosts", *figures, (1 - F.coalesce("host_seconds", F.lit(0)) / (F.col("hosts") * float(DAY * days))).alias("availability"))
