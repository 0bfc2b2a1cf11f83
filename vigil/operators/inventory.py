"""Inventory and alert analytics: problems per host, group health, template
closure, host profiles, silent items, problem durations, flapping triggers and
host availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil import DEFAULT_AS_OF
from vigil.functions.exact import clock_item_key
from vigil.functions.timeutil import DAY, HOUR, after, utc_day
from vigil.operators.extracts import (
    active_items,
    addressed_hosts,
    host_templates,
    template_links,
    trigger_events,
    trigger_hosts,
)
from vigil.operators.joins import broadcast_if_small
from vigil.operators.reports import _class_status, _class_summary


def trigger_reach(trigger_functions: DataFrame, host_items: DataFrame,
                  hosts: DataFrame) -> DataFrame:
    """Distinct (triggerid, hostid, host) reached through item functions, any status."""
    return (trigger_functions.select("triggerid", "itemid")
            .join(host_items.select("itemid", "hostid"), "itemid")
            .join(hosts.select("hostid", "host"), "hostid")
            .select("triggerid", "hostid", "host")
            .distinct())


def open_trigger_problems(problem: DataFrame) -> DataFrame:
    """Open trigger problems: source 0, object 0, no recovery event."""
    return (problem.filter((F.col("source") == 0) & (F.col("object") == 0)
                           & F.col("r_eventid").isNull())
            .select("eventid", F.col("objectid").alias("triggerid"), "clock", "severity"))


def problems_by_host(problem: DataFrame, trigger_functions: DataFrame, host_items: DataFrame,
                     hosts: DataFrame) -> DataFrame:
    """Open problems per (host, severity): distinct problems and their latest clock."""
    reach = trigger_reach(trigger_functions, host_items, hosts)
    return (open_trigger_problems(problem).join(reach, "triggerid")
            .groupBy("hostid", "host", "severity")
            .agg(F.count_distinct("eventid").alias("problems"),
                 F.max("clock").alias("latest_clock")))


def problem_durations(problem: DataFrame) -> DataFrame:
    """Per trigger: open and resolved kept problems, total and longest resolved duration."""
    p = problem.filter((F.col("source") == 0) & (F.col("object") == 0))
    resolved = F.col("r_clock").isNotNull()
    duration = F.when(resolved, F.col("r_clock") - F.col("clock"))
    return (p.groupBy(F.col("objectid").alias("triggerid"))
            .agg(F.count_if(F.col("r_eventid").isNull()).alias("open"),
                 F.count_if(resolved).alias("resolved"),
                 F.coalesce(F.sum(duration), F.lit(0)).cast("long").alias("total_seconds"),
                 F.max(duration).alias("max_seconds"),
                 F.min("clock").alias("first_clock")))


def group_health(samples: DataFrame, hstgrp: DataFrame, hosts_groups: DataFrame,
                 as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per (group, class) over 24 h: member hosts reporting and member hosts in alert.

    Status per (host, class) is the fleet-health rule; memberships are
    (hostid, groupid) pairs whose group exists, repeated pairs counted once.
    """
    w = samples.filter(after("clock", as_of, DAY))
    status = (_class_summary(w)
              .select("host", "metric_class",
                      _class_status(F.col("_t"), F.col("samples")).alias("status")))
    host_ids = w.select("hostid", "host").distinct()
    members = (hosts_groups.select("hostid", "groupid")
               .join(hstgrp.select("groupid", F.col("name").alias("group_name")), "groupid")
               .distinct())
    per_host = host_ids.join(status, "host")
    return (members.join(per_host, "hostid")
            .groupBy("groupid", "group_name", "metric_class")
            .agg(F.count_distinct("hostid").alias("hosts"),
                 F.count_distinct(F.when(F.col("status") == "alert", F.col("hostid")))
                 .alias("alert_hosts")))


def template_closure(hosts: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every template a host or template inherits, with the smallest link depth.

    Breadth-first over the link table: each level joins the newest frontier
    to the links and removes pairs already reached, so cycles end the walk
    and the first level that reaches a pair is its depth. The links and the new
    pairs of each level are checkpointed to cut lineage; the
    loop runs once per level of template nesting.
    """
    links = template_links(hosts).select("hostid", "templateid").checkpoint()
    reached = (links.filter(F.col("hostid") != F.col("templateid"))
               .withColumn("depth", F.lit(1))
               .checkpoint())
    frontier = reached
    depth = 1
    while max_depth is None or depth < max_depth:
        step = (frontier.select("hostid", F.col("templateid").alias("via"))
                .join(links.select(F.col("hostid").alias("via"), "templateid"), "via")
                .select("hostid", "templateid")
                .filter(F.col("hostid") != F.col("templateid"))
                .distinct()
                .join(reached.select("hostid", "templateid"), ["hostid", "templateid"],
                      "left_anti")
                .withColumn("depth", F.lit(depth + 1))
                .checkpoint())
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
        depth += 1
    names = hosts.select(F.col("hostid").alias("templateid"), F.col("host").alias("template_name"))
    return (reached.join(names, "templateid")
            .select("hostid", "templateid", "template_name", F.col("depth").cast("int")))


def host_profile(hosts: DataFrame, interface: DataFrame, hosts_groups: DataFrame,
                 hstgrp: DataFrame, host_items: DataFrame, triggers: DataFrame,
                 trigger_functions: DataFrame, problem: DataFrame) -> DataFrame:
    """One row per graph host: group and template names, item, trigger and open-problem counts."""
    graph = addressed_hosts(hosts, interface).select("hostid", "host")
    groups = (hosts_groups.select("hostid", "groupid")
              .join(hstgrp.select("groupid", "name"), "groupid")
              .groupBy("hostid").agg(F.array_sort(F.collect_set("name")).alias("group_names")))
    templates = (host_templates(hosts).groupBy("hostid")
                 .agg(F.array_sort(F.collect_set("template_name")).alias("template_names")))
    items = active_items(host_items).groupBy("hostid").agg(F.count(F.lit(1)).alias("items"))
    trig = (trigger_hosts(triggers, trigger_functions, host_items, hosts)
            .groupBy("hostid").agg(F.count_distinct("triggerid").alias("triggers")))
    probs = (problems_by_host(problem, trigger_functions, host_items, hosts)
             .groupBy("hostid").agg(F.sum("problems").alias("open_problems")))
    empty = F.array().cast("array<string>")
    return (graph.join(groups, "hostid", "left").join(templates, "hostid", "left")
            .join(items, "hostid", "left").join(trig, "hostid", "left")
            .join(probs, "hostid", "left")
            .select("hostid", "host",
                    F.coalesce("group_names", empty).alias("group_names"),
                    F.coalesce("template_names", empty).alias("template_names"),
                    F.coalesce("items", F.lit(0)).cast("long").alias("items"),
                    F.coalesce("triggers", F.lit(0)).cast("long").alias("triggers"),
                    F.coalesce("open_problems", F.lit(0)).cast("long").alias("open_problems")))


def silent_items(host_items: DataFrame, hosts: DataFrame, history: DataFrame,
                 history_uint: DataFrame, as_of: int = DEFAULT_AS_OF,
                 stale_seconds: int = 3600) -> DataFrame:
    """Enabled numeric items of monitored hosts with no sample newer than the staleness limit.

    The candidate items are broadcast after a size check; each sample table
    is semi-joined to them map-side and reduced to one max(clock) per item
    with partial aggregation.
    """
    monitored = hosts.filter((F.col("status") == 0) & (F.col("flags") == 0)).select("hostid", "host")
    items = (host_items.filter((F.col("status") == 0) & (F.col("flags") == 0)
                               & F.col("value_type").isin(0, 3))
             .select("itemid", "hostid", "name", "value_type")
             .join(monitored, "hostid"))
    small = broadcast_if_small(items.select("itemid", "value_type"))
    last = (history.select("itemid", "clock").withColumn("value_type", F.lit(0))
            .unionByName(history_uint.select("itemid", "clock").withColumn("value_type", F.lit(3)))
            .join(small, ["itemid", "value_type"], "left_semi")
            .groupBy("itemid", "value_type").agg(F.max("clock").alias("last_clock")))
    return (items.join(last, ["itemid", "value_type"], "left")
            .filter(F.col("last_clock").isNull()
                    | (F.col("last_clock") <= F.lit(int(as_of - stale_seconds))))
            .select("itemid", "hostid", "host", "name", "value_type", "last_clock"))


def reporting_items_approx(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct items with samples, over both sample tables.

    HyperLogLog++ sketches merge per partition, so the shuffle carries one
    sketch per (partition, day); repeated rows do not change a distinct count.
    """
    return (raw.select(utc_day("clock").alias("day"), "itemid")
            .groupBy("day")
            .agg(F.approx_count_distinct("itemid", relative_sd).cast("long").alias("items_approx")))


def trigger_flapping(event_log: DataFrame, min_changes: int = 5) -> DataFrame:
    """Triggers whose state flips at least ``min_changes`` times within a UTC hour.

    Over distinct trigger events (source 0, object 0) of each trigger ordered
    by (clock, eventid), a change is an event whose value (problem 1,
    recovery 0) differs from the trigger's previous event, wherever that
    previous event falls. Changes are counted in the hour of the changing
    event. Ordering happens inside each (trigger, hour); the first event of an
    hour is compared with the last event of the trigger's previous active
    hour through one summary row per hour, so a trigger that floods the log is
    never ordered whole in one task. Returns triggerid, hour, events (in the
    hour) and changes.
    """
    ev = (trigger_events(event_log, None)
          .withColumn("hour", F.col("clock") - F.pmod(F.col("clock"), F.lit(HOUR))))
    within = Window.partitionBy("triggerid", "hour").orderBy("clock", "eventid")
    per_hour = (ev.withColumn("_prev", F.lag("value").over(within))
                .groupBy("triggerid", "hour")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("value")))
                     .alias("_inner"),
                     F.min_by("value", clock_item_key("clock", "eventid", F.lit(0)))
                     .alias("_first"),
                     F.max_by("value", clock_item_key("clock", "eventid", F.lit(0)))
                     .alias("_last")))
    hours = Window.partitionBy("triggerid").orderBy("hour")
    stitched = per_hour.withColumn("_before", F.lag("_last").over(hours))
    changes = F.col("_inner") + (F.col("_before").isNotNull()
                                 & (F.col("_before") != F.col("_first"))).cast("long")
    return (stitched.withColumn("changes", changes)
            .filter(F.col("changes") >= min_changes)
            .select("triggerid", F.timestamp_seconds("hour").alias("hour"),
                    F.col("events").cast("long"), F.col("changes").cast("long")))


# Item keys whose samples report reachability: 1 up, 0 down.
PING_KEYS = ("agent.ping", "icmpping")


def host_availability(host_items: DataFrame, hosts: DataFrame, history_uint: DataFrame,
                      as_of: int = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Per monitored host and ping item: up, down and other samples in the window, and
    availability = up / (up + down).

    Ping items are enabled plain unsigned items keyed ``agent.ping``,
    ``icmpping`` or ``icmpping[...]`` on hosts with status 0 and flags 0.
    Samples are distinct (itemid, clock, ns) with clock > as_of - 3600*hours;
    values other than 0 and 1 count as other. Availability is NULL when the
    window holds no 0 or 1.
    """
    monitored = hosts.filter((F.col("status") == 0) & (F.col("flags") == 0)).select("hostid", "host")
    ping = (F.col("key_").isin(*PING_KEYS) | F.col("key_").startswith("icmpping["))
    items = (host_items.filter((F.col("status") == 0) & (F.col("flags") == 0)
                               & (F.col("value_type") == 3) & ping)
             .select("itemid", "hostid", "key_")
             .join(monitored, "hostid"))
    dim = broadcast_if_small(items)
    samples = (history_uint.select("itemid", "clock", "ns", "value")
               .filter(F.col("clock") > F.lit(int(as_of - HOUR * hours)))
               .join(dim.select("itemid"), "itemid", "left_semi")
               .distinct())
    counts = (samples.join(dim, "itemid")
              .groupBy("hostid", "host", "itemid", "key_")
              .agg(F.count(F.lit(1)).alias("samples"),
                   F.count_if(F.col("value") == 1).alias("up"),
                   F.count_if(F.col("value") == 0).alias("down")))
    valid = F.col("up") + F.col("down")
    return counts.select(
        "hostid", "host", "itemid", "key_", F.col("samples").cast("long"),
        F.col("up").cast("long"), F.col("down").cast("long"),
        (F.col("samples") - valid).cast("long").alias("other"),
        F.when(valid > 0, F.col("up") / valid).alias("availability"))
