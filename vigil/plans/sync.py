"""Graph refresh, bulk inventory load and sample loads as stored-table jobs.

Each step is one upsert or edge merge on a :class:`GraphStore`, which shows
an edge once both its ends are there; a
replay with the same inputs leaves every table as it was, apart from the
hosts' sync stamp.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil import DEFAULT_AS_OF
from vigil.functions.timeutil import HOUR, WEEK, utc_day
from vigil.operators import graph as G
from vigil.operators.extracts import trigger_hosts
from vigil.operators.samples import samples_by_class
from vigil.plans.store import EDGE_TABLES, NODE_LABELS, GraphStore
from vigil.sources.reader import Sources


def sync_hosts(store: GraphStore, src: Sources, as_of: int) -> None:
    store.upsert("host", G.graph_host_rows(src.hosts, src.interface, as_of), G.HOST_COLUMNS)


def sync_tags(store: GraphStore, src: Sources) -> None:
    edges = G.graph_tag_edges(src.hosts, src.host_tag, store.table("host"))
    store.upsert("tag", edges.select("tag", "value").distinct(), [])
    store.merge_edges("has_tag", edges)


def sync_groups(store: GraphStore, src: Sources) -> None:
    store.upsert("group", G.group_nodes(src.hstgrp))
    store.merge_edges("member_of", G.membership_edges(src.hosts_groups))


def sync_interfaces(store: GraphStore, src: Sources) -> None:
    nodes = G.interface_nodes(src.interface)
    store.upsert("interface", nodes.drop("hostid"))
    store.merge_edges("has_interface", nodes.select("hostid", "interfaceid"))


def sync_templates(store: GraphStore, src: Sources) -> None:
    nodes, links = G.template_nodes_and_links(src.hosts)
    store.upsert("template", nodes)
    store.merge_edges("uses_template", links)


def sync_items(store: GraphStore, src: Sources) -> None:
    nodes = G.item_nodes(src.host_items)
    store.upsert("item", nodes.drop("hostid"))
    store.merge_edges("has_item", nodes.select("hostid", "itemid"))


def sync_triggers(store: GraphStore, src: Sources) -> None:
    reached = trigger_hosts(src.triggers, src.trigger_functions, src.host_items, src.hosts).persist()
    try:
        store.upsert("trigger", reached.dropDuplicates(["triggerid"]).select("triggerid", "description", "priority", "value"))
        store.merge_edges("has_trigger", reached)
    finally:
        reached.unpersist()


def sync_inventory(store: GraphStore, src: Sources, as_of: int) -> None:
    """Hosts and all that belongs to them. The tables do not depend on each other, so they are written side by side."""
    sync_hosts(store, src, as_of)
    steps = (sync_tags, sync_groups, sync_interfaces, sync_templates, sync_items, sync_triggers)
    with ThreadPoolExecutor(len(steps)) as pool:
        for done in [pool.submit(step, store, src) for step in steps]:
            done.result()


def sync_events(store: GraphStore, events: DataFrame) -> None:
    """Upsert event nodes (clock, ts, value, severity, triggerid) and their raised edges."""
    store.upsert("event", events, ["triggerid", "clock", "ts", "value", "severity"])
    store.merge_edges("raised", events.select("triggerid", "eventid"))


def sync_problems(store: GraphStore, problems: DataFrame) -> None:
    """Overlay problems on event nodes: name, severity, clock, ts and active; value is kept."""
    store.upsert("event", problems, ["triggerid", "clock", "ts", "severity", "name", "active"])
    store.merge_edges("raised", problems.select("triggerid", "eventid"))


def sync_latest_samples(store: GraphStore, src: Sources, as_of: int,
                        limit: int | None = 1000) -> None:
    """Upsert the newest recent sample of each item, of the ``limit`` lowest item ids per table (None: all)."""
    rows = G.latest_sample_nodes(src.history, src.history_uint, as_of, limit=limit)
    store.upsert("sample", rows, ["ns", "sample_key", "value", "value_uint", "value_kind", "ts"])


def load_host_samples(store: GraphStore, classified: DataFrame) -> None:
    """Upsert classified samples into the day-partitioned sample table (touched days only)."""
    rows = G.host_sample_nodes(classified)
    store.upsert("sample", rows,
                 ["ns", "sample_key", "hostid", "host", "item_name", "units", "metric_class",
                  "value_kind", "value", "value_uint", "ts"])


def graph_sync(store: GraphStore, src: Sources, as_of: int = DEFAULT_AS_OF,
               since: int | None = None, with_samples: bool = False,
               event_limit: int | None = 2000, sample_limit: int | None = 1000) -> DataFrame:
    """One full refresh of the topology graph; returns the Host node table.

    ``event_limit`` and ``sample_limit`` (items per sample table) may be None for no limit.
    """
    since = as_of - WEEK if since is None else since
    sync_inventory(store, src, as_of)
    sync_events(store, G.event_nodes(src.event_log, since, event_limit))
    sync_problems(store, G.problem_overlay_rows(src.problem))
    if with_samples:
        sync_latest_samples(store, src, as_of, sample_limit)
    return store.table("host").drop("tags")


def refresh_cycle(store: GraphStore, src: Sources, cycle: int, since: int, latest: int | None) -> None:
    """Bring an existing graph up to date with all events after ``since`` and all problems, up to ``latest``.

    Stored events are recognised by their id, not by a time up to which everything
    was read, so an event that arrives late is not missed. Only rows that are new or changed are written,
    apart from hosts, which carry the time of the cycle.
    """
    store = GraphStore(store.spark, store.root, only_changes=True)
    sync_inventory(store, src, cycle)
    seen = F.lit(True) if latest is None else F.col("clock") <= latest
    ingested = store.table("event").where("value IS NOT NULL").select("eventid")
    sync_events(store, G.event_nodes(src.event_log.where(seen), since, None).join(ingested, "eventid", "left_anti"))
    sync_problems(store, G.problem_overlay_rows(src.problem.where(seen)))


def clean_up(store: GraphStore, src: Sources, as_of: int) -> DataFrame:
    """Refresh a stored graph, then take back every node and edge that the refresh did not write again.

    Event nodes are history and stay; an edge from a trigger to an event goes with the trigger only.
    Returns (kind, type, kept, removed) for each type of node and edge. A run that was cut off
    is completed by the next one.
    """
    confirmed = GraphStore(store.spark, store.root, since=time.time_ns())
    graph_sync(confirmed, src, as_of)

    def sweep(table: str) -> DataFrame:
        stored = store.table(table)
        if table == "raised":
            stale = stored.join(confirmed.table("trigger"), "triggerid", "left_anti")
        else:
            key = list(_key(table)) if table in NODE_LABELS else stored.columns
            stale = stored.join(confirmed.table(table).select(*key), key, "left_anti")
        return store.remove(table, stale)

    # Edges go first, as they no longer show without their nodes.
    nodes = [t for t in NODE_LABELS if t not in ("event", "sample")]
    with ThreadPoolExecutor(len(EDGE_TABLES)) as pool:
        removed = [*pool.map(sweep, EDGE_TABLES), *pool.map(sweep, nodes)]

    def count(table: str, rows: DataFrame, of: str) -> DataFrame:
        n = F.count(F.lit(1))
        return rows.agg(*[(n if c == of else F.lit(0).cast("long")).alias(c) for c in ("kept", "removed")]).select(
            F.lit("node" if table in NODE_LABELS else "edge").alias("kind"), F.lit(NODE_LABELS.get(table, table)).alias("type"),
            "kept", "removed")

    tables = [*EDGE_TABLES, *nodes]
    counts = [count(t, store.table(t), "kept") for t in tables] + [count(t, gone, "removed") for t, gone in zip(tables, removed)]
    return reduce(DataFrame.unionByName, counts).groupBy("kind", "type").agg(
        F.sum("kept").alias("kept"), F.sum("removed").alias("removed"))


def event_counts(store: GraphStore) -> tuple[int, int, int]:
    """Stored event nodes, those with an open or recent problem, and edges from triggers to events."""
    nodes, active = store.table("event").agg(F.count(F.lit(1)), F.count_if("active")).first()
    return nodes, active, store.table("raised").count()


def bulk_inventory_load(store: GraphStore, src: Sources) -> DataFrame:
    """Bulk load of plain groups, real hosts, memberships, interfaces and tag maps."""
    store.upsert("group", G.bulk_group_rows(src.hstgrp))
    store.upsert("host", G.bulk_host_rows(src.hosts), ["host", "name", "status"])
    store.merge_edges("member_of", G.membership_edges(src.hosts_groups))
    interfaces = G.bulk_interface_rows(src.interface, G.bulk_host_rows(src.hosts))
    store.upsert("interface", interfaces.drop("hostid"))
    store.merge_edges("has_interface", interfaces.select("hostid", "interfaceid"))
    store.upsert("host", G.bulk_tag_maps(src.hosts, src.host_tag), ["tags"])
    return census(store, ["host", "group", "interface"], ["member_of", "has_interface"])


def census(store: GraphStore, nodes: list[str], edges: list[str]) -> DataFrame:
    """(kind, label, total): node counts always present, edge counts only when non-zero."""
    parts = []
    for table in nodes:
        key = [F.col(k) for k in _key(table)]
        parts.append(store.table(table).select(*key).distinct()
                     .agg(F.lit("node").alias("kind"), F.lit(NODE_LABELS[table]).alias("label"),
                          F.count(F.lit(1)).cast("long").alias("total")))
    for table in edges:
        parts.append(store.table(table).distinct()
                     .agg(F.lit("edge").alias("kind"), F.lit(table).alias("label"),
                          F.count(F.lit(1)).cast("long").alias("total"))
                     .filter(F.col("total") > 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key(table: str) -> tuple[str, ...]:
    from vigil.plans.store import NODE_TABLES

    return NODE_TABLES[table].key


def sample_class_load(store: GraphStore, src: Sources, as_of: int = DEFAULT_AS_OF,
                      days: int | None = 1) -> DataFrame:
    """Load recent classified samples into the sample table; report total, classes, hosts."""
    classified = samples_by_class(src.history, src.history_uint, src.host_items, src.hosts,
                                  src.interface, as_of, days)
    load_host_samples(store, classified)
    stored = store.table("sample")
    return stored.agg(F.count(F.lit(1)).cast("long").alias("total"),
                      F.count_distinct("metric_class").cast("long").alias("classes"),
                      F.count_distinct("hostid").cast("long").alias("hosts"))


def roll_up(store: GraphStore, classified: DataFrame, cutoff: int) -> None:
    """Store classified samples and their hourly trends, then drop the samples before ``cutoff``.

    Trends come from all stored samples of the days that ``classified`` touches, so new samples
    of a known hour add to it. Samples that an earlier run has dropped are not stored again.
    """
    dropped = store.horizon("stored_sample")
    new = classified.where(F.lit(True) if dropped is None else F.col("clock") >= dropped)
    new = new.select("itemid", "clock", "ns", "value_kind", "value", "value_uint", utc_day("clock").alias("day"))
    days = [r.day for r in new.select("day").distinct().collect()]
    store.upsert("stored_sample", new)
    store.upsert("trend", store.table("stored_sample", F.col("day").isin(days)).groupBy(
        "itemid", (F.col("clock") - F.pmod("clock", F.lit(HOUR))).alias("hour")).agg(
            F.count(F.lit(1)).alias("num"), F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high")))
    store.drop_before("stored_sample", cutoff)


def has_trend_edges(store: GraphStore) -> DataFrame:
    """Item -> Trend links: a trend belongs to the Item node of its itemid."""
    return store.table("trend").select("itemid", "hour").join(store.table("item").select("itemid"), "itemid", "left_semi")


def has_sample_edges(store: GraphStore) -> DataFrame:
    """Item -> Sample links: stored samples whose itemid is an Item node."""
    return (store.table("sample").select("itemid", "clock")
            .join(store.table("item").select("itemid"), "itemid", "left_semi"))


def host_sample_edges(store: GraphStore) -> DataFrame:
    """Host -> Sample links: stored samples whose hostid is a Host node."""
    return (store.table("sample").select("hostid", "itemid", "clock")
            .join(store.table("host").select("hostid"), "hostid", "left_semi"))
