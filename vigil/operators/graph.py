"""Node and edge rows of the topology graph, built from the source tables.

These functions only shape batches; :class:`vigil.plans.store.GraphStore`
applies them as upserts and edge merges. ``graph_hosts`` names the host ids
that edges may start from (the Host node keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil import DEFAULT_AS_OF
from vigil.functions.timeutil import epoch_ts
from vigil.operators.extracts import (
    DEFAULT_SINCE,
    active_host_tags,
    active_items,
    host_primary_interfaces,
    host_templates,
    interfaces_normalized,
    latest_per_kind,
    real_hosts,
    trigger_events_since,
)
from vigil.operators.samples import stored_samples

HOST_COLUMNS = ["host", "name", "status", "status_txt", "ip", "dns", "port", "sync"]


def graph_host_rows(hosts: DataFrame, interface: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """One Host row per addressed real host; the highest interfaceid supplies the address."""
    rows = host_primary_interfaces(hosts, interface)
    best = (rows.groupBy("hostid")
            .agg(F.max_by(F.struct("host", "name", "status", "status_txt", "ip", "dns", "port"),
                          F.col("interfaceid")).alias("s")))
    return best.select("hostid", "s.*", F.lit(int(as_of)).cast("long").alias("sync"))


def graph_tag_edges(hosts: DataFrame, host_tag: DataFrame, host_ids: DataFrame) -> DataFrame:
    """Distinct (hostid, tag, value) of monitored hosts' tags, NULL value as ''."""
    return (active_host_tags(hosts, host_tag)
            .join(host_ids.select("hostid"), "hostid", "left_semi")
            .select("hostid", "tag", F.coalesce("value", F.lit("")).alias("value"))
            .distinct())


def group_nodes(hstgrp: DataFrame) -> DataFrame:
    return hstgrp.select("groupid", "name")


def membership_edges(hosts_groups: DataFrame) -> DataFrame:
    """Distinct (hostid, groupid) memberships, skipping NULL and 0 host ids."""
    return (hosts_groups.select("hostid", "groupid")
            .filter(F.col("hostid").isNotNull() & (F.col("hostid") != 0))
            .distinct())


def interface_nodes(interface: DataFrame) -> DataFrame:
    return interfaces_normalized(interface)


def template_nodes_and_links(hosts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Template nodes (templateid, name) and direct (hostid, templateid) links."""
    links = host_templates(hosts)
    nodes = (links.select("templateid", F.col("template_name").alias("name"))
             .dropDuplicates(["templateid"]))
    return nodes, links.select("hostid", "templateid")


def item_nodes(host_items: DataFrame) -> DataFrame:
    """Item nodes for enabled plain items (status is not stored); keeps hostid for edges."""
    return active_items(host_items).select("itemid", "hostid", "name", "key_", "value_type",
                                           "units")


def event_nodes(event_log: DataFrame, since: int | None = DEFAULT_SINCE,
                limit: int | None = 2000) -> DataFrame:
    """Event rows of the capped recent trigger events: eventid, triggerid, clock, ts, value, severity."""
    return (trigger_events_since(event_log, since, limit)
            .select("eventid", "triggerid", "clock", epoch_ts("clock").alias("ts"), "value",
                    "severity"))


def problem_overlay_rows(problem: DataFrame) -> DataFrame:
    """Problem rows for the event nodes: source 0, with active = true."""
    return (problem.filter(F.col("source") == 0)
            .select("eventid", F.col("objectid").alias("triggerid"), "clock",
                    epoch_ts("clock").alias("ts"), "severity", "name",
                    F.lit(True).alias("active")))


def latest_sample_nodes(history: DataFrame, history_uint: DataFrame, as_of: int = DEFAULT_AS_OF,
                        lookback: int | None = 600, limit: int | None = 1000) -> DataFrame:
    """Sample rows keyed 'itemid_clock' from each table's newest recent samples.

    When a float and a uint row share a key the uint row wins.
    """
    floats = (latest_per_kind(history, as_of, lookback, limit)
              .select("itemid", "clock", "ns",
                      F.col("value").cast("decimal(38,4)").cast("double").alias("value"),
                      F.lit(None).cast("decimal(20,0)").alias("value_uint"),
                      F.lit("float").alias("value_kind")))
    uints = (latest_per_kind(history_uint, as_of, lookback, limit)
             .select("itemid", "clock", "ns", F.col("value").cast("double").alias("value"),
                     F.col("value").alias("value_uint"), F.lit("uint").alias("value_kind")))
    both = floats.unionByName(uints)
    rank = F.when(F.col("value_kind") == "uint", 1).otherwise(0)
    best = (both.groupBy("itemid", "clock")
            .agg(F.max_by(F.struct("ns", "value", "value_uint", "value_kind"), rank).alias("s"))
            .select("itemid", "clock", "s.*"))
    return best.select(
        "itemid", "clock", "ns",
        F.concat_ws("_", F.col("itemid").cast("string"), F.col("clock").cast("string"))
        .alias("sample_key"),
        "value", "value_uint", "value_kind", epoch_ts("clock").alias("ts"),
        F.date_from_unix_date(F.floor(F.col("clock") / 86400).cast("int")).alias("day"))


def host_sample_nodes(classified: DataFrame) -> DataFrame:
    """Classified samples reduced to the stored key (itemid, clock), greatest ns winning."""
    return stored_samples(classified).withColumn(
        "sample_key",
        F.concat_ws("_", F.col("itemid").cast("string"), F.col("clock").cast("string")))


def bulk_host_rows(hosts: DataFrame) -> DataFrame:
    """Real hosts (no interface needed) with host, name and status."""
    return real_hosts(hosts).select("hostid", "host", "name", "status")


def bulk_group_rows(hstgrp: DataFrame) -> DataFrame:
    """Plain host groups (flags 0)."""
    return hstgrp.filter(F.col("flags") == 0).select("groupid", "name")


def bulk_interface_rows(interface: DataFrame, host_ids: DataFrame) -> DataFrame:
    """Every interface of a real host, NULLs kept."""
    return (interface.join(host_ids.select("hostid"), "hostid", "left_semi")
            .select("interfaceid", "hostid", "ip", "dns", "port", "type", "main"))


def bulk_tag_maps(hosts: DataFrame, host_tag: DataFrame) -> DataFrame:
    """Per real host, its non-NULL tags as a map; the greatest value wins for a repeated tag."""
    ids = real_hosts(hosts).select("hostid")
    best = (host_tag.filter(F.col("value").isNotNull())
            .join(ids, "hostid", "left_semi")
            .groupBy("hostid", "tag").agg(F.max("value").alias("value")))
    return (best.groupBy("hostid")
            .agg(F.map_from_entries(F.collect_list(F.struct("tag", "value"))).alias("tags")))
