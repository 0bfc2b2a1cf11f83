"""Audits: key uniqueness, dangling references, sample summaries and probes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil import DEFAULT_AS_OF
from vigil.functions.classify import name_mentions
from vigil.functions.timeutil import DAY, after
from vigil.operators.joins import broadcast_if_small
from vigil.operators.samples import stored_samples


def duplicate_keys(df: DataFrame, label: str, keys: list[str]) -> DataFrame:
    """Key values of ``df`` found in more than one row: (label, key text, occurrences)."""
    text = F.col(keys[0]).cast("string") if len(keys) == 1 else F.concat_ws(
        "_", *[F.col(k).cast("string") for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(label).alias("label"), text.alias("key"),
                    F.col("occurrences").cast("long")))


def key_audit(hosts: DataFrame, hstgrp: DataFrame, interface: DataFrame, host_items: DataFrame,
              triggers: DataFrame, event_log: DataFrame, problem: DataFrame,
              history: DataFrame, history_uint: DataFrame) -> DataFrame:
    """Duplicate values of the graph's unique keys and of the sample key (itemid, clock)."""
    samples = history.select("itemid", "clock").unionByName(history_uint.select("itemid", "clock"))
    checks = [
        duplicate_keys(hosts, "Host", ["hostid"]),
        duplicate_keys(hstgrp, "Group", ["groupid"]),
        duplicate_keys(interface, "Interface", ["interfaceid"]),
        duplicate_keys(host_items, "Item", ["itemid"]),
        duplicate_keys(triggers, "Trigger", ["triggerid"]),
        duplicate_keys(event_log, "Event", ["eventid"]),
        duplicate_keys(problem, "Problem", ["eventid"]),
        duplicate_keys(samples, "Sample", ["itemid", "clock"]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def dangling(child: DataFrame, column: str, keys: DataFrame, name: str, row_key: list[str] | None = None) -> DataFrame:
    """One row: rows of ``child`` whose ``column`` is absent from the one column of ``keys``, and distinct ids.

    ``row_key`` counts distinct rows instead of all rows (sample tables, where
    repeated rows are copies).
    """
    known = keys.select(F.col(keys.columns[0]).alias("_known"))
    orphans = child.join(known, F.col(column) == F.col("_known"), "left_anti")
    if row_key:
        orphans = orphans.select(*row_key).distinct()
    return orphans.agg(F.lit(name).alias("reference"),
                       F.count(F.lit(1)).cast("long").alias("rows"),
                       F.count_distinct(column).cast("long").alias("ids"))


def orphan_references(interface: DataFrame, host_tag: DataFrame, hosts_groups: DataFrame,
                      host_items: DataFrame, trigger_functions: DataFrame, history: DataFrame,
                      history_uint: DataFrame, problem: DataFrame, event_log: DataFrame,
                      hosts: DataFrame, hstgrp: DataFrame, triggers: DataFrame) -> DataFrame:
    """Dangling-reference counts per 'table.column' check, zeros included."""
    sample_key = ["itemid", "clock", "ns"]
    host, group, trigger, item = (broadcast_if_small(t.select(k)) for t, k in (
        (hosts, "hostid"), (hstgrp, "groupid"), (triggers, "triggerid"), (host_items, "itemid")))
    # Of the event log, only what problems refer to is compared.
    logged = event_log.select("eventid").join(broadcast_if_small(problem.select("eventid")), "eventid", "left_semi")
    checks = [
        dangling(interface, "hostid", host, "interface.hostid"),
        dangling(host_tag, "hostid", host, "host_tag.hostid"),
        dangling(hosts_groups, "hostid", host, "hosts_groups.hostid"),
        dangling(host_items, "hostid", host, "host_items.hostid"),
        dangling(hosts_groups, "groupid", group, "hosts_groups.groupid"),
        dangling(trigger_functions, "triggerid", trigger, "trigger_functions.triggerid"),
        dangling(trigger_functions, "itemid", item, "trigger_functions.itemid"),
        dangling(history, "itemid", item, "history.itemid", sample_key),
        dangling(history_uint, "itemid", item, "history_uint.itemid", sample_key),
        dangling(problem, "eventid", logged, "problem.eventid"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def sample_stats(samples: DataFrame) -> DataFrame:
    """One row over classified samples by stored key (itemid, clock): total, classes, hosts."""
    stored = stored_samples(samples)
    return stored.agg(F.count(F.lit(1)).cast("long").alias("total"),
                      F.count_distinct("metric_class").cast("long").alias("classes"),
                      F.count_distinct("hostid").cast("long").alias("hosts"))


def sample_preview(samples: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` classified samples by (itemid, clock, ns)."""
    return (samples.select("itemid", "clock", "ns", "host", "metric_class", "value", "units", "ts")
            .orderBy("itemid", "clock", "ns").limit(n))


def recent_sample_count(history_uint: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """One row: distinct (itemid, clock, ns) of history_uint in the last day."""
    return (history_uint.filter(after("clock", as_of, DAY))
            .select("itemid", "clock", "ns").distinct()
            .agg(F.count(F.lit(1)).cast("long").alias("samples")))


def item_search(host_items: DataFrame, pattern: str = "cpu", limit: int | None = 10) -> DataFrame:
    """Enabled items whose name contains ``pattern`` in any letter case, lowest itemids first."""
    rows = (host_items.filter((F.col("status") == 0) & name_mentions("name", pattern))
            .select("itemid", "name", "key_").orderBy("itemid"))
    return rows.limit(limit) if limit is not None else rows
