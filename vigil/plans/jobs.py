"""Runnable jobs: each takes a Spark session and a directory of monitoring
exports (``<table>.parquet``) and returns the job's result as a DataFrame.

Parameters default to the documented values; every job also accepts them as
keyword arguments. Jobs that maintain graph tables write into a new store
under the session's ``spark.checkpoint.dir`` and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import DEFAULT_AS_OF
from vigil.functions.classify import metric_class
from vigil.functions.timeutil import DAY, WEEK, utc_day
from vigil.operators import audits, extracts, inventory, reports, rules, timeline
from vigil.operators import graph as G
from vigil.operators import incidents as trouble
from vigil.operators.samples import raw_samples
from vigil.operators.samples import samples_by_class as _samples_by_class
from vigil.plans import sync
from vigil.plans.store import GraphStore
from vigil.sources.reader import Sources, read_source

# A host to show in single-host reports when none is given.
DEFAULT_HOST = "core-gw-01"


def classified(src: Sources, as_of: int = DEFAULT_AS_OF, days: int | None = None,
               classes: tuple[str, ...] | None = None, host: str | None = None) -> DataFrame:
    """Classified samples of a source directory (no day limit unless ``days`` is given).

    ``classes`` and ``host`` narrow the item dimension up front; a report
    that reads only cpu samples, or one host, then never shuffles the rest.
    """
    where = None
    if classes is not None:
        where = F.col("metric_class").isin(*classes)
    if host is not None:
        by_host = F.col("host") == host
        where = by_host if where is None else (where & by_host)
    return _samples_by_class(src.history, src.history_uint, src.host_items, src.hosts,
                             src.interface, as_of, days, items_where=where)


CPU = ("cpu",)


# -- source and extracts ----------------------------------------------------------------

def source_scan(spark: SparkSession, source_dir: str, table: str = "history") -> DataFrame:
    """Every row of one source table (history by default), read with its declared schema."""
    return read_source(spark, source_dir, table)


def samples_by_class(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                     days: int | None = 1) -> DataFrame:
    """Classified cpu, memory and disk samples of the last ``days`` days, with attributes."""
    samples = classified(Sources(spark, source_dir), as_of, days)
    return samples


def host_primary_interfaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real hosts joined to each of their addressed default interfaces."""
    s = Sources(spark, source_dir)
    return extracts.host_primary_interfaces(s.hosts, s.interface)


def active_host_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags of monitored real hosts, kept exactly as stored."""
    s = Sources(spark, source_dir)
    return extracts.active_host_tags(s.hosts, s.host_tag)


def addressable_host_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags of monitored hosts and of disabled hosts that have an addressed interface."""
    s = Sources(spark, source_dir)
    return extracts.addressable_host_tags(s.hosts, s.host_tag, s.interface)


def group_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every host group with its sorted member host ids; empty groups included."""
    s = Sources(spark, source_dir)
    return extracts.group_members(s.hstgrp, s.hosts_groups)


def interfaces_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """All interfaces with missing address, name and port text as ''."""
    return extracts.interfaces_normalized(Sources(spark, source_dir).interface)


def host_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct host-to-template links with the template's technical name."""
    return extracts.host_templates(Sources(spark, source_dir).hosts)


def active_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enabled, non-discovered items of any host or template."""
    return extracts.active_items(Sources(spark, source_dir).host_items)


def trigger_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each enabled plain trigger with every host whose items it reads."""
    s = Sources(spark, source_dir)
    return extracts.trigger_hosts(s.triggers, s.trigger_functions, s.host_items, s.hosts)


def trigger_events_since(spark: SparkSession, source_dir: str,
                         since: int | None = DEFAULT_AS_OF - WEEK,
                         limit: int | None = 2000) -> DataFrame:
    """The newest distinct trigger events after ``since``, capped at ``limit``."""
    return extracts.trigger_events_since(Sources(spark, source_dir).event_log, since, limit)


def problems_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trigger problems ranked by severity, then newest first."""
    return extracts.problems_ranked(Sources(spark, source_dir).problem)


def latest_per_item(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                    lookback: int | None = 600, limit: int | None = 1000) -> DataFrame:
    """Newest recent float sample per item, lowest item ids first, four decimals."""
    return extracts.latest_per_item(Sources(spark, source_dir).history, as_of, lookback, limit)


def latest_samples(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                   lookback: int | None = 600, limit: int | None = 1000) -> DataFrame:
    """Newest recent sample per item of both history tables, tagged float or uint."""
    s = Sources(spark, source_dir)
    return extracts.latest_samples(s.history, s.history_uint, as_of, lookback, limit)


def host_status_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of monitored and disabled real hosts."""
    return extracts.host_status_census(Sources(spark, source_dir).hosts)


# -- reports -------------------------------------------------------------------------

def fleet_health(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per host and class over 24 hours: rounded figures and alert status."""
    samples = classified(Sources(spark, source_dir), as_of)
    return reports.fleet_health(samples, as_of)


def cpu_stats_by_host(spark: SparkSession, source_dir: str,
                      as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per host over 24 hours: cpu average, minimum, maximum, deviation and count."""
    samples = classified(Sources(spark, source_dir), as_of, classes=CPU)
    return reports.cpu_stats_by_host(samples, as_of)


def cpu_peaks(spark: SparkSession, source_dir: str, threshold: float = 80,
              limit: int | None = 30) -> DataFrame:
    """The newest cpu samples above ``threshold``, any time."""
    samples = classified(Sources(spark, source_dir), classes=CPU)
    return reports.cpu_peaks(samples, threshold, limit)


def disk_usage(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per host and disk item over 24 hours: average, maximum and status."""
    samples = classified(Sources(spark, source_dir), as_of, classes=("disk",))
    return reports.disk_usage(samples, as_of)


def cpu_trend(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
              hours: float = 6) -> DataFrame:
    """Per host: first and last cpu value over ``hours`` and whether cpu rises or falls."""
    samples = classified(Sources(spark, source_dir), as_of, classes=CPU)
    return reports.cpu_trend(samples, as_of, hours)


def host_load_comparison(spark: SparkSession, source_dir: str,
                         as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per host over 24 hours: one load figure per class, heaviest cpu first."""
    samples = classified(Sources(spark, source_dir), as_of)
    return reports.host_load_comparison(samples, as_of)


def cpu_timeline(spark: SparkSession, source_dir: str, host: str = DEFAULT_HOST,
                 as_of: int = DEFAULT_AS_OF, hours: float = 12,
                 limit: int | None = 720) -> DataFrame:
    """One host's cpu samples over ``hours``, oldest first, for charting."""
    samples = classified(Sources(spark, source_dir), as_of, classes=CPU, host=host)
    return reports.cpu_timeline(samples, host, as_of, hours, limit)


def sustained_cpu_alert(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                        hours: float = 1, threshold: float = 70,
                        min_samples: int = 30) -> DataFrame:
    """Hosts whose cpu average stayed above ``threshold`` with enough samples."""
    samples = classified(Sources(spark, source_dir), as_of, classes=CPU)
    return reports.sustained_cpu_alert(samples, as_of, hours, threshold, min_samples)


def executive_summary(spark: SparkSession, source_dir: str,
                      as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """One-row overview of hosts, samples, cpu peaks and critical disk hosts."""
    s = Sources(spark, source_dir)
    samples = classified(s, as_of)
    return reports.executive_summary(samples, raw_samples(s.history, s.history_uint), as_of)


def cpu_load_distribution(spark: SparkSession, source_dir: str,
                          as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per host over 24 hours: cpu samples per load band."""
    samples = classified(Sources(spark, source_dir), as_of, classes=CPU)
    return reports.cpu_load_distribution(samples, as_of)


def host_cpu_summary(spark: SparkSession, source_dir: str, host: str = DEFAULT_HOST) -> DataFrame:
    """One host's all-time cpu average, minimum, maximum and count."""
    samples = classified(Sources(spark, source_dir), classes=CPU, host=host)
    return reports.host_cpu_summary(samples, host)


def cpu_comparison(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per host over 24 hours: unrounded cpu average and rounded deviation."""
    samples = classified(Sources(spark, source_dir), as_of, classes=CPU)
    return reports.cpu_comparison(samples, as_of)


def recent_cpu_peaks(spark: SparkSession, source_dir: str, threshold: float = 80,
                     limit: int | None = 20) -> DataFrame:
    """The twenty newest cpu samples above 80, any time."""
    samples = classified(Sources(spark, source_dir), classes=CPU)
    return reports.recent_cpu_peaks(samples, threshold, limit)


def memory_by_item(spark: SparkSession, source_dir: str, limit: int | None = 10) -> DataFrame:
    """Per host and memory item name: sample count and average, first few by name."""
    samples = classified(Sources(spark, source_dir), classes=("memory",))
    return reports.memory_by_item(samples, limit)


def cpu_latest_timeline(spark: SparkSession, source_dir: str, host: str = DEFAULT_HOST,
                        as_of: int = DEFAULT_AS_OF, hours: float = 1,
                        limit: int | None = 60) -> DataFrame:
    """One host's cpu samples over the last hour, newest first."""
    samples = classified(Sources(spark, source_dir), as_of, classes=CPU, host=host)
    return reports.cpu_latest_timeline(samples, host, as_of, hours, limit)


def host_daily_health(spark: SparkSession, source_dir: str, host: str = DEFAULT_HOST,
                      as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """One host's 24-hour figures and status per class."""
    samples = classified(Sources(spark, source_dir), as_of, host=host)
    return reports.host_daily_health(samples, host, as_of)


def cpu_growth_alert(spark: SparkSession, source_dir: str, host: str | None = None,
                     as_of: int = DEFAULT_AS_OF, hours: float = 4,
                     factor: float = 1.5) -> DataFrame:
    """Alert messages for hosts whose last cpu value exceeds ``factor`` times the first."""
    samples = classified(Sources(spark, source_dir), as_of, classes=CPU, host=host)
    return reports.cpu_growth_alert(samples, host, as_of, hours, factor)


# -- rules ---------------------------------------------------------------------------

def cpu_health_bands(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                     days: float | None = None) -> DataFrame:
    """Per host: cpu samples per health band."""
    samples = classified(Sources(spark, source_dir), as_of, classes=CPU)
    return rules.cpu_health_bands(samples, as_of, days)


def memory_free_bands(spark: SparkSession, source_dir: str, value_is: str = "used",
                      as_of: int = DEFAULT_AS_OF, days: float | None = None) -> DataFrame:
    """Per host: percent memory samples per free-memory band."""
    samples = classified(Sources(spark, source_dir), as_of, classes=("memory",))
    return rules.memory_free_bands(samples, value_is, as_of, days)


def disk_usage_bands(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                     days: float | None = None) -> DataFrame:
    """Per host: percent disk samples per usage band."""
    samples = classified(Sources(spark, source_dir), as_of, classes=("disk",))
    return rules.disk_usage_bands(samples, as_of, days)


def cpu_breach_episodes(spark: SparkSession, source_dir: str, threshold: float = 80,
                        min_seconds: int = 600) -> DataFrame:
    """Per cpu item: runs above ``threshold`` lasting more than ``min_seconds``."""
    samples = classified(Sources(spark, source_dir), classes=CPU)
    return rules.cpu_breach_episodes(samples, threshold, min_seconds)


def capacity_alerts(spark: SparkSession, source_dir: str, value_is: str = "used",
                    min_free: float = 30, max_used: float = 85) -> DataFrame:
    """Percent memory and disk items whose newest sample is past its limit."""
    samples = classified(Sources(spark, source_dir), classes=("memory", "disk"))
    return rules.capacity_alerts(samples, value_is, min_free, max_used)


def item_trends(spark: SparkSession, source_dir: str, store: GraphStore | None = None) -> DataFrame:
    """Compute hourly trend rows and store them in the ``item_trend`` table (by UTC day)."""
    s = Sources(spark, source_dir)
    store = store if store is not None else GraphStore.fresh(spark, "trends")
    store.upsert("item_trend", rules.item_trends(raw_samples(s.history, s.history_uint)))
    return store.table("item_trend")


def cpu_percentiles_approx(spark: SparkSession, source_dir: str,
                           as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per host over 24 hours: approximate cpu p50, p95 and p99."""
    samples = classified(Sources(spark, source_dir), as_of, classes=CPU)
    return rules.cpu_percentiles_approx(samples, as_of)


def disk_fill_forecast(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                       days: float = 7) -> DataFrame:
    """Per percent disk item: fitted daily growth and projected time to full."""
    samples = classified(Sources(spark, source_dir), as_of, classes=("disk",))
    return rules.disk_fill_forecast(samples, as_of, days)


def sample_retention(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                     horizon_days: float = 30) -> DataFrame:
    """Store all classified samples, drop those older than the horizon, return the stored rows."""
    samples = classified(Sources(spark, source_dir), as_of)
    store = GraphStore.fresh(spark, "samples")
    store.upsert("stored_sample", samples.select(
        "itemid", "clock", "ns", "value_kind", "value", "value_uint", utc_day("clock").alias("day")))
    store.drop_before("stored_sample", int(as_of - 86400 * horizon_days))
    return store.table("stored_sample").select("itemid", "clock", "ns", "value_kind", "value")


def long_term_report(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, horizon_days: float = 30,
                     store: GraphStore | None = None) -> DataFrame:
    """Daily figures per host over the whole history, from hourly trends that outlive the raw samples."""
    store = store if store is not None else GraphStore.fresh(spark, "trends")
    src = Sources(spark, source_dir)
    sync.sync_hosts(store, src, as_of)
    sync.sync_items(store, src)
    sync.roll_up(store, classified(src, as_of), int(as_of - DAY * horizon_days))
    # An item's trends carry its itemid, which is also the edge to them.
    items = store.table("has_item").join(store.table("host").select("hostid", "host"), "hostid").join(
        store.table("item").select("itemid", "units", metric_class("name").alias("metric_class")), "itemid")
    return reports.daily_figures(store.table("trend"), store.table("stored_sample"), items.select("itemid", "host", "metric_class", "units"))


# -- inventory and alerts --------------------------------------------------------------

def problems_by_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open trigger problems per host and severity."""
    s = Sources(spark, source_dir)
    return inventory.problems_by_host(s.problem, s.trigger_functions, s.host_items, s.hosts)


def group_health(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per host group and class: member hosts reporting and in alert."""
    s = Sources(spark, source_dir)
    samples = classified(s, as_of)
    return inventory.group_health(samples, s.hstgrp, s.hosts_groups, as_of)


def problem_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trigger: open and resolved problems and how long resolved ones lasted."""
    return inventory.problem_durations(Sources(spark, source_dir).problem)


def reporting_items_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day: approximate number of items with samples."""
    s = Sources(spark, source_dir)
    return inventory.reporting_items_approx(raw_samples(s.history, s.history_uint))


def trigger_flapping(spark: SparkSession, source_dir: str, min_changes: int = 5) -> DataFrame:
    """Triggers whose state flips at least ``min_changes`` times within an hour."""
    return inventory.trigger_flapping(Sources(spark, source_dir).event_log, min_changes)


def host_availability(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                      hours: float = 24) -> DataFrame:
    """Per monitored host and ping item: up, down and other samples and availability."""
    s = Sources(spark, source_dir)
    return inventory.host_availability(s.host_items, s.hosts, s.history_uint, as_of, hours)


def template_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every template a host inherits, directly or through other templates, with depth."""
    return inventory.template_closure(Sources(spark, source_dir).hosts)


def host_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One inventory profile per graph host."""
    s = Sources(spark, source_dir)
    return inventory.host_profile(s.hosts, s.interface, s.hosts_groups, s.hstgrp, s.host_items,
                                  s.triggers, s.trigger_functions, s.problem)


def silent_items(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                 stale_seconds: int = 3600) -> DataFrame:
    """Enabled numeric items of monitored hosts with no sample newer than the limit."""
    s = Sources(spark, source_dir)
    return inventory.silent_items(s.host_items, s.hosts, s.history, s.history_uint, as_of,
                                  stale_seconds)


def problem_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every problem a trigger raised, the value that each of its items had at that moment."""
    s = Sources(spark, source_dir)
    return timeline.problem_context(s.event_log, s.trigger_functions, s.host_items, s.hosts,
                                    raw_samples(s.history, s.history_uint))


def sample_gaps(spark: SparkSession, source_dir: str, factor: float = 1.5) -> DataFrame:
    """Missed polls: per item, intervals between samples longer than ``factor`` times its median one."""
    s = Sources(spark, source_dir)
    return timeline.sample_gaps(s.history.select("itemid", "clock").unionByName(s.history_uint.select("itemid", "clock")), factor)


def incidents(spark: SparkSession, source_dir: str, gap: int = 300) -> DataFrame:
    """Problems that struck connected hosts close together in time, one row for everything to report at once."""
    s = Sources(spark, source_dir)
    return trouble.incidents(s.event_log, inventory.trigger_reach(s.trigger_functions, s.host_items, s.hosts), gap)


def service_outages(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF, days: int = 30, min_severity: int = 4) -> DataFrame:
    """Availability per host tag: seconds of serious trouble in the last ``days`` days, and hosts down at once."""
    s = Sources(spark, source_dir)
    tags = G.graph_tag_edges(s.hosts, s.host_tag, extracts.addressed_hosts(s.hosts, s.interface))
    return trouble.service_outages(s.event_log, inventory.trigger_reach(s.trigger_functions, s.host_items, s.hosts), tags,
                                   as_of, days, min_severity)


def unusual_hours(spark: SparkSession, source_dir: str, days: int = 28, min_days: int = 3, factor: float = 1.5) -> DataFrame:
    """Hours in which a cpu, memory or disk item ran clearly above its usual level for that time of day."""
    return timeline.unusual_hours(classified(Sources(spark, source_dir)), days, min_days, factor)


# -- audits --------------------------------------------------------------------------

def key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values that occur more than once, per graph key and the sample key."""
    s = Sources(spark, source_dir)
    return audits.key_audit(s.hosts, s.hstgrp, s.interface, s.host_items, s.triggers,
                            s.event_log, s.problem, s.history, s.history_uint)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dangling-reference counts per foreign key."""
    s = Sources(spark, source_dir)
    return audits.orphan_references(s.interface, s.host_tag, s.hosts_groups, s.host_items,
                                    s.trigger_functions, s.history, s.history_uint, s.problem,
                                    s.event_log, s.hosts, s.hstgrp, s.triggers)


def sample_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total stored samples, distinct classes and distinct hosts."""
    samples = classified(Sources(spark, source_dir))
    return audits.sample_stats(samples)


def sample_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` classified samples by item, clock and ns."""
    samples = classified(Sources(spark, source_dir))
    return audits.sample_preview(samples, n)


def recent_sample_count(spark: SparkSession, source_dir: str,
                        as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Distinct unsigned samples of the last day."""
    return audits.recent_sample_count(Sources(spark, source_dir).history_uint, as_of)


def item_search(spark: SparkSession, source_dir: str, pattern: str = "cpu",
                limit: int | None = 10) -> DataFrame:
    """Enabled items whose name contains ``pattern`` in any letter case."""
    return audits.item_search(Sources(spark, source_dir).host_items, pattern, limit)


# -- graph tables ----------------------------------------------------------------------

def _linked(nodes: DataFrame, edges: DataFrame, key: str, src: str = "hostid",
            name: str = "linked_hostid") -> DataFrame:
    return nodes.join(edges.select(key, F.col(src).alias(name)), key, "left")


def graph_hosts(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Sync the Host nodes into a new store and return them."""
    store = GraphStore.fresh(spark)
    sync.sync_hosts(store, Sources(spark, source_dir), as_of)
    return store.table("host").drop("tags")


def _with_hosts(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF):
    store = GraphStore.fresh(spark)
    src = Sources(spark, source_dir)
    sync.sync_hosts(store, src, as_of)
    return store, src


def graph_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync hosts and tags into a new store and return the has_tag edges."""
    store, src = _with_hosts(spark, source_dir)
    sync.sync_tags(store, src)
    return store.table("has_tag")


def graph_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync hosts and groups into a new store and return the member_of edges."""
    store, src = _with_hosts(spark, source_dir)
    sync.sync_groups(store, src)
    return store.table("member_of")


def graph_interfaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync hosts and interfaces; return interface nodes with their linked host."""
    store, src = _with_hosts(spark, source_dir)
    sync.sync_interfaces(store, src)
    return _linked(store.table("interface"), store.table("has_interface"), "interfaceid") \
        .select("interfaceid", "ip", "dns", "port", "type", "main", "linked_hostid")


def graph_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync hosts and templates; return the uses_template edges with names."""
    store, src = _with_hosts(spark, source_dir)
    sync.sync_templates(store, src)
    names = store.table("template").select("templateid", F.col("name").alias("template_name"))
    return store.table("uses_template").join(names, "templateid") \
        .select("hostid", "templateid", "template_name")


def graph_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync hosts and items; return item nodes with their linked host."""
    store, src = _with_hosts(spark, source_dir)
    sync.sync_items(store, src)
    return _linked(store.table("item"), store.table("has_item"), "itemid") \
        .select("itemid", "name", "key_", "value_type", "units", "linked_hostid")


def graph_triggers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync hosts and triggers; return the has_trigger edges with trigger properties."""
    store, src = _with_hosts(spark, source_dir)
    sync.sync_triggers(store, src)
    return store.table("has_trigger").join(store.table("trigger"), "triggerid") \
        .select("triggerid", "hostid", "description", "priority", "value")


def _events_store(spark: SparkSession, source_dir: str, since: int | None, limit: int | None):
    store, src = _with_hosts(spark, source_dir)
    sync.sync_items(store, src)
    sync.sync_triggers(store, src)
    sync.sync_events(store, G.event_nodes(src.event_log, since, limit))
    return store, src


def _raised_flag(store: GraphStore) -> DataFrame:
    raised = store.table("raised").select("eventid", F.lit(True).alias("_r")).distinct()
    return (store.table("event").join(raised, "eventid", "left")
            .withColumn("raised", F.coalesce("_r", F.lit(False))).drop("_r"))


def graph_events(spark: SparkSession, source_dir: str, since: int | None = DEFAULT_AS_OF - WEEK,
                 limit: int | None = 2000) -> DataFrame:
    """Sync recent trigger events as Event nodes; return them with their raised flag."""
    store, _ = _events_store(spark, source_dir, since, limit)
    return _raised_flag(store).select("eventid", "triggerid", "clock", "ts", "value", "severity",
                                      "raised")


def graph_problem_overlay(spark: SparkSession, source_dir: str,
                          since: int | None = DEFAULT_AS_OF - WEEK,
                          limit: int | None = 2000) -> DataFrame:
    """Sync events, then overlay problems onto the same nodes; return the nodes."""
    store, src = _events_store(spark, source_dir, since, limit)
    sync.sync_problems(store, G.problem_overlay_rows(src.problem))
    return _raised_flag(store).select("eventid", "triggerid", "clock", "ts", "severity", "value",
                                      "name", "active", "raised")


def graph_latest_samples(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                         lookback: int | None = 600, limit: int | None = 1000) -> DataFrame:
    """Store each item's newest recent sample as a Sample node; return the nodes."""
    store, src = _with_hosts(spark, source_dir, as_of)
    sync.sync_items(store, src)
    rows = G.latest_sample_nodes(src.history, src.history_uint, as_of, lookback, limit)
    store.upsert("sample", rows, ["ns", "sample_key", "value", "value_uint", "value_kind", "ts"])
    items = store.table("item").select("itemid", F.lit(True).alias("_i"))
    return (store.table("sample").join(items, "itemid", "left")
            .select("sample_key", "itemid", "clock", "value", "value_kind",
                    F.coalesce("_i", F.lit(False)).alias("linked")))


def graph_host_samples(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                       days: int | None = 1) -> DataFrame:
    """Store classified samples in the day-partitioned sample table; return it."""
    store, src = _with_hosts(spark, source_dir, as_of)
    sync.sync_items(store, src)
    sync.load_host_samples(store, classified(src, as_of, days))
    return store.table("sample").select(
        "itemid", "clock", "hostid", "host", "item_name", "units", "metric_class", "value_kind",
        "value", "value_uint", "ts", "day")


def graph_sync(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
               since: int | None = None, with_samples: bool = False,
               event_limit: int | None = 2000, sample_limit: int | None = 1000) -> DataFrame:
    """One full graph refresh into a new store; a limit of None stores every event or item.

    Returns the Host node table.
    """
    store = GraphStore.fresh(spark)
    return sync.graph_sync(store, Sources(spark, source_dir), as_of, since, with_samples,
                           event_limit, sample_limit)


# Four daily refreshes, the last one at the reporting time.
DEFAULT_CYCLES = tuple(DEFAULT_AS_OF - DAY * days for days in (3, 2, 1, 0))


def graph_refresh(spark: SparkSession, source_dir: str, cycles: tuple[int, ...] = DEFAULT_CYCLES,
                  backfill: int = WEEK, store: GraphStore | None = None) -> DataFrame:
    """Refresh one stored graph at each of ``cycles`` (rising epoch seconds) and report what each one added.

    A cycle sees the events and problems up to its time, the last one all of them.
    Passing the same ``store`` again goes on from what it holds.
    """
    store = store if store is not None else GraphStore.fresh(spark)
    src, report = Sources(spark, source_dir), []
    before = sync.event_counts(store)[0]
    for cycle in cycles:
        sync.refresh_cycle(store, src, cycle, cycles[0] - backfill, None if cycle == cycles[-1] else cycle)
        nodes, active, raised = sync.event_counts(store)
        report.append((cycle, nodes - before, nodes, active, raised))
        before = nodes
    return spark.createDataFrame(report, "cycle long, added long, event_nodes long, active_nodes long, raised_edges long")


def node_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Node counts of hosts, groups and interfaces after one sync."""
    store = GraphStore.fresh(spark)
    sync.graph_sync(store, Sources(spark, source_dir))
    return sync.census(store, ["host", "group", "interface"], []).select("label", "total")


def edge_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edge counts per type after one sync, largest first."""
    store = GraphStore.fresh(spark)
    sync.graph_sync(store, Sources(spark, source_dir))
    edges = ["member_of", "has_interface", "has_tag", "uses_template", "has_item",
             "has_trigger", "raised"]
    return (sync.census(store, [], edges)
            .select(F.col("label").alias("type"), F.col("total").alias("edges"))
            .orderBy(F.desc("edges"), "type"))


def bulk_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk step: plain host groups as Group nodes."""
    store = GraphStore.fresh(spark)
    store.upsert("group", G.bulk_group_rows(Sources(spark, source_dir).hstgrp))
    return store.table("group")


def bulk_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk step: real hosts as Host nodes (name and status only)."""
    store = GraphStore.fresh(spark)
    store.upsert("host", G.bulk_host_rows(Sources(spark, source_dir).hosts),
                 ["host", "name", "status"])
    return store.table("host").select("hostid", "host", "name", "status")


def bulk_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk step: member_of edges between real hosts and plain groups."""
    store = GraphStore.fresh(spark)
    src = Sources(spark, source_dir)
    store.upsert("group", G.bulk_group_rows(src.hstgrp))
    store.upsert("host", G.bulk_host_rows(src.hosts), ["host", "name", "status"])
    store.merge_edges("member_of", G.membership_edges(src.hosts_groups))
    return store.table("member_of")


def bulk_interfaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk step: interfaces of real hosts, missing values kept."""
    store = GraphStore.fresh(spark)
    src = Sources(spark, source_dir)
    store.upsert("host", G.bulk_host_rows(src.hosts), ["host", "name", "status"])
    rows = G.bulk_interface_rows(src.interface, G.bulk_host_rows(src.hosts))
    store.upsert("interface", rows.drop("hostid"))
    store.merge_edges("has_interface", rows.select("hostid", "interfaceid"))
    return (store.table("interface").join(store.table("has_interface"), "interfaceid")
            .select("interfaceid", "hostid", "ip", "dns", "port", "type", "main"))


def bulk_tag_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk step: each real host's tags as one map property."""
    store = GraphStore.fresh(spark)
    src = Sources(spark, source_dir)
    store.upsert("host", G.bulk_host_rows(src.hosts), ["host", "name", "status"])
    store.upsert("host", G.bulk_tag_maps(src.hosts, src.host_tag), ["tags"])
    return store.table("host").filter(F.col("tags").isNotNull()).select("hostid", "tags")


def bulk_inventory_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole bulk load into a new store; returns its node and edge census."""
    store = GraphStore.fresh(spark)
    return sync.bulk_inventory_load(store, Sources(spark, source_dir))


def sample_class_load(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF,
                      days: int | None = 1) -> DataFrame:
    """Load recent classified samples into the sample table; return totals."""
    store = GraphStore.fresh(spark, "samples")
    return sync.sample_class_load(store, Sources(spark, source_dir), as_of, days)
