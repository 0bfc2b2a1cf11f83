"""Extracts of inventory, alerts and recent samples from the source tables.

Every function takes source DataFrames and returns a lazy DataFrame; filters
are written on raw columns so Catalyst pushes them into the scans.

Host vocabulary used throughout:

* a *real host* has flags 0 and status 0 (monitored) or 1 (disabled);
* an *addressed* real host also has a default interface (main 1) whose ip is
  neither NULL nor empty; these are the hosts of the topology graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil import DEFAULT_AS_OF
from vigil.functions.exact import key_clock, key_ns, order_key
from vigil.functions.timeutil import WEEK

DEFAULT_SINCE = DEFAULT_AS_OF - WEEK


def _has_address(ip_col="ip"):
    return F.col(ip_col).isNotNull() & (F.col(ip_col) != "")


def real_hosts(hosts: DataFrame) -> DataFrame:
    """Hosts with flags 0 and status 0 or 1 (templates and discovered hosts excluded)."""
    return hosts.filter((F.col("flags") == 0) & F.col("status").isin(0, 1))


def host_primary_interfaces(hosts: DataFrame, interface: DataFrame) -> DataFrame:
    """Each real host joined to each of its default interfaces that has an address.

    A host with several such interfaces appears once per interface; NULL dns
    and port become ''. Ordered by host, then interfaceid.
    """
    h = real_hosts(hosts).select("hostid", "host", "name", "status")
    i = (interface.filter((F.col("main") == 1) & _has_address())
         .select("interfaceid", "hostid", "ip", "dns", "port"))
    return (i.join(h, "hostid")
            .select(
                "interfaceid", "hostid", "host", "name", "status", "ip",
                F.coalesce("dns", F.lit("")).alias("dns"),
                F.coalesce("port", F.lit("")).alias("port"),
                F.when(F.col("status") == 0, F.lit("active")).otherwise(F.lit("inactive"))
                .alias("status_txt"))
            .orderBy("host", "interfaceid"))


def addressed_hosts(hosts: DataFrame, interface: DataFrame) -> DataFrame:
    """Real hosts with an addressed default interface: (hostid, host, name, status)."""
    addressed = interface.filter((F.col("main") == 1) & _has_address()).select("hostid")
    return (real_hosts(hosts).select("hostid", "host", "name", "status")
            .join(addressed, "hostid", "left_semi"))


def active_host_tags(hosts: DataFrame, host_tag: DataFrame) -> DataFrame:
    """Tags of monitored real hosts, one row per stored tag, kept exactly as stored."""
    h = hosts.filter((F.col("flags") == 0) & (F.col("status") == 0)).select("hostid", "host")
    return (host_tag.join(h, "hostid")
            .select("hosttagid", "hostid", "host", "tag", "value")
            .orderBy("host", "tag", "hosttagid"))


def addressable_host_tags(hosts: DataFrame, host_tag: DataFrame,
                          interface: DataFrame) -> DataFrame:
    """Tags of monitored real hosts and of disabled real hosts with any addressed interface.

    The interface test is an existence (semi) join, so a host with several
    addressed interfaces still yields each tag once.
    """
    plain = hosts.filter(F.col("flags") == 0)
    addressed = interface.filter(_has_address()).select("hostid")
    monitored = plain.filter(F.col("status") == 0).select("hostid", "host")
    disabled = (plain.filter(F.col("status") == 1).select("hostid", "host")
                .join(addressed, "hostid", "left_semi"))
    qualifying = monitored.unionByName(disabled)
    return (host_tag.join(qualifying, "hostid")
            .select("hosttagid", "hostid", "host", "tag", "value")
            .orderBy("host", "tag", "hosttagid"))


def group_members(hstgrp: DataFrame, hosts_groups: DataFrame) -> DataFrame:
    """Every group with the ascending list of its members' host ids; empty groups get [].

    One entry per membership row; memberships of unknown groups are ignored.
    ``collect_list`` aggregates partially before the shuffle, so a very large
    group is merged from per-partition lists.
    """
    members = hosts_groups.select("groupid", "hostid")
    return (hstgrp.select("groupid", "name")
            .join(members, "groupid", "left")
            .groupBy("groupid", "name")
            .agg(F.sort_array(F.collect_list("hostid")).alias("host_ids")))


def interfaces_normalized(interface: DataFrame) -> DataFrame:
    """All interfaces, unfiltered, with NULL ip, dns and port as ''."""
    return interface.select(
        "interfaceid", "hostid",
        F.coalesce("ip", F.lit("")).alias("ip"),
        F.coalesce("dns", F.lit("")).alias("dns"),
        F.coalesce("port", F.lit("")).alias("port"),
        "type", "main")


def template_links(hosts: DataFrame) -> DataFrame:
    """Direct (hostid, templateid) links whose template is an existing hosts row."""
    links = (hosts.select("hostid", F.explode("templateids").alias("templateid"))
             .filter(F.col("templateid").isNotNull())
             .distinct())
    return links.join(hosts.select(F.col("hostid").alias("templateid")), "templateid", "left_semi")


def host_templates(hosts: DataFrame) -> DataFrame:
    """Each host or template with each template linked to it directly, and the template's name."""
    names = hosts.select(F.col("hostid").alias("templateid"), F.col("host").alias("template_name"))
    return (template_links(hosts).join(names, "templateid")
            .select("hostid", "templateid", "template_name"))


def active_items(host_items: DataFrame) -> DataFrame:
    """Enabled, non-discovered items of any host or template; NULL units as ''."""
    return (host_items.filter((F.col("flags") == 0) & (F.col("status") == 0))
            .select("itemid", "hostid", "name", "key_", "value_type",
                    F.coalesce("units", F.lit("")).alias("units"), "status"))


def trigger_hosts(triggers: DataFrame, trigger_functions: DataFrame,
                  host_items: DataFrame, hosts: DataFrame) -> DataFrame:
    """Each enabled plain trigger with each existing host whose items its functions use."""
    t = (triggers.filter((F.col("flags") == 0) & (F.col("status") == 0))
         .select("triggerid", "description", "priority", "value", "status"))
    uses = (trigger_functions.select("triggerid", "itemid")
            .join(host_items.select("itemid", "hostid"), "itemid")
            .join(hosts.select("hostid"), "hostid", "left_semi")
            .select("triggerid", "hostid")
            .distinct())
    return (t.join(uses, "triggerid")
            .select("triggerid", "description", "priority", "value", "status", "hostid"))


def trigger_events(event_log: DataFrame, since: int | None) -> DataFrame:
    """Distinct trigger events (source 0, object 0) with clock > since."""
    ev = event_log.filter((F.col("source") == 0) & (F.col("object") == 0))
    if since is not None:
        ev = ev.filter(F.col("clock") > F.lit(int(since)))
    return (ev.select("eventid", F.col("objectid").alias("triggerid"), "clock", "value",
                      "severity")
            .dropDuplicates(["eventid"]))


def trigger_events_since(event_log: DataFrame, since: int | None = DEFAULT_SINCE,
                         limit: int | None = 2000) -> DataFrame:
    """The newest ``limit`` distinct trigger events after ``since``, newest first."""
    ordered = trigger_events(event_log, since).orderBy(F.desc("clock"), F.desc("eventid"))
    return ordered.limit(limit) if limit is not None else ordered


def problems_ranked(problem: DataFrame) -> DataFrame:
    """Trigger-source problems by severity, clock and eventid, all descending, with rank."""
    from vigil.operators.joins import global_rank

    p = problem.filter(F.col("source") == 0).select(
        "eventid", F.col("objectid").alias("triggerid"), "clock", "severity", "name")
    return global_rank(p, {"severity": F.col("severity"), "hour": F.floor(F.col("clock") / 3600)},
                       [F.desc("severity"), F.desc("clock"), F.desc("eventid")])


def latest_per_kind(samples: DataFrame, as_of: int, lookback: int | None,
                    limit: int | None) -> DataFrame:
    """Newest (clock, ns) row per itemid with clock > as_of - lookback, lowest ``limit`` itemids.

    The newest row comes from ``max_by`` over an exact (clock, ns) key, a
    hash aggregate that combines partially on each partition, so a hot item
    never lands whole in one task.
    """
    recent = samples
    if lookback is not None:
        recent = recent.filter(F.col("clock") > F.lit(int(as_of - lookback)))
    key = order_key("clock", "ns")
    newest = (recent.groupBy("itemid")
              .agg(F.max(key).alias("_k"), F.max_by("value", key).alias("value"))
              .select("itemid", key_clock("_k").alias("clock"), key_ns("_k").alias("ns"),
                      "value"))
    ordered = newest.orderBy("itemid")
    return ordered.limit(limit) if limit is not None else ordered


def latest_per_item(history: DataFrame, as_of: int = DEFAULT_AS_OF, lookback: int | None = 600,
                    limit: int | None = 1000) -> DataFrame:
    """Newest float sample per item in the lookback, value rounded to four places."""
    return (latest_per_kind(history, as_of, lookback, limit)
            .select("itemid", "clock", F.col("value").cast("decimal(38,4)").alias("value")))


def latest_samples(history: DataFrame, history_uint: DataFrame, as_of: int = DEFAULT_AS_OF,
                   lookback: int | None = 600, limit: int | None = 1000) -> DataFrame:
    """Newest recent sample per item of both tables, tagged float or uint; limit per table."""
    floats = (latest_per_kind(history, as_of, lookback, limit)
              .select("itemid", "clock", F.col("value").cast("decimal(38,4)").alias("value"),
                      F.lit("float").alias("value_kind")))
    uints = (latest_per_kind(history_uint, as_of, lookback, limit)
             .select("itemid", "clock", F.col("value").cast("decimal(38,4)").alias("value"),
                     F.lit("uint").alias("value_kind")))
    return floats.unionByName(uints)


def host_status_census(hosts: DataFrame) -> DataFrame:
    """One row: counts of monitored (status 0) and disabled (status 1) hosts with flags 0."""
    plain = hosts.filter(F.col("flags") == 0)
    return plain.agg(
        F.count_if(F.col("status") == 0).cast("long").alias("active"),
        F.count_if(F.col("status") == 1).cast("long").alias("inactive"))
