"""Hand-built inputs with known answers: filters, tie-breaks, boundaries and dirty rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixtures import INVENTORY, REPORTS, T
from tests.tables import write_tables
from vigil.plans import jobs


@pytest.fixture(scope="module")
def inv(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("inventory")), INVENTORY)


@pytest.fixture(scope="module")
def rep(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("reports")), REPORTS)


def rows(df, *cols):
    out = df.select(*cols).collect() if cols else df.collect()
    return sorted(tuple(r) for r in out)


def test_primary_interfaces_fan_out(spark, inv):
    got = [r.interfaceid for r in jobs.host_primary_interfaces(spark, inv).collect()]
    assert got == [21, 11, 12]  # ordered by host ('db' < 'web'), then interfaceid


def test_graph_hosts_highest_interface_wins(spark, inv):
    got = {r.hostid: r for r in jobs.graph_hosts(spark, inv, as_of=T).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1].ip, got[1].dns, got[1].port, got[1].sync) == ("10.0.0.2", "web.local", "", T)
    assert (got[2].status_txt, got[1].status_txt) == ("inactive", "active")


def test_tag_extracts(spark, inv):
    assert rows(jobs.active_host_tags(spark, inv), "hosttagid") == [(1,), (2,), (4,), (7,), (8,), (10,)]
    assert rows(jobs.addressable_host_tags(spark, inv), "hosttagid") == [
        (1,), (2,), (3,), (4,), (7,), (8,), (10,)]


def test_group_members_keep_empty_groups(spark, inv):
    got = {r.groupid: list(r.host_ids) for r in jobs.group_members(spark, inv).collect()}
    assert got == {100: [1, 1, 2, 3, 77], 101: [], 102: [1]}


def test_items_triggers_events(spark, inv):
    assert rows(jobs.active_items(spark, inv), "itemid") == [
        (1001,), (1002,), (1005,), (1006,), (2001,), (9001,)]
    units = {r.itemid: r.units for r in jobs.active_items(spark, inv).collect()}
    assert units[1005] == ""
    assert rows(jobs.trigger_hosts(spark, inv), "triggerid", "hostid") == [(501, 1), (501, 2)]
    events = jobs.trigger_events_since(spark, inv, since=T - 604800).collect()
    assert [e.eventid for e in events] == [4, 1]


def test_status_census(spark, inv):
    r = jobs.host_status_census(spark, inv).first()
    assert (r.active, r.inactive) == (2, 2)


def test_latest_samples_cutoff_rounding_and_uint(spark, inv):
    got = {(r.itemid, r.value_kind): r.value
           for r in jobs.latest_samples(spark, inv, as_of=T, lookback=86400).collect()}
    assert got == {(1001, "float"): Decimal("12.3457"), (2001, "float"): Decimal("50.0000"),
                   (7777, "float"): Decimal("1.0000"),
                   (1006, "uint"): Decimal("18446744073709551615.0000"),
                   (7777, "uint"): Decimal("5.0000")}


def test_graph_tags_and_groups(spark, inv):
    assert rows(jobs.graph_tags(spark, inv)) == [
        (1, "Env", " prod"), (1, "env", "prod"), (1, "env", "stage"), (1, "role", "")]
    assert rows(jobs.graph_groups(spark, inv)) == [(1, 100), (1, 102), (2, 100)]


def test_templates_and_closure(spark, inv):
    assert rows(jobs.host_templates(spark, inv), "hostid", "templateid") == [
        (1, 9), (3, 9), (9, 10), (10, 9)]
    assert rows(jobs.template_closure(spark, inv), "hostid", "templateid", "depth") == [
        (1, 9, 1), (1, 10, 2), (3, 9, 1), (3, 10, 2), (9, 10, 1), (10, 9, 1)]


def test_event_nodes_and_problem_overlay(spark, inv):
    got = {r.eventid: r for r in jobs.graph_problem_overlay(spark, inv, since=T - 604800).collect()}
    assert sorted(got) == [1, 4, 7]
    assert (got[1].severity, got[1].value, got[1].name, got[1].active, got[1].raised) == (
        5, 1, "High CPU", True, True)
    assert (got[4].name, got[4].active, got[4].raised) == (None, None, False)
    assert (got[7].value, got[7].active, got[7].raised) == (None, True, True)


def test_bulk_steps(spark, inv):
    assert rows(jobs.bulk_hosts(spark, inv), "hostid") == [(1,), (2,), (3,), (5,)]
    assert rows(jobs.bulk_memberships(spark, inv)) == [(1, 100), (2, 100), (3, 100)]
    got = {r.interfaceid: r for r in jobs.bulk_interfaces(spark, inv).collect()}
    assert sorted(got) == [11, 12, 21, 31, 51]
    assert got[51].ip is None and got[12].port is None and got[31].ip == ""
    tags = {r.hostid: dict(r.tags) for r in jobs.bulk_tag_properties(spark, inv).collect()}
    assert tags == {1: {"env": "stage", "Env": " prod"}, 2: {"env": "prod"}, 3: {"env": "dev"},
                    5: {"env": "dev"}}


def test_problems_and_audits(spark, inv):
    assert rows(jobs.problems_by_host(spark, inv), "hostid", "severity", "problems") == [
        (1, 5, 1), (2, 5, 1)]
    d = jobs.problem_durations(spark, inv).first()
    assert (d.triggerid, d.open, d.resolved, d.total_seconds, d.max_seconds, d.first_clock) == (
        501, 1, 1, 50, 50, T - 200)
    orphans = {r.reference: (r.rows, r.ids) for r in jobs.orphan_references(spark, inv).collect()}
    assert orphans["interface.hostid"] == (1, 1)
    assert orphans["hosts_groups.hostid"] == (1, 1)
    assert orphans["hosts_groups.groupid"] == (1, 1)
    assert orphans["history.itemid"] == (1, 1)
    assert orphans["history_uint.itemid"] == (1, 1)
    assert orphans["problem.eventid"] == (2, 2)
    assert orphans["host_items.hostid"] == (0, 0)
    dups = rows(jobs.key_audit(spark, inv))
    assert dups == [("Event", "1", 2), ("Sample", f"7777_{T - 20}", 2)]


def test_fleet_health(spark, rep):
    got = rows(jobs.fleet_health(spark, rep, as_of=T), "host", "metric_class", "avg_value",
               "samples", "status")
    assert got == [("db", "cpu", 20.0, 1, "ok"), ("web", "cpu", 70.0, 4, "ok"),
                   ("web", "disk", 77.5, 2, "ok"), ("web", "memory", 81.0, 1, "alert")]


def test_cpu_stats(spark, rep):
    got = {r.host: r for r in jobs.cpu_stats_by_host(spark, rep, as_of=T).collect()}
    w, d = got["web"], got["db"]
    assert (w.avg_cpu, w.min_cpu, w.max_cpu, w.stddev_cpu, w.samples) == (70.0, 40.0, 90.0, 21.6, 4)
    assert (d.stddev_cpu, d.samples) == (0.0, 1)


def test_peaks_disk_trend_load(spark, rep):
    assert rows(jobs.cpu_peaks(spark, rep), "host", "value") == [("db", 99.0), ("web", 90.0)]
    assert rows(jobs.disk_usage(spark, rep, as_of=T)) == [("web", "Disk /", 77.5, 85.0, "alert")]
    trend = {r.host: (r.first_cpu, r.last_cpu, r.trend) for r in
             jobs.cpu_trend(spark, rep, as_of=T).collect()}
    assert trend == {"web": (40.0, 70.0, "rising"), "db": (20.0, 20.0, "stable")}
    load = {r.host: (r.cpu, r.memory, r.disk) for r in
            jobs.host_load_comparison(spark, rep, as_of=T).collect()}
    assert load == {"web": (93.33, 81.0, 77.5), "db": (20.0, 0.0, 0.0)}


def test_alerts_summary_bands(spark, rep):
    assert jobs.sustained_cpu_alert(spark, rep, as_of=T).count() == 0
    assert jobs.sustained_cpu_alert(spark, rep, as_of=T, hours=24, min_samples=3).count() == 0
    # the four cpu samples of web, 40, 80, 90 and 70, are on average above 50
    alerts = jobs.sustained_cpu_alert(spark, rep, as_of=T, hours=24, threshold=50, min_samples=3).collect()
    assert [(a.host, a.samples) for a in alerts] == [("web", 4)]
    s = jobs.executive_summary(spark, rep, as_of=T).first()
    assert (s.hosts_24h, s.samples_24h, s.cpu_peaks, s.critical_disk_hosts) == (2, 9, 2, 1)
    assert s.report_time == dt.datetime(2026, 12, 1)
    assert rows(jobs.cpu_load_distribution(spark, rep, as_of=T)) == [
        ("db", "idle", 1), ("web", "critical", 1), ("web", "high", 2), ("web", "low", 1)]
    growth = jobs.cpu_growth_alert(spark, rep, as_of=T).collect()
    assert [(g.host, g.message) for g in growth] == [
        ("web", "CPU growing exponentially! From 40.0% to 70.0%")]
