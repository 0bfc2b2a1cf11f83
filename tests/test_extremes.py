"""Readings that no sensor should send still give exact figures."""

import pytest

from tests.fixtures import T, _host, _iface, _item, _sample
from tests.tables import write_tables
from vigil.plans import jobs


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    items = [_item(1, 1, "CPU"), _item(2, 2, "CPU"), _item(3, 1, "Memory"), _item(4, 3, "CPU"), _item(5, 1, "Disk /")]
    rows = [_sample(1, T - 60, 50), _sample(1, T - 30, 1e21), _sample(2, T - 60, 50), _sample(3, T - 60, 70.00003),
            _sample(4, T - 90, 1e21), _sample(4, T - 60, -1e21), _sample(4, T - 30, 90.005), _sample(5, T - 30, 1e30)]
    return write_tables(str(tmp_path_factory.mktemp("extremes")), {
        "hosts": [_host(i, h, 0, 0) for i, h in ((1, "web"), (2, "db"), (3, "odd"))],
        "interface": [_iface(i, i, f"10.0.0.{i}") for i in (1, 2, 3)], "host_items": items, "history": rows})


def test_fleet_health(spark, source):
    got = {(r.host, r.metric_class): tuple(r)[2:] for r in jobs.fleet_health(spark, source, T).collect()}
    assert got["web", "cpu"] == (5e20, 50.0, 1e21, 2, "alert")
    assert got["db", "cpu"] == (50.0, 50.0, 50.0, 1, "ok")
    assert got["odd", "cpu"] == (30.0, -1e21, 1e21, 3, "ok")


def test_cpu_figures(spark, source):
    got = {r.host: r for r in jobs.cpu_stats_by_host(spark, source, T).collect()}
    assert got["web"].avg_cpu == 5e20 and got["web"].stddev_cpu == pytest.approx(1e21 / 2**0.5)
    assert (got["db"].avg_cpu, got["db"].stddev_cpu, got["db"].samples) == (50.0, 0.0, 1)
    trend = {r.host: r for r in jobs.cpu_trend(spark, source, T).collect()}
    assert (trend["web"].first_cpu, trend["web"].last_cpu, trend["web"].difference, trend["web"].trend) == (50.0, 1e21, 1e21, "rising")


def test_other_reports(spark, source):
    assert [(r.max_value, r.status) for r in jobs.disk_usage(spark, source, T).collect()] == [(1e30, "critical")]
    assert {r.host: r.cpu for r in jobs.host_load_comparison(spark, source, T).collect()} == {"web": 5e20, "db": 50.0, "odd": 30.0}
    assert [(r.host, r.avg_cpu) for r in jobs.sustained_cpu_alert(spark, source, T, min_samples=1).collect()] == [("web", 5e20)]


def test_free_memory_just_below_the_limit(spark, source):
    assert [r.band for r in jobs.memory_free_bands(spark, source).collect()] == ["critical"]
    assert ("memory", 70.00003) in [(r.metric_class, r.value) for r in jobs.capacity_alerts(spark, source).collect()]
