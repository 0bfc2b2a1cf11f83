"""Approximate and fitted queries on the given tables, against exact computations."""

import math

import numpy as np

from tests.compare import duck
from vigil.operators.sql_checks import expand
from vigil.plans import jobs

AS_OF = 1796083200


def test_reporting_items_within_five_percent(spark, odd):
    got = {r.day: r.items_approx for r in jobs.reporting_items_approx(spark, odd).collect()}
    exact = dict(duck(odd).execute(
        "SELECT CAST(make_timestamp(clock * 1000000) AS DATE) AS day, count(DISTINCT itemid) "
        "FROM (SELECT itemid, clock FROM history UNION ALL SELECT itemid, clock FROM history_uint) "
        "GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_percentiles_within_one_percent_of_rank(spark, odd):
    got = {r.host: r for r in jobs.cpu_percentiles_approx(spark, odd).collect()}
    rows = duck(odd).execute(expand(
        f"SELECT host, value FROM {{classified}} c WHERE metric_class = 'cpu' "
        f"AND clock > {AS_OF - 86400}")).fetchall()
    values = {}
    for host, v in rows:
        values.setdefault(host, []).append(v)
    assert set(got) == set(values)
    for host, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[host].samples == n
        for q, v in ((0.5, got[host].p50), (0.95, got[host].p95), (0.99, got[host].p99)):
            ranks = [k + 1 for k, x in enumerate(vs) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= 0.01 * n for k in ranks), (host, q)


def test_disk_forecast_matches_least_squares(spark, odd):
    got = {r.itemid: r for r in jobs.disk_fill_forecast(spark, odd).collect()}
    rows = duck(odd).execute(expand(
        f"SELECT itemid, clock, ns, value_kind, value FROM {{classified}} c "
        f"WHERE metric_class = 'disk' AND units = '%' AND clock > {AS_OF - 7 * 86400}")).fetchall()
    series = {}
    for itemid, clock, ns, kind, value in rows:
        series.setdefault(itemid, []).append((clock, ns, kind == "uint", value))
    expected = {i: s for i, s in series.items() if len({c for c, *_ in s}) >= 2}
    assert set(got) == set(expected)
    for itemid, s in expected.items():
        x = np.array([c - AS_OF for c, *_ in s], dtype=float)
        y = np.array([v for *_, v in s])
        b, a = np.polyfit(x, y, 1)
        assert math.isclose(got[itemid].slope_per_day, b * 86400, rel_tol=1e-6, abs_tol=1e-9)
        assert got[itemid].last_value == max(s)[3]
        assert got[itemid].samples == len(s)
        reach = AS_OF + (100 - a) / b if b > 0 else None
        if reach is None or reach <= AS_OF:
            assert got[itemid].full_at is None
        else:
            assert abs(got[itemid].full_at.timestamp() - reach) <= 1 + 1e-6 * abs(reach - AS_OF)
