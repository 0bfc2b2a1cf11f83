"""Daily figures that outlive their samples, against plain Python over all samples."""

import datetime as dt
from collections import defaultdict
from math import isclose

from tests.fixtures import T, _host, _iface, _item, _sample
from tests.tables import write_tables
from vigil.plans import jobs, sync
from vigil.plans.store import GraphStore

CUTOFF = T - 30 * 86400


def figures(samples):
    days = defaultdict(list)
    for r in samples:
        days[r.host, r.metric_class, r.units, dt.date(1970, 1, 1) + dt.timedelta(days=r.clock // 86400)].append((r.value, r.clock >= CUTOFF))
    return {k: (len(v), sum(x for x, _ in v) / len(v), min(v)[0], max(v)[0], sum(kept for _, kept in v)) for k, v in days.items()}


def assert_same(report, want):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in report.collect()}
    assert got.keys() == want.keys()
    for k, row in got.items():
        assert row[0] == want[k][0] and row[2:] == want[k][2:] and isclose(row[1], want[k][1], rel_tol=1e-12), k


def test_report_outlives_the_samples(spark, odd, scratch):
    store = GraphStore(spark, f"{scratch}/store")
    want = figures(jobs.samples_by_class(spark, odd, days=None).collect())
    assert {v[4] > 0 for v in want.values()} == {True, False}
    assert_same(jobs.long_term_report(spark, odd, store=store), want)
    assert store.table("stored_sample").where(f"clock < {CUTOFF}").count() == 0
    assert_same(jobs.long_term_report(spark, odd, store=store), want)
    trends = store.table("trend").count()
    assert sync.has_trend_edges(store).count() == trends > 0


def test_later_exports_add_to_what_is_stored(spark, scratch, tmp_path):
    store = GraphStore(spark, f"{scratch}/store")
    inventory = {"hosts": [_host(1, "web", 0, 0), _host(2, "web", 0, 0)], "interface": [_iface(1, 1, "10.0.0.1"), _iface(2, 2, "10.0.0.2")],
                 "host_items": [_item(1, 1, "CPU"), _item(2, 2, "CPU b")]}
    old, new = T - 40 * 86400, T - 86400
    # The hour of the horizon is dropped in part; the export after it has lost the old samples, and one of a known hour is new.
    exports = [[_sample(1, old, 10), _sample(2, old, 30), _sample(1, CUTOFF - 1, 1), _sample(1, CUTOFF, 2), _sample(1, new, 5)],
               [_sample(1, CUTOFF, 2), _sample(1, new, 5), _sample(1, new + 1, 7), _sample(1, new + 1, 7)]]
    for k, rows in enumerate(exports):
        folder = tmp_path / str(k)
        folder.mkdir()
        report = jobs.long_term_report(spark, write_tables(str(folder), {**inventory, "history": rows}), store=store)
    got = sorted((r.samples, r.avg_value, r.min_value, r.max_value, r.raw_samples) for r in report.collect())
    assert {r.host for r in report.collect()} == {"web"}
    crossing = [(1, 1.0, 1.0, 1.0, 0), (1, 2.0, 2.0, 2.0, 1)] if CUTOFF % 86400 == 0 else [(2, 1.5, 1.0, 2.0, 1)]
    assert got == sorted([(2, 20.0, 10.0, 30.0, 0), (2, 6.0, 5.0, 7.0, 2), *crossing])
