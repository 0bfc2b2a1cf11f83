"""Incidents, outages and unusual hours against plain Python."""

import os
from collections import defaultdict
from math import isclose

import pyarrow.parquet as pq
import pytest

from vigil.plans import jobs

T = 1796083200
DATASETS = ["odd", "sf0.01"]


def load(dataset):
    source = f"{os.environ['TEST_DATA_DIR']}/{dataset}"
    read = lambda t: pq.read_table(f"{source}/{t}.parquet").to_pylist()
    known = {r["hostid"] for r in read("hosts")}
    host_of = {r["itemid"]: r["hostid"] for r in read("host_items") if r["hostid"] in known}
    reach = defaultdict(set)
    for r in read("trigger_functions"):
        if r["itemid"] in host_of:
            reach[r["triggerid"]].add(host_of[r["itemid"]])
    events = {r["eventid"]: r for r in read("event_log") if r["source"] == 0 and r["object"] == 0}
    return source, reach, sorted(events.values(), key=lambda r: (r["clock"], r["ns"], r["eventid"]))


@pytest.mark.parametrize("dataset", DATASETS)
def test_incidents(spark, dataset):
    source, reach, events = load(dataset)
    problems = [r for r in events if r["value"] == 1 and reach[r["objectid"]]]
    parent = {r["eventid"]: r["eventid"] for r in problems}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    last = {}
    for r in problems:
        for h in reach[r["objectid"]]:
            if h in last and r["clock"] - last[h]["clock"] <= 300:
                a, b = sorted((top(last[h]["eventid"]), top(r["eventid"])))
                parent[b] = a
            last[h] = r
    groups = defaultdict(list)
    for r in problems:
        groups[top(r["eventid"])].append(r)
    want = sorted((i, own[0]["clock"], own[-1]["clock"], own[0]["objectid"], own[0]["name"], max(r["severity"] for r in own), len(own),
                   len({r["objectid"] for r in own}), len({h for r in own for h in reach[r["objectid"]]})) for i, own in groups.items())
    assert sorted(map(tuple, jobs.incidents(spark, source).collect())) == want
    assert dataset == "odd" or any(r[6] > 1 and r[8] > 1 for r in want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_service_outages(spark, dataset):
    source, reach, events = load(dataset)
    begin, down, spans = T - 30 * 86400, defaultdict(list), defaultdict(list)
    for r in reversed(events):
        if r["value"] == 0:
            down[r["objectid"]] = r["clock"]
        elif r["severity"] >= 4:
            a, b = max(r["clock"], begin), min(down.get(r["objectid"], T), T)
            for h in reach[r["objectid"]]:
                spans[h] += [(a, b)] if a < b else []
    seconds = {}
    for h, own in spans.items():
        seconds[h], at = [], begin
        for a, b in sorted(own):
            if b > at:
                seconds[h].append((max(a, at), b))
                at = b
    tags = defaultdict(set)
    for r in jobs.graph_tags(spark, source).collect():
        tags[r.tag, r.value].add(r.hostid)
    want = {}
    for key, hosts in tags.items():
        steps = sorted((t, d) for h in hosts for a, b in seconds.get(h, []) for t, d in ((a, 1), (b, -1)))
        level = out = total = peak = 0
        for (t, d), after in zip(steps, [*steps[1:], (T, 0)]):
            level += d
            out += (after[0] - t) * (level > 0)
            total += (after[0] - t) * level
            peak = max(peak, level if after[0] > t else 0)
        want[key] = (len(hosts), out, total, peak, 1 - total / (len(hosts) * 30 * 86400))
    got = {(r.tag, r.value): tuple(r)[2:] for r in jobs.service_outages(spark, source).collect()}
    assert got.keys() == want.keys()
    assert dataset == "odd" or any(v[3] > 1 for v in want.values())
    for k, v in got.items():
        assert v[:4] == want[k][:4] and isclose(v[4], want[k][4], abs_tol=1e-12), (k, v, want[k])


@pytest.mark.parametrize("dataset", DATASETS)
def test_unusual_hours(spark, dataset):
    source, hours = f"{os.environ['TEST_DATA_DIR']}/{dataset}", defaultdict(list)
    for r in jobs.samples_by_class(spark, source, days=None).collect():
        hours[r.itemid, r.clock // 3600 * 3600].append(r.value)
    mean, want = {k: sum(v) / len(v) for k, v in hours.items()}, {}
    for (item, start), value in mean.items():
        before = sorted(mean[item, start - d * 86400] for d in range(1, 29) if (item, start - d * 86400) in mean)
        if len(before) >= 3 and value > 1.5 * before[(len(before) - 1) // 2]:
            want[item, start] = (value, before[(len(before) - 1) // 2], len(before))
    got = {(r.itemid, int(r.hour.timestamp())): (r.avg_value, r.usual_value, r.earlier_hours) for r in jobs.unusual_hours(spark, source).collect()}
    assert got.keys() == want.keys() != set()
    assert all(isclose(a, b, rel_tol=1e-9) for k in got for a, b in zip(got[k], want[k]))
