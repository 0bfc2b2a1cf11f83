"""As-of joins and gaps against plain Python, with one item that holds a third of all rows."""

import bisect
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vigil.operators.timeline import newest_before, sample_gaps
from vigil.plans import jobs

DATASETS = ["odd", "sf0.001"]


def rows(dataset, *tables):
    for t in tables:
        for r in pq.read_table(f"{os.environ['TEST_DATA_DIR']}/{dataset}/{t}.parquet").to_pylist():
            yield t, r


def missed(clocks_of, factor=1.5):
    out = []
    for item, clocks in clocks_of.items():
        c = sorted(clocks)
        gaps = [b - a for a, b in zip(c, c[1:])]
        if gaps:
            usual = sorted(gaps)[(len(gaps) - 1) // 2]
            out += [(item, a, b, b - a, usual) for a, b in zip(c, c[1:]) if b - a > factor * usual]
    return sorted(out)


@pytest.mark.parametrize("dataset", DATASETS)
def test_sample_gaps(spark, dataset):
    clocks = defaultdict(set)
    for _, r in rows(dataset, "history", "history_uint"):
        clocks[r["itemid"]].add(r["clock"])
    got = sorted(map(tuple, jobs.sample_gaps(spark, f"{os.environ['TEST_DATA_DIR']}/{dataset}").collect()))
    assert got == missed(clocks) != []


def test_gaps_across_empty_hours_and_single_samples(spark):
    clocks = {1: [0, 60, 120, 7200, 7260], 2: [5], 3: [10, 10], 4: [-100, 3599, 3600, 3601, 90000], 5: list(range(0, 40000, 7))}
    data = spark.createDataFrame([(i, c) for i, own in clocks.items() for c in own], "itemid long, clock long")
    got = sorted(map(tuple, sample_gaps(data).collect()))
    assert got == missed({i: set(c) for i, c in clocks.items()})
    assert sample_gaps(data.limit(0)).collect() == []


@pytest.mark.parametrize("dataset", DATASETS)
def test_problem_context(spark, dataset):
    samples, uses, problems = defaultdict(list), defaultdict(set), {}
    for t, r in rows(dataset, "history", "history_uint"):
        samples[r["itemid"]].append((r["clock"], r["ns"], t == "history_uint", float(r["value"])))
    for own in samples.values():
        own.sort()
    items, hosts = ({r[k]: r for _, r in rows(dataset, t)} for t, k in (("host_items", "itemid"), ("hosts", "hostid")))
    for _, r in rows(dataset, "trigger_functions"):
        uses[r["triggerid"]].add(r["itemid"])
    for _, r in rows(dataset, "event_log"):
        if (r["source"], r["object"], r["value"]) == (0, 0, 1):
            problems[r["eventid"]] = r
    want = []
    for p in problems.values():
        for item in uses[p["objectid"]]:
            at = bisect.bisect_right(samples[item], (p["clock"], p["ns"], True, float("inf")))
            newest = samples[item][at - 1] if at else (None,) * 4
            own = items.get(item, {})
            want.append((p["eventid"], p["objectid"], item, hosts.get(own.get("hostid"), {}).get("host"), own.get("name"),
                         p["clock"], p["severity"], newest[0], newest[3]))
    got = jobs.problem_context(spark, f"{os.environ['TEST_DATA_DIR']}/{dataset}").collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[2])) == sorted(want, key=lambda r: (r[0], r[2]))
    assert any(r[7] for r in want)


def test_newest_sample_lies_any_time_back(spark):
    samples = spark.createDataFrame([(1, 100, 5, 0, 1.0), (1, 100, 5, 1, 2.0), (1, 90000, 0, 0, 3.0), (2, 50, 0, 0, 4.0)],
                                    "itemid long, clock long, ns int, tie int, value double")
    moments = [(1, 100, 4), (1, 100, 5), (1, 89999, 0), (1, 90000, 0), (2, 10**9, 0), (3, 1, 1), (2, 50, 0), (2, 50, 0)]
    asked = spark.createDataFrame(moments, "itemid long, clock long, ns int").withColumn("value", F.lit("clash"))
    got = sorted((r.itemid, r.clock, r.ns, r.sample and r.sample.value) for r in newest_before(asked, samples).collect())
    assert got == sorted((*m, v) for m, v in zip(moments, [None, 2.0, 2.0, 3.0, 4.0, None, 4.0, 4.0]))
