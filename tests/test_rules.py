"""Rules checked against brute-force versions on small, deliberately awkward inputs."""

import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from vigil.operators.inventory import reporting_items_approx
from vigil.operators.extracts import problems_ranked
from vigil.operators.joins import global_rank
from vigil.operators.rules import breach_runs, cpu_percentiles_approx, disk_fill_forecast

AS_OF = 1796083200


def brute_runs(rows, threshold):
    """Runs above the threshold by walking each item's samples in (clock, ns) order."""
    out = []
    by_item = {}
    for itemid, clock, ns, value in sorted(set(rows)):
        by_item.setdefault(itemid, []).append((clock, ns, value))
    for itemid, samples in by_item.items():
        run = None
        for clock, ns, value in samples:
            if value > threshold:
                if run is None:
                    run = [clock, clock, 0, value]
                run[1] = clock
                run[2] += 1
                run[3] = max(run[3], value)
            elif run is not None:
                out.append((itemid, *run))
                run = None
        if run is not None:
            out.append((itemid, *run))
    return sorted(out)


def test_breach_runs_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for itemid in (1, 2, 3):
        clock = AS_OF - 20000
        for _ in range(400):
            clock += rnd.choice([1, 5, 30, 200, 900, 4000])
            value = rnd.choice([85.0, 90.0, 80.0, 50.0, 99.5]) if rnd.random() < 0.8 else 10.0
            rows.append((itemid, clock, rnd.randint(0, 3), value))
    rows += rows[:30]  # repeated rows count once
    df = spark.createDataFrame(rows, "itemid long, clock long, ns int, value double").distinct()
    for bucket in (60, 3600):
        got = sorted(tuple(r) for r in breach_runs(df, 80, bucket).select(
            "itemid", "start_clock", "end_clock", "samples", "max_value").collect())
        assert got == brute_runs(rows, 80)


def _classified(spark, rows):
    return spark.createDataFrame(
        rows, "host string, hostid long, itemid long, clock long, ns int, value double, "
              "metric_class string, units string, item_name string, value_kind string")


def test_percentiles_within_rank_bound(spark):
    rnd = random.Random(5)
    rows = [("h1", 1, 1, AS_OF - rnd.randint(1, 80000), i, rnd.uniform(0, 100), "cpu", "%",
             "CPU", "float") for i in range(3000)]
    rows += [("h2", 2, 2, AS_OF - 10, 0, 42.0, "cpu", "%", "CPU", "float")]
    got = {r.host: r for r in cpu_percentiles_approx(_classified(spark, rows), AS_OF).collect()}
    values = sorted(r[5] for r in rows if r[0] == "h1")
    n = len(values)
    for q, v in ((0.5, got["h1"].p50), (0.95, got["h1"].p95), (0.99, got["h1"].p99)):
        positions = [k + 1 for k, x in enumerate(values) if x == v]
        assert any(abs(k - math.ceil(q * n)) <= 0.01 * n for k in positions)
    assert (got["h2"].p50, got["h2"].samples) == (42.0, 1)


def test_reporting_items_within_five_percent(spark):
    rows = [(i, AS_OF - 86400 * d - i % 7, 0, 1.0)
            for d in range(3) for i in range(1, 4000 * (d + 1), 1)]
    df = spark.createDataFrame(rows, "itemid long, clock long, ns int, value double")
    got = {str(r.day): r.items_approx for r in reporting_items_approx(df).collect()}
    exact = {}
    for itemid, clock, _, _ in rows:
        day = str(np.datetime64(clock // 86400, "D"))
        exact.setdefault(day, set()).add(itemid)
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)


def test_disk_forecast_matches_least_squares(spark):
    rows = []
    for k in range(10):
        clock = AS_OF - 86400 * 6 + 3600 * k * 5
        rows.append(("h", 1, 7, clock, 0, 50 + 0.5 * k + (k % 3) * 0.1, "disk", "%", "Disk /",
                     "float"))
    rows.append(("h", 1, 8, AS_OF - 100, 0, 70.0, "disk", "%", "Disk /var", "float"))
    got = {r.itemid: r for r in disk_fill_forecast(_classified(spark, rows), AS_OF).collect()}
    assert 8 not in got  # one clock: no trend
    x = np.array([r[3] for r in rows if r[2] == 7], dtype=float)
    y = np.array([r[5] for r in rows if r[2] == 7])
    b, a = np.polyfit(x - AS_OF, y, 1)
    assert math.isclose(got[7].slope_per_day, b * 86400, rel_tol=1e-9)
    reach = AS_OF + (100 - a) / b
    assert got[7].full_at.timestamp() == math.floor(reach)
    assert got[7].last_value == y[-1]


def test_global_rank_matches_sort(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.randint(0, 5), rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, sev int, clock long")
    order = [F.desc("sev"), F.desc("clock"), F.desc("id")]
    got = [(r.id, r["rank"]) for r in global_rank(df, {"sev": F.col("sev"), "part": F.floor(F.col("clock") / 7)}, order).collect()]
    want = sorted(rows, key=lambda r: (-r[1], -r[2], -r[0]))
    assert got == [(r[0], k + 1) for k, r in enumerate(want)]


def test_problems_have_every_rank_once_on_a_large_table(spark):
    n = 1_000_000
    problems = spark.range(n).select(
        F.col("id").alias("eventid"), F.lit(0).alias("source"), F.lit(1).alias("objectid"),
        (F.xxhash64("id") % 500_000 + 1_796_000_000).alias("clock"),
        F.pmod(F.hash("id"), F.lit(6)).alias("severity"), F.lit("made up").alias("name"))
    ranked = problems_ranked(problems).withColumn("before", F.lag(F.struct(
        "severity", "clock", "eventid")).over(Window.partitionBy(F.floor(F.col("rank") / 1000)).orderBy("rank")))
    out = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count_if(
        F.struct("severity", "clock", "eventid") > F.col("before"))).first()
    assert tuple(out) == (n, 1, n, 0)


def test_trigger_flapping_counts_changes_across_hour_edges(spark):
    from vigil.operators.inventory import trigger_flapping

    hour = 1796079600  # a multiple of 3600
    # made-up events: trigger 7 flips every 10 minutes across two hours,
    # trigger 8 changes once; a repeated row and a non-trigger event change nothing
    values = [1, 0, 1, 0, 1, 0, 1, 0, 1, 0, 1, 0]
    rows = [(100 + k, 0, 0, 7, hour - 3600 + 600 * k, 0, v, 0, 3, "flap")
            for k, v in enumerate(values)]
    rows += [rows[3], (900, 3, 0, 7, hour + 5, 0, 1, 0, 0, "internal"),
             (300, 0, 0, 8, hour + 10, 0, 1, 0, 2, "once"),
             (301, 0, 0, 8, hour + 20, 0, 0, 0, 0, "once")]
    schema = ("eventid long, source int, object int, objectid long, clock long, ns int, "
              "value int, acknowledged int, severity int, name string")
    got = trigger_flapping(spark.createDataFrame(rows, schema), min_changes=1)
    counts = {(r.triggerid, int(r.hour.timestamp())): (r.events, r.changes) for r in got.collect()}
    # first hour: 6 events, 5 changes; second hour: its first event differs from the
    # last event of the first hour, so all 6 of its events are changes
    assert counts == {(7, hour - 3600): (6, 5), (7, hour): (6, 6), (8, hour): (2, 1)}


def test_host_availability_counts_up_down_and_other(spark):
    from decimal import Decimal

    from vigil.operators.inventory import host_availability

    # made-up inventory: one monitored host with an agent ping and an ICMP ping item
    hosts = spark.createDataFrame(
        [(1, "web", "Web", 0, 0, None), (2, "off", "Off", 1, 0, None)],
        "hostid long, host string, name string, status int, flags int, templateids array<long>")
    items = spark.createDataFrame(
        [(10, 1, "Agent ping", "agent.ping", 3, None, 0, 0),
         (11, 1, "ICMP ping", "icmpping[,4]", 3, None, 0, 0),
         (12, 1, "ICMP response", "icmppingsec", 0, "s", 0, 0),
         (20, 2, "Agent ping", "agent.ping", 3, None, 0, 0)],
        "itemid long, hostid long, name string, key_ string, value_type int, units string, "
        "status int, flags int")
    rows = [(10, AS_OF - 10 * k, 0, Decimal(v)) for k, v in enumerate([1, 1, 1, 0, 96])]
    rows += [rows[0], (11, AS_OF - 5, 0, Decimal(0)), (10, AS_OF - 90000, 0, Decimal(0)),
             (20, AS_OF - 5, 0, Decimal(1))]
    samples = spark.createDataFrame(rows, "itemid long, clock long, ns int, value decimal(20,0)")
    got = {r.itemid: (r.samples, r.up, r.down, r.other, r.availability)
           for r in host_availability(items, hosts, samples, AS_OF).collect()}
    assert got == {10: (5, 3, 1, 1, 0.75), 11: (1, 0, 1, 0, 0.0)}
