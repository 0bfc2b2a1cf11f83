"""Host status from streams that arrive in any order, against the same answer from whole tables."""

import os
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from vigil.plans import jobs
from vigil.sources.reader import read_stream

TABLES = ("hosts", "interface", "host_items", "trigger_functions", "problem", "history", "history_uint")
GLOB = {t: f"{t}-[0-9]*.parquet" for t in TABLES}


def expected(spark, source):
    """From whole tables, by way of other jobs."""
    newest, worst, count = {}, {}, defaultdict(int)
    for r in jobs.samples_by_class(spark, source, days=None).collect():
        order = (r.clock, r.ns, r.value_kind == "uint")
        if order > newest.get((r.hostid, r.itemid), ((0,),))[0]:
            newest[r.hostid, r.itemid] = (order, r)
    for r in jobs.problems_by_host(spark, source).collect():
        count[r.hostid] += r.problems
        worst[r.hostid] = max(worst.get(r.hostid, 0), r.severity)
    own = defaultdict(list)
    for (hostid, _), (_, r) in newest.items():
        own[hostid].append(r)
    for h in jobs.graph_hosts(spark, source).collect():
        def load(kind):
            return max((r.value for r in own[h.hostid] if r.metric_class == kind and r.units == "%"), default=None)
        yield (h.hostid, h.host, count[h.hostid], worst.get(h.hostid), load("cpu"), load("memory"), load("disk"),
               max((r.clock for r in own[h.hostid]), default=None))


def test_a_file_without_a_column_stops_the_stream(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    # A made-up damaged export: history without ns.
    pq.write_table(pa.table({"itemid": [1], "clock": [2], "value": [1.0]}), f"{scratch}/landing/history.parquet")
    query = (read_stream(spark, f"{scratch}/landing", "history").writeStream.format("noop")
             .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start())
    with pytest.raises(Exception, match="column ns is missing"):
        query.awaitTermination()
