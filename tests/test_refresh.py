"""A graph that is refreshed again and again, against the same figures computed in plain Python."""

import pyarrow.parquet as pq
import pytest

from vigil.plans import jobs
from vigil.plans.store import GraphStore

CYCLES = (1795824000, 1795910400, 1795996800, 1796083200)


def _expected(source, triggers):
    """Per cycle: event nodes, active ones, and pairs of a known trigger and an event."""
    events = [r for r in pq.read_table(f"{source}/event_log.parquet").to_pylist()
              if r["source"] == 0 and r["object"] == 0 and r["clock"] > CYCLES[0] - 604800]
    problems = [r for r in pq.read_table(f"{source}/problem.parquet").to_pylist() if r["source"] == 0]
    for cycle in CYCLES:
        seen = [[r for r in rows if cycle == CYCLES[-1] or r["clock"] <= cycle] for rows in (events, problems)]
        both = seen[0] + seen[1]
        yield (len({r["eventid"] for r in both}), len({r["eventid"] for r in seen[1]}),
               len({(r["objectid"], r["eventid"]) for r in both if r["objectid"] in triggers}))


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_refreshed_graph(spark, odd, scratch, dataset):
    source = odd.replace("odd", dataset)
    store = GraphStore(spark, f"{scratch}/graph")
    rows = jobs.graph_refresh(spark, source, store=store).collect()
    triggers = {r.triggerid for r in jobs.trigger_hosts(spark, source).collect()}
    want = list(_expected(source, triggers))
    assert [tuple(r)[2:] for r in rows] == want
    assert [r.cycle for r in rows] == list(CYCLES)
    assert [r.added for r in rows] == [b[0] - a[0] for a, b in zip([(0,), *want], want)]
    if dataset == "odd":
        written = {t: store._rows(t, store.table(t).schema).count() for t in ("event", "raised", "item", "has_item", "has_tag")}
        again = jobs.graph_refresh(spark, source, cycles=CYCLES[-1:], backfill=604800 - 3 * 86400, store=store).collect()
        assert [tuple(r) for r in again] == [(CYCLES[-1], 0, *want[-1])]
        assert written == {t: store._rows(t, store.table(t).schema).count() for t in written}
