"""Stored graph tables: idempotent replay, no dangling edges, partial upserts, retention."""

from pyspark.sql import functions as F

from tests.fixtures import INVENTORY, T
from tests.tables import write_tables
from vigil.operators.samples import samples_by_class
from vigil.plans import sync
from vigil.plans.store import EDGE_TABLES, NODE_TABLES, GraphStore
from vigil.sources.reader import Sources

TABLES = ["host", "tag", "group", "interface", "template", "item", "trigger", "event"]


def _snapshot(store):
    out = {}
    for t in TABLES + list(EDGE_TABLES):
        df = store.table(t)
        if "sync" in df.columns:
            df = df.drop("sync")
        out[t] = sorted(map(str, df.collect()))
    return out


def test_replay_is_idempotent_and_edges_resolve(spark, odd, scratch):
    store = GraphStore(spark, f"{scratch}/graph")
    src = Sources(spark, odd)
    sync.graph_sync(store, src, as_of=T)
    first = _snapshot(store)
    sync.graph_sync(store, src, as_of=T + 300)
    assert _snapshot(store) == first
    assert {r.sync for r in store.table("host").collect()} == {T + 300}
    for edge, ((src_t, skey), (dst_t, dkey)) in EDGE_TABLES.items():
        e = store.table(edge)
        assert e.join(store.table(src_t), list(skey), "left_anti").count() == 0, edge
        assert e.join(store.table(dst_t), list(dkey), "left_anti").count() == 0, edge
        assert e.count() == e.distinct().count(), edge
    for node in TABLES:
        key = list(NODE_TABLES[node].key)
        t = store.table(node)
        assert t.count() == t.select(*key).distinct().count(), node


def test_bulk_load_converges_with_sync(spark, scratch, tmp_path):
    inv = write_tables(str(tmp_path), INVENTORY)
    store = GraphStore(spark, f"{scratch}/graph")
    src = Sources(spark, inv)
    sync.graph_sync(store, src, as_of=T)
    sync.bulk_inventory_load(store, src)
    hosts = {r.hostid: r for r in store.table("host").collect()}
    # the bulk load adds real hosts without an address and keeps sync-only properties
    assert sorted(hosts) == [1, 2, 3, 5]
    assert (hosts[1].ip, hosts[1].sync) == ("10.0.0.2", T)
    assert hosts[3].ip is None and hosts[3].host == "noip"
    assert dict(hosts[1].tags) == {"env": "stage", "Env": " prod"}
    # interface 12 had port NULL: the bulk load writes it as stored, replacing ''
    ifaces = {r.interfaceid: r for r in store.table("interface").collect()}
    assert ifaces[12].port is None and 77 in ifaces


def test_sample_table_upsert_and_retention(spark, odd, scratch):
    src = Sources(spark, odd)
    classified = samples_by_class(src.history, src.history_uint, src.host_items, src.hosts,
                                  src.interface, T, None)
    store = GraphStore(spark, f"{scratch}/samples")
    sync.load_host_samples(store, classified)
    stored = store.table("sample")
    n = stored.count()
    assert n == classified.select("itemid", "clock").distinct().count()
    sync.load_host_samples(store, classified)
    assert store.table("sample").count() == n
    cutoff = T - 7 * 86400
    store.drop_before("sample", cutoff)
    kept = store.table("sample")
    assert kept.filter(F.col("clock") < cutoff).count() == 0
    assert 0 < kept.count() == stored.filter(F.col("clock") >= cutoff).count() < n
    # rows that come again stay out
    sync.load_host_samples(store, classified)
    assert store.table("sample").count() == kept.count()


def test_trend_rows_are_stored_and_reloads_change_nothing(spark, odd, scratch):
    from vigil.plans import jobs

    store = GraphStore(spark, f"{scratch}/trends")
    first = sorted(map(tuple, jobs.item_trends(spark, odd, store=store).collect()))
    again = sorted(map(tuple, jobs.item_trends(spark, odd, store=store).collect()))
    # averages may differ in the last bit with the order partial sums are combined
    assert len(first) == len(again) > 0
    for a, b in zip(first, again):
        assert a[:5] == b[:5] and a[6] == b[6] and abs(a[5] - b[5]) <= 1e-9 * max(1.0, abs(a[5]))


def test_every_stored_sample_is_linked_from_host_and_item(spark, odd, scratch):
    src = Sources(spark, odd)
    store = GraphStore(spark, f"{scratch}/graph")
    sync.sync_hosts(store, src, T)
    sync.sync_items(store, src)
    classified = samples_by_class(src.history, src.history_uint, src.host_items, src.hosts,
                                  src.interface, T, 2)
    sync.load_host_samples(store, classified)
    stored = store.table("sample").count()
    assert stored > 0
    assert sync.has_sample_edges(store).count() == stored
    assert sync.host_sample_edges(store).count() == stored
