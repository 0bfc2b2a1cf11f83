"""Nodes and edges that are taken back from a stored graph."""

import pytest

from tests.fixtures import INVENTORY, T
from tests.tables import write_tables
from vigil.plans import sync
from vigil.plans.store import EDGE_TABLES, NODE_TABLES, GraphStore
from vigil.sources.reader import Sources


def _graph(store):
    tables = ["host", "tag", "group", "interface", "template", "item", "trigger", *EDGE_TABLES]
    return {t: sorted(map(str, store.table(t).collect())) for t in tables}


def test_a_cleaned_graph_equals_a_new_one(spark, scratch, tmp_path):
    def without(table, key, *ids):
        return [r for r in INVENTORY[table] if r[key] not in ids]

    (tmp_path / "full").mkdir()
    (tmp_path / "left").mkdir()
    full = Sources(spark, write_tables(str(tmp_path / "full"), INVENTORY))
    # Host 3 is deleted with all that belongs to it; host 1 loses one tag and one interface.
    left = Sources(spark, write_tables(str(tmp_path / "left"), INVENTORY | {
        "hosts": without("hosts", "hostid", 3), "interface": without("interface", "interfaceid", 11, 31),
        "host_tag": without("host_tag", "hosttagid", 2, 4), "hosts_groups": without("hosts_groups", "hostid", 3),
        "host_items": without("host_items", "hostid", 3)}))
    store, new = GraphStore(spark, f"{scratch}/graph"), GraphStore(spark, f"{scratch}/new")
    sync.graph_sync(store, full, T)
    before, events = _graph(store), store.table("event").count()
    removed = {r.type: r.removed for r in sync.clean_up(store, left, T + 1).collect()}
    sync.graph_sync(new, left, T + 1)
    assert _graph(store) == _graph(new) != before
    assert store.table("event").count() == events
    assert removed["Interface"] == 2 and removed["has_tag"] >= 1
    assert not any(r.removed for r in sync.clean_up(store, left, T + 1).collect())
    # what comes back at the source comes back in the graph
    sync.graph_sync(store, full, T)
    assert _graph(store) == before


def test_a_node_comes_back_without_its_old_properties(spark, scratch):
    store = GraphStore(spark, f"{scratch}/graph")
    host = spark.createDataFrame([(1, "web", "Web", 0, {"env": "prod"})], "hostid long, host string, name string, status int, tags map<string,string>")
    store.upsert("host", host.drop("tags"))
    store.upsert("host", host.select("hostid", "tags"))
    assert [r.hostid for r in store.remove("host", store.table("host")).collect()] == [1]
    assert store.table("host").count() == 0
    store.upsert("host", host.drop("tags"))
    assert [(r.name, r.tags) for r in store.table("host").collect()] == [("Web", None)]


def test_history_stays(spark, scratch):
    store = GraphStore(spark, f"{scratch}/graph")
    with pytest.raises(ValueError, match="history"):
        store.remove("event", spark.createDataFrame([], NODE_TABLES["event"].schema))
