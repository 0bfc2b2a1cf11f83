"""Replayed and failed micro-batches: a replay changes nothing, a failure commits nothing."""

import pytest

from vigil.plans import sync
from vigil.plans.store import GraphStore

AS_OF = 1796083200


def _rows(df):
    return sorted(map(str, df.collect()))


def test_partial_writers_keep_each_others_columns(spark, scratch):
    store = GraphStore(spark, f"{scratch}/store")
    store.upsert("host", spark.createDataFrame([(1, "a", "A", 0)], "hostid long, host string, name string, status int"))
    store.upsert("host", spark.createDataFrame([(1, {"env": "x"}), (2, {})], "hostid long, tags map<string,string>"))
    store.upsert("host", spark.createDataFrame([(1, "b", None, 1)], "hostid long, host string, name string, status int"))
    assert {r.hostid: (r.host, r.name, r.status, r.tags, r.ip) for r in store.table("host").collect()} == {
        1: ("b", None, 1, {"env": "x"}, None), 2: (None, None, None, {}, None)}
    with pytest.raises(ValueError):
        store.upsert("host", spark.createDataFrame([(1, "b")], "hostid long, host string"))


def test_edges_show_once_both_nodes_exist(spark, scratch):
    store = GraphStore(spark, f"{scratch}/store")
    edge = spark.createDataFrame([(1, 7), (1, 7), (2, 7)], "hostid long, groupid long")
    store.merge_edges("member_of", edge)
    assert store.table("member_of").count() == 0
    store.upsert("group", spark.createDataFrame([(7, "g")], "groupid long, name string"))
    store.upsert("host", spark.createDataFrame([(1, "a", "A", 0)], "hostid long, host string, name string, status int"))
    assert [tuple(r) for r in store.table("member_of").collect()] == [(1, 7)]
