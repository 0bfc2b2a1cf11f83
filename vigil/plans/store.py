"""Keyed node and edge tables of the topology graph, as Parquet folders that only grow.

A write appends the rows of its batch and nothing else, so a small batch costs little
however much is stored, and any number of executors write at once. Reading reduces the rows
by key. Graph MERGE semantics follow from the reduction: a key takes the values written last
and keeps the properties that the last writer did not set; where a table names
``newest`` columns, the row with the greatest ones wins instead, whenever it arrived.
A batch that is written twice, or was cut off half-way and comes again,
leaves the tables as if it had come once.

An edge is stored as it arrives and shows once both its nodes exist, whichever
comes first. No file is deleted: taking back a node or an edge appends a row that says so, and a
later write brings the key back without its old properties. Retention stores a horizon, and reads
leave out what lies before it, whole days without opening their files.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.timeutil import utc_day
from vigil.sources.schemas import SOURCE_SCHEMAS

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class TableSpec:
    """Key, schema, and what decides between rows of one key.

    ``newest`` columns rank rows before the time of writing does. ``facets``
    are columns that some writers set without the others (default: all are set together).
    ``by_day`` tables have a ``day`` column that depends on the key alone; they are stored by it.
    """

    key: tuple[str, ...]
    schema: T.StructType
    newest: tuple[str, ...] = ()
    facets: tuple[tuple[str, ...], ...] = ()
    by_day: bool = False

    def values(self) -> list[str]:
        fixed = (*self.key, "day") if self.by_day else self.key
        return [f for f in self.schema.fieldNames() if f not in fixed]

    def parts(self) -> tuple[tuple[str, ...], ...]:
        return self.facets or (tuple(self.values()),)


NODE_TABLES: dict[str, TableSpec] = {
    "host": TableSpec(("hostid",), _schema(
        ("hostid", L), ("host", S), ("name", S), ("status", I), ("status_txt", S), ("ip", S),
        ("dns", S), ("port", S), ("sync", L), ("tags", T.MapType(S, S))),
        facets=(("host", "name", "status"), ("status_txt", "ip", "dns", "port", "sync"), ("tags",))),
    "tag": TableSpec(("tag", "value"), _schema(("tag", S), ("value", S))),
    "group": TableSpec(("groupid",), _schema(("groupid", L), ("name", S))),
    "interface": TableSpec(("interfaceid",), _schema(
        ("interfaceid", L), ("ip", S), ("dns", S), ("port", S), ("type", I), ("main", I))),
    "template": TableSpec(("templateid",), _schema(("templateid", L), ("name", S))),
    "item": TableSpec(("itemid",), _schema(
        ("itemid", L), ("name", S), ("key_", S), ("value_type", I), ("units", S))),
    "trigger": TableSpec(("triggerid",), _schema(
        ("triggerid", L), ("description", S), ("priority", I), ("value", I))),
    "event": TableSpec(("eventid",), _schema(
        ("eventid", L), ("triggerid", L), ("clock", L), ("ts", T.TimestampType()), ("value", I),
        ("severity", I), ("name", S), ("active", T.BooleanType())),
        # a problem outranks the event that it belongs to
        newest=("active",), facets=(("triggerid", "clock", "ts", "severity"), ("value",), ("name", "active"))),
    "sample": TableSpec(("itemid", "clock"), _schema(
        ("itemid", L), ("clock", L), ("ns", I), ("tie", I), ("sample_key", S), ("hostid", L), ("host", S),
        ("item_name", S), ("units", S), ("metric_class", S), ("value_kind", S), ("value", D),
        ("value_uint", T.DecimalType(20, 0)), ("ts", T.TimestampType()), ("day", T.DateType())),
        newest=("ns", "tie", "value_kind"),
        facets=(("ns", "tie", "sample_key", "value_kind", "value", "value_uint", "ts"),
                ("hostid", "host", "item_name", "units", "metric_class")), by_day=True),
    # Every classified sample, also those that share an item and a clock.
    "stored_sample": TableSpec(("itemid", "clock", "ns", "value_kind"), _schema(
        ("itemid", L), ("clock", L), ("ns", I), ("value_kind", S), ("value", D),
        ("value_uint", T.DecimalType(20, 0)), ("day", T.DateType())), by_day=True),
    # Tables that hold the state of continuous jobs.
    "problem_event": TableSpec(("eventid",), _schema(
        ("eventid", L), ("objectid", L), ("clock", L), ("severity", I), ("hour", L),
        ("day", T.DateType())), by_day=True),
    "event_rate": TableSpec(("hour", "severity"), _schema(
        ("hour", L), ("severity", I), ("problems", L), ("triggers", L))),
    "cpu_sample": TableSpec(("itemid", "clock", "ns"), _schema(
        ("itemid", L), ("clock", L), ("ns", I), ("host", S), ("value", D), ("bucket", L),
        ("day", T.DateType())), by_day=True),
    # Percent samples that alerts are judged by, and one row per hour of an item with what they say.
    "alert_sample": TableSpec(("itemid", "clock", "ns", "tie"), _schema(
        ("itemid", L), ("clock", L), ("ns", I), ("tie", I), ("value", D), ("excess", D), ("day", T.DateType())), by_day=True),
    "alert_hour": TableSpec(("itemid", "bucket"), _schema(
        ("itemid", L), ("bucket", L), ("first_clock", L), ("calm", L), ("runs", T.ArrayType(_schema(
            ("before", L), ("start", _schema(("clock", L), ("ns", I))), ("end_clock", L), ("next_clock", L),
            ("worst", _schema(("excess", D), ("value", D)))))))),
    # Hourly roll-ups of an item's samples. They can be merged, and outlive the samples: a
    # roll-up of what is left of an hour has fewer of them and does not replace a fuller one.
    "trend": TableSpec(("itemid", "hour"), _schema(
        ("itemid", L), ("hour", L), ("num", L), ("total", D), ("low", D), ("high", D)), newest=("num",)),
    # Inventory and problems as they arrive, for jobs that run while these change.
    "live_hosts": TableSpec(("hostid",), SOURCE_SCHEMAS["hosts"]),
    "live_interface": TableSpec(("interfaceid",), SOURCE_SCHEMAS["interface"]),
    "live_host_items": TableSpec(("itemid",), SOURCE_SCHEMAS["host_items"]),
    "live_trigger_functions": TableSpec(("functionid",), SOURCE_SCHEMAS["trigger_functions"]),
    "live_problem": TableSpec(("eventid",), SOURCE_SCHEMAS["problem"], newest=("r_eventid",)),
    "live_sample": TableSpec(("itemid",), _schema(
        ("itemid", L), ("clock", L), ("ns", I), ("tie", I), ("value", D)), newest=("clock", "ns", "tie")),
    "latest_sample": TableSpec(("itemid",), _schema(
        ("itemid", L), ("clock", L), ("ns", I), ("tie", I), ("value", D),
        ("value_uint", T.DecimalType(20, 0)), ("value_kind", S)), newest=("clock", "ns", "tie")),
    "item_trend": TableSpec(("itemid", "value_kind", "hour"), _schema(
        ("itemid", L), ("value_kind", S), ("hour", T.TimestampType()), ("num", L),
        ("value_min", D), ("value_avg", D), ("value_max", D))),
    # One row per hour of an item: its calm samples, and its runs above the threshold.
    "breach_bucket": TableSpec(("itemid", "bucket"), _schema(
        ("itemid", L), ("bucket", L), ("nb", L), ("runs", T.ArrayType(_schema(
            ("grp", L), ("start_clock", L), ("end_clock", L), ("samples", L), ("max_value", D)))))),
}

# Edge tables: (source node table, source key), (target node table, target key).
EDGE_TABLES: dict[str, tuple[tuple[str, tuple[str, ...]], tuple[str, tuple[str, ...]]]] = {
    "member_of": (("host", ("hostid",)), ("group", ("groupid",))),
    "has_interface": (("host", ("hostid",)), ("interface", ("interfaceid",))),
    "has_tag": (("host", ("hostid",)), ("tag", ("tag", "value"))),
    "uses_template": (("host", ("hostid",)), ("template", ("templateid",))),
    "has_item": (("host", ("hostid",)), ("item", ("itemid",))),
    "has_trigger": (("host", ("hostid",)), ("trigger", ("triggerid",))),
    "raised": (("trigger", ("triggerid",)), ("event", ("eventid",))),
}

NODE_LABELS = {"host": "Host", "group": "Group", "interface": "Interface", "tag": "Tag",
               "template": "Template", "item": "Item", "trigger": "Trigger", "event": "Event",
               "sample": "Sample"}


def edge_schema(name: str) -> T.StructType:
    (src, skey), (dst, dkey) = EDGE_TABLES[name]
    fields = []
    for table, keys in ((src, skey), (dst, dkey)):
        spec = NODE_TABLES[table].schema
        fields += [spec[k] for k in keys]
    return T.StructType(fields)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; graph tables need a shared folder")
    return root.rstrip("/")


class GraphStore:
    """Node and edge tables under one root folder.

    With ``only_changes``, a write first leaves out rows that the table holds already. That takes a
    join with the stored rows, and pays where most of a batch is known, as in a repeated refresh.
    With ``since`` (nanoseconds since the epoch), reads see only what was written from then on, as if
    the tables had been empty before.
    """

    def __init__(self, spark: SparkSession, root: str, only_changes: bool = False, since: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.only_changes = only_changes
        self.since = since

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "graph") -> GraphStore:
        """An empty store in a new folder under the session's checkpoint directory."""
        return cls(spark, f"{checkpoint_root(spark)}/vigil-{name}-{uuid.uuid4().hex}")

    def checkpoint(self, name: str) -> str:
        """Checkpoint folder of a continuous job that writes into this store."""
        return f"{self.root}/_checkpoints/{name}"

    # -- reads --------------------------------------------------------------------
    def _rows(self, table: str, schema: T.StructType) -> DataFrame | None:
        """All appended rows of a table; None if there was no write yet."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def has(self, table: str) -> bool:
        """Whether anything was ever written to ``table``."""
        return self._rows(table, _schema(("day", S))) is not None

    def table(self, table: str, where: Column | None = None) -> DataFrame:
        """The current rows of a node or edge table (empty with its schema if never written).

        ``where`` may name key columns and ``day``; it reaches the scan.
        """
        if table in EDGE_TABLES:
            return self._edges(table)
        spec = NODE_TABLES[table]
        rows = self._rows(table, _stored_schema(spec))
        if rows is None:
            return self.spark.createDataFrame([], spec.schema)
        cutoff = self.horizon(table) if spec.by_day else None
        if self.since is not None:
            rows = rows.where(F.col(_WRITTEN) >= self.since)
        if cutoff is not None:
            rows = rows.where((F.col("day") >= utc_day(F.lit(cutoff))) & (F.col("clock") >= cutoff))
        if where is not None:
            rows = rows.where(where)
        return _current(rows, spec)

    def _edges(self, table: str) -> DataFrame:
        """Distinct edges whose two nodes exist."""
        found = self._known_edges(table)
        if found is None:
            return self.spark.createDataFrame([], edge_schema(table))
        for node, key in EDGE_TABLES[table]:
            found = found.join(self.table(node).select(*key), list(key), "left_semi")
        return found.select(*edge_schema(table).fieldNames())

    def _known_edges(self, table: str) -> DataFrame | None:
        """Distinct edges that were not taken back, with or without their nodes; None if there was no write yet."""
        schema = edge_schema(table)
        rows = self._rows(table, T.StructType([*schema.fields, *_STAMP]))
        if rows is None:
            return None
        if self.since is not None:
            rows = rows.where(F.col(_WRITTEN) >= self.since)
        return _without_removed(rows.groupBy(*schema.fieldNames()).agg(_last())).select(*schema.fieldNames())

    # -- writes -------------------------------------------------------------------
    def _append(self, table: str, rows: DataFrame, by_day: bool = False) -> None:
        if by_day:
            # gather each day into few files; adaptive execution still splits a large one
            rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{self.root}/{table}")
        else:
            rows.write.mode("append").parquet(f"{self.root}/{table}")

    def upsert(self, table: str, batch: DataFrame, columns: list[str] | None = None) -> None:
        """Insert or update nodes by key; only ``columns`` change (default: all in the batch).

        ``columns`` are one or more whole facets of the table.
        """
        spec = NODE_TABLES[table]
        given = set(batch.columns if columns is None else columns) - {*spec.key, "day"}
        facets = sum(1 << i for i, f in enumerate(spec.parts()) if given & set(f))
        split = [f for f in spec.parts() if given & set(f) and not given >= set(f) - {"tie"}]
        if split:
            raise ValueError(f"{table}: {split[0]} are written together")
        if self.only_changes and self.has(table):
            batch = _unlike(batch, self.table(table), [*spec.key, *[c for c in spec.values() if c in given]])
        kept = {*spec.key, *given} | ({"day"} if spec.by_day else set())
        rows = batch.select(*[(F.col(f.name) if f.name in kept and f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                              for f in spec.schema.fields],
                            *_stamped(facets))
        self._append(table, rows, spec.by_day)

    def merge_edges(self, table: str, edges: DataFrame) -> None:
        """Add edges; one that is there already, or has no node at an end, changes nothing."""
        edges = edges.select(*edge_schema(table).fieldNames())
        stored = self._known_edges(table) if self.only_changes else None
        edges = edges if stored is None else _unlike(edges, stored, edges.columns).distinct()
        self._append(table, edges.select("*", *_stamped(0)))

    def remove(self, table: str, keys: DataFrame) -> DataFrame:
        """Take back the nodes or edges with these keys, and return the keys as they were stored.

        Edges of a removed node no longer show, but do so again if the node comes back; remove them too where
        they should not. Tables in which other columns than the time of writing rank the rows keep theirs.
        """
        spec = NODE_TABLES.get(table)
        if spec and (spec.newest or spec.by_day):
            raise ValueError(f"{table}: rows of this table are history and stay")
        schema = spec.schema if spec else edge_schema(table)
        key = list(spec.key) if spec else schema.fieldNames()
        written = time.time_ns()
        self._append(table, keys.select(*[(F.col(f.name) if f.name in key else F.lit(None)).cast(f.dataType).alias(f.name)
                                          for f in schema.fields], *_stamped(_REMOVED, written)))
        stored = self._rows(table, T.StructType([*schema.fields, *_STAMP]))
        return stored.where((F.col(_WRITTEN) == written) & (F.col(_FACETS) == _REMOVED)).select(*key)

    # -- retention ----------------------------------------------------------------
    def drop_before(self, table: str, cutoff: int) -> None:
        """Leave out rows with ``clock < cutoff`` from now on, also those written later.

        Their files stay until the storage expires them.
        """
        row = self.spark.range(1).select(F.lit(table).alias("table"), F.lit(int(cutoff)).cast("long").alias("cutoff"))
        self._append("_horizon", row)

    def horizon(self, table: str) -> int | None:
        """The latest time given to :meth:`drop_before`."""
        rows = self._rows("_horizon", _schema(("table", S), ("cutoff", L)))
        return None if rows is None else rows.where(F.col("table") == table).agg(F.max("cutoff")).first()[0]


# Each row says when it was written and which facets it sets, as bits. One that takes its key back sets all
# of them, to null.
_WRITTEN, _FACETS, _REMOVED = "_written", "_facets", -1
_STAMP = (T.StructField(_WRITTEN, L), T.StructField(_FACETS, I))


def _last() -> Column:
    return F.max_by(_FACETS, _WRITTEN).alias("_last")


def _stamped(facets: int, written: int | None = None) -> list[Column]:
    return [F.lit(time.time_ns() if written is None else written).alias(_WRITTEN), F.lit(facets).alias(_FACETS)]


def _without_removed(rows: DataFrame) -> DataFrame:
    """Rows whose key was not taken back by its last write."""
    return rows.where(F.coalesce("_last", F.lit(0)) != _REMOVED)


def _unlike(rows: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of which ``stored`` has no equal in ``columns``."""
    known = stored.select(*[F.col(c).alias(f"_known_{c}") for c in columns])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in columns])
    return rows.join(known, same, "left_anti")


def _stored_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([*spec.schema.fields, *_STAMP])


def _current(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key: of each facet, the values that rank highest among the rows that set it."""
    fixed = [*spec.key, "day"] if spec.by_day else list(spec.key)
    if not spec.values():
        return _without_removed(rows.groupBy(*fixed).agg(_last())).select(*fixed)
    order = F.struct(*spec.newest, _WRITTEN) if spec.newest else F.col(_WRITTEN)
    parts = spec.parts()
    removable = not spec.newest and not spec.by_day
    best = rows.groupBy(*fixed).agg(*[
        F.max_by(F.struct(*facet), order if len(parts) == 1 else F.when(F.col(_FACETS).bitwiseAND(1 << i) != 0, order)).alias(f"_{i}")
        for i, facet in enumerate(parts)], *([_last()] if removable else []))
    best = _without_removed(best) if removable else best
    return best.select(*fixed, *[f"_{i}.*" for i in range(len(parts))]).select(*spec.schema.fieldNames())
