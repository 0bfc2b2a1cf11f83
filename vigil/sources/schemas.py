"""Declared schemas of the monitoring source tables.

Each source table is read with exactly these columns and types. Ids are
64-bit, codes are 32-bit, times are epoch seconds and unsigned 64-bit sample
values are ``decimal(20,0)`` because they do not fit a signed long.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "hosts": _struct(
        ("hostid", L), ("host", S), ("name", S), ("status", I), ("flags", I),
        ("templateids", T.ArrayType(L)),
    ),
    "interface": _struct(
        ("interfaceid", L), ("hostid", L), ("ip", S), ("dns", S), ("port", S),
        ("type", I), ("main", I), ("useip", I),
    ),
    "host_tag": _struct(("hosttagid", L), ("hostid", L), ("tag", S), ("value", S)),
    "hstgrp": _struct(("groupid", L), ("name", S), ("flags", I), ("type", I)),
    "hosts_groups": _struct(("hostgroupid", L), ("hostid", L), ("groupid", L)),
    "host_items": _struct(
        ("itemid", L), ("hostid", L), ("name", S), ("key_", S), ("value_type", I),
        ("units", S), ("status", I), ("flags", I),
    ),
    "triggers": _struct(
        ("triggerid", L), ("description", S), ("priority", I), ("value", I),
        ("status", I), ("flags", I),
    ),
    "trigger_functions": _struct(
        ("functionid", L), ("triggerid", L), ("itemid", L), ("name", S), ("parameter", S),
    ),
    "event_log": _struct(
        ("eventid", L), ("source", I), ("object", I), ("objectid", L), ("clock", L),
        ("ns", I), ("value", I), ("acknowledged", I), ("severity", I), ("name", S),
    ),
    "problem": _struct(
        ("eventid", L), ("source", I), ("object", I), ("objectid", L), ("clock", L),
        ("ns", I), ("r_eventid", L), ("r_clock", L), ("severity", I),
        ("acknowledged", I), ("name", S),
    ),
    "history": _struct(("itemid", L), ("clock", L), ("value", T.DoubleType()), ("ns", I)),
    "history_uint": _struct(
        ("itemid", L), ("clock", L), ("value", T.DecimalType(20, 0)), ("ns", I),
    ),
}

# Columns that may be empty; any other column has a value in every row.
NULLABLE: dict[str, set[str]] = {
    "hosts": {"templateids"},
    "interface": {"ip", "dns", "port"},
    "host_tag": {"value"},
    "host_items": {"units"},
    "problem": {"r_eventid", "r_clock"},
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
