"""Write small source tables for tests, as ``<table>.parquet`` files with the declared schema."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from vigil.sources.schemas import SOURCE_SCHEMAS

_ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "decimal(20,0)": pa.decimal128(20, 0),
    "array<bigint>": pa.list_(pa.int64()),
}


def arrow_schema(table: str) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[f.dataType.simpleString()])
                      for f in SOURCE_SCHEMAS[table].fields])


def write_table(folder: str, table: str, rows: list[dict], name: str | None = None) -> None:
    schema = arrow_schema(table)
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    if table == "history_uint":
        cols["value"] = [None if v is None else Decimal(v) for v in cols["value"]]
    pq.write_table(pa.table(cols, schema=schema), f"{folder}/{name or table}.parquet")


def write_tables(folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every source table (missing ones empty) into ``folder``."""
    for table in SOURCE_SCHEMAS:
        write_table(folder, table, tables.get(table, []))
    return folder
