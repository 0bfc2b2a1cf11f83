"""Typed reads of the monitoring source tables (Parquet exports or JDBC)."""

from vigil.sources.reader import (
    Sources,
    SourceSchemaError,
    conform,
    read_source,
    read_source_jdbc,
    read_stream,
)
from vigil.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

__all__ = [
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "SourceSchemaError",
    "Sources",
    "conform",
    "read_source",
    "read_source_jdbc",
    "read_stream",
]
