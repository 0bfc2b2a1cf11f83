"""Typed reads of monitoring source tables.

Exports are Parquet files named ``<table>.parquet`` in one directory. A read
checks the file's own schema against the declared one before anything runs:
a missing column or a type that cannot be read as declared raises
:class:`SourceSchemaError` instead of turning into silent nulls, which is what
``spark.read.schema(...)`` alone would do. Only the declared columns are
projected, so Catalyst prunes the scan to what each operator uses and pushes
its filters into the Parquet reader.

A live monitoring database is read the same way through JDBC, split into
parallel range partitions on a numeric key column.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.sources.schemas import NULLABLE, SOURCE_SCHEMAS


class SourceSchemaError(ValueError):
    """A source table does not match its declared schema."""


_WIDENINGS = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.IntegerType),
    (T.ByteType, T.LongType),
    (T.FloatType, T.DoubleType),
}


def _readable_as(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(actual, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (actual.precision - actual.scale <= declared.precision - declared.scale
                and actual.scale <= declared.scale)
    if isinstance(actual, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _readable_as(actual.elementType, declared.elementType)
    if isinstance(actual, T.StringType) and isinstance(declared, T.StringType):
        return True
    return (type(actual), type(declared)) in _WIDENINGS


def conform(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Project ``df`` onto ``declared``, failing on missing or unreadable columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _readable_as(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SourceSchemaError(f"{table}: " + "; ".join(problems))
    return df.select([
        df[f.name] if actual[f.name] == f.dataType else df[f.name].cast(f.dataType).alias(f.name)
        for f in declared.fields
    ])


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet`` (a file or a folder of part files) with its
    declared schema; a folder named ``<source_dir>/<table>`` is read when that is absent."""
    declared = SOURCE_SCHEMAS[table]
    base = source_dir.rstrip("/")
    try:
        df = spark.read.parquet(f"{base}/{table}.parquet")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        df = spark.read.parquet(f"{base}/{table}")
    return conform(df, declared, table)


def read_source_jdbc(spark: SparkSession, url: str, table: str, *,
                     partition_column: str | None = None,
                     lower_bound: int | None = None,
                     upper_bound: int | None = None,
                     num_partitions: int | None = None,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read a monitoring table from a database through JDBC.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel, one per task; rows outside the bounds still
    land in the first or last partition, so nothing is dropped.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, SOURCE_SCHEMAS[table], table)


class Sources:
    """The monitoring source tables of one export directory, read on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def hosts(self) -> DataFrame:
        return self.table("hosts")

    @cached_property
    def interface(self) -> DataFrame:
        return self.table("interface")

    @cached_property
    def host_tag(self) -> DataFrame:
        return self.table("host_tag")

    @cached_property
    def hstgrp(self) -> DataFrame:
        return self.table("hstgrp")

    @cached_property
    def hosts_groups(self) -> DataFrame:
        return self.table("hosts_groups")

    @cached_property
    def host_items(self) -> DataFrame:
        return self.table("host_items")

    @cached_property
    def triggers(self) -> DataFrame:
        return self.table("triggers")

    @cached_property
    def trigger_functions(self) -> DataFrame:
        return self.table("trigger_functions")

    @cached_property
    def event_log(self) -> DataFrame:
        return self.table("event_log")

    @cached_property
    def problem(self) -> DataFrame:
        return self.table("problem")

    @cached_property
    def history(self) -> DataFrame:
        return self.table("history")

    @cached_property
    def history_uint(self) -> DataFrame:
        return self.table("history_uint")


def read_stream(spark: SparkSession, location: str, table: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a monitoring table as a stream of Parquet files arriving under ``location``.

    ``glob`` selects the table's files by name (default ``<table>.parquet``,
    the export layout); a landing folder that receives one file per batch
    passes its own pattern. Files are read with the declared schema. A column
    that a file lacks would come as nulls; if it is one that always has a value, the stream fails instead.
    """
    reader = (spark.readStream.schema(SOURCE_SCHEMAS[table])
              .option("pathGlobFilter", glob or f"{table}.parquet"))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows, optional = reader.parquet(location), NULLABLE.get(table, set())
    return rows.select(*[F.col(c) if c in optional else F.coalesce(
        F.col(c), F.raise_error(F.lit(f"{table}: column {c} is missing or null"))).alias(c) for c in rows.columns])
