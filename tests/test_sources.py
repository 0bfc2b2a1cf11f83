"""Typed source reads: declared schema, no silent nulls, no row dropped."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vigil.plans import jobs
from vigil.sources import SourceSchemaError, read_source


def test_scan_keeps_every_row(spark, sf0001):
    df = jobs.source_scan(spark, sf0001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("itemid", "bigint"), ("clock", "bigint"), ("value", "double"), ("ns", "int")]
    assert df.count() == pq.ParquetFile(f"{sf0001}/history.parquet").metadata.num_rows
    assert df.repartition(7).count() == df.count()


def test_missing_column_is_an_error(spark, tmp_path):
    pq.write_table(pa.table({"itemid": [1], "clock": [2], "value": [1.0]}),
                   f"{tmp_path}/history.parquet")
    with pytest.raises(SourceSchemaError, match="missing column ns"):
        read_source(spark, str(tmp_path), "history")


def test_unreadable_type_is_an_error(spark, tmp_path):
    pq.write_table(pa.table({"itemid": ["a"], "clock": [2], "value": [1.0],
                             "ns": pa.array([1], pa.int32())}), f"{tmp_path}/history.parquet")
    with pytest.raises(SourceSchemaError, match="itemid"):
        read_source(spark, str(tmp_path), "history")


def test_narrower_integers_widen(spark, tmp_path):
    pq.write_table(pa.table({"itemid": pa.array([1], pa.int32()), "clock": [2],
                             "value": [1.0], "ns": pa.array([1], pa.int32())}),
                   f"{tmp_path}/history.parquet")
    df = read_source(spark, str(tmp_path), "history")
    assert df.schema["itemid"].dataType.simpleString() == "bigint"


def test_folder_exports_are_read(spark, tmp_path):
    folder = tmp_path / "history"
    folder.mkdir()
    for k in range(3):
        pq.write_table(pa.table({"itemid": [k], "clock": [2], "value": [1.0],
                                 "ns": pa.array([k], pa.int32())}),
                       f"{folder}/part-{k}.parquet")
    df = read_source(spark, str(tmp_path), "history")
    assert sorted(r.itemid for r in df.collect()) == [0, 1, 2]


def test_session_settings_keep_what_is_set(spark):
    from vigil.plans.session import RECOMMENDED, configure

    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == RECOMMENDED[
        "spark.sql.adaptive.skewJoin.enabled"]
