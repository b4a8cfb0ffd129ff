"""Parquet files of several layouts, read as one table."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from oracle import bag
from starmart.sources import read_changing_layouts

SCHEMA = StructType().add("id", LongType()).add("size", DoubleType()).add("name", StringType())


def test_columns_match_by_name_and_type(spark, scratch):
    files = [
        ("id bigint, size double, name string", [(1, 1.5, "a"), (1, 1.5, "a")]),
        ("` NAME` string, SIZE string, ID string", [("b", "2.5E3", "9007199254740993"), ("c", "1.5d", "x"), (None, " 7 ", "3.0")]),
        ("extra int, size int, id int", [(0, 4, 4)]),
    ]
    for schema, rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(scratch)
    table = read_changing_layouts(spark, scratch, SCHEMA, ("id",))
    assert table.schema == SCHEMA
    assert bag(table.collect()) == bag(
        [(1, 1.5, "a"), (1, 1.5, "a"), (9007199254740993, 2500.0, "b"), (None, None, "c"), (3, 7.0, None), (4, 4.0, None)]
    )


def test_faulty_files_are_refused(spark, scratch):
    with pytest.raises(FileNotFoundError):
        spark.createDataFrame([("a",)], "value string").write.text(f"{scratch}/text")
        read_changing_layouts(spark, f"{scratch}/text", SCHEMA)
    spark.createDataFrame([(1,)], "id int").write.parquet(f"{scratch}/files")
    with pytest.raises(ValueError, match="lacks size"):
        read_changing_layouts(spark, f"{scratch}/files", SCHEMA, ("id", "size"))
    spark.createDataFrame([(1, 2)], "id int, `id ` int").write.parquet(f"{scratch}/twice")
    with pytest.raises(ValueError, match="twice"):
        read_changing_layouts(spark, f"{scratch}/twice", SCHEMA)
