"""Previews and JSON-rendered rows round-trip to rows of their tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import bag
from starmart.functions.parse import row_json
from starmart.operators.sampling import preview
from starmart.plans import warehouse
from starmart.plans.arrivals import DIMENSION_SCHEMAS, FACT_SCHEMA
from starmart.plans.star import Star


def test_preview_is_a_row_of_its_table(spark, small_tables):
    star = Star.from_tables(spark, small_tables)
    tables = {**star.dims, "arrivals": star.fact}
    schemas = {**DIMENSION_SCHEMAS, "arrivals": FACT_SCHEMA}
    for row in preview(tables).collect():
        parsed = spark.createDataFrame([(row.preview,)], "j string").select(
            F.from_json("j", schemas[row.relation]).alias("r")
        ).select("r.*")
        # exceptAll compares NULLs as equal, so an empty difference means the row is in the table.
        assert parsed.count() == 1 and parsed.exceptAll(tables[row.relation]).isEmpty(), row.relation


def test_dimension_json_round_trip(spark, small_tables, scratch):
    star = Star.from_tables(spark, small_tables)
    root = os.path.join(scratch, "dims")
    warehouse.write_dimensions(star.dims, root)
    for name, stored in warehouse.read_dimensions(spark, root).items():
        rendered = stored.select(row_json(*stored.columns).alias("j"))
        back = rendered.select(F.from_json("j", DIMENSION_SCHEMAS[name]).alias("r")).select("r.*")
        assert bag(back.collect()) == bag(star.dims[name].collect()), name
        assert rendered.where(F.col("j").contains(":null")).count() == 0
