"""Parquet files whose layout changed over time, read as one table.

Spark reads a directory against one schema. Files that store a column under
another spelling or as another type would then give NULLs or stop the job.
Here files are grouped by layout, every group is read as it was written, and
its columns are matched by name and brought to their declared types.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType, StructType

from starmart.functions.parse import parse_int_text, parse_number_text
from starmart.operators.reuse import run_together


def as_declared(column: Column, found: DataType, declared: DataType) -> Column:
    """A column as its declared type; what does not convert is NULL."""
    if found == declared:
        return column
    if isinstance(found, StringType) and isinstance(declared, NumericType):
        number = parse_number_text(column).try_cast(declared)
        # Whole numbers are read directly, since a double holds only 15 digits exactly.
        return F.coalesce(parse_int_text(column, declared.simpleString()), number) if isinstance(declared, IntegralType) else number
    return column.try_cast(declared)


def _by_name(found: StructType, files: list[str]) -> dict[str, str]:
    names: dict[str, str] = {}
    for name in found.fieldNames():
        if names.setdefault(name.strip().lower(), name) != name:
            raise ValueError(f"{files[0]} holds the column {name.strip()} twice")
    return names


def read_changing_layouts(spark: SparkSession, path: str, schema: StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """All ``*.parquet`` files under ``path`` with the columns, names and types of ``schema``.

    Columns match by name, ignoring case and surrounding spaces, wherever they
    stand. Additional columns are left out, and missing ones are NULL. A file
    without a ``required`` column raises before any row is read, as does a
    directory without files. Text that is not a number is NULL in a numeric
    column. Only footers are read here, one file each, several at a time.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(path)
    files = sorted(row.path for row in listed.select("path").collect())
    if not files:
        raise FileNotFoundError(f"no *.parquet file in {path}")
    found = run_together([lambda f=f: spark.read.parquet(f).schema for f in files], max_parallel=32)
    layouts: dict[str, list[str]] = defaultdict(list)
    for file, layout in zip(files, found, strict=True):
        layouts[layout.json()].append(file)
    parts, problems = [], []
    for text, members in layouts.items():
        layout = StructType.fromJson(json.loads(text))
        names = _by_name(layout, members)
        problems += [f"{file} lacks {c}" for file in members for c in required if c.lower() not in names]
        columns = []
        for field in schema.fields:
            name = names.get(field.name.lower())
            value = F.lit(None).cast(field.dataType) if name is None else as_declared(F.col(f"`{name}`"), layout[name].dataType, field.dataType)
            columns.append(value.alias(field.name))
        parts.append(spark.read.schema(layout).parquet(*members).select(*columns))
    if problems:
        raise ValueError("required columns are missing: " + ", ".join(problems))
    return reduce(DataFrame.unionByName, parts)
