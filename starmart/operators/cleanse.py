"""Generic cleaning steps: fill, rename and project, deduplicate.

Each step is one narrow DataFrame operation. A cleaner composes them into a
single ``select`` (Catalyst collapses adjacent projections), which keeps the
whole cleaner inside one whole-stage-codegen stage up to its final dedup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filled(column: str, value) -> Column:
    """``column`` with NULL replaced by ``value``, keeping the column's type.

    On a text column a number fills as its text (``0`` becomes ``"0"``).
    """
    return F.coalesce(F.col(column), F.lit(value if not isinstance(value, (int, float)) else str(value)))


def rename_select(df: DataFrame, mapping: list[tuple[str | Column, str]]) -> DataFrame:
    """Project, rename and order columns in one ``select``.

    ``mapping`` lists ``(source column or expression, output name)``; columns
    not listed are dropped.
    """
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(dst) for src, dst in mapping])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication; NULLs compare equal."""
    return df.dropDuplicates()
