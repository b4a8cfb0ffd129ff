"""Limits, previews and random samples.

A limit is used only where bounding the rows is the point (a smoke-run slice,
a sample export, a preview). Random samples keep each row independently, so
they need no shuffle and no row count up front.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.parse import row_json


def first_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows (``n >= 0``), or all rows when there are fewer.

    Without ``order_by``, which rows is left to Spark. Each task stops reading
    after ``n`` rows. With ``order_by`` the rows are the ``n`` smallest by those
    columns: each task keeps its own top ``n`` and the merge sees
    ``n x tasks`` rows, not the whole table.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def preview(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and any one of its rows as JSON (NULL fields left out).

    An empty table gives a NULL preview. Each table is read only until its
    first row: one task starts, and more follow only while none is found.
    """
    found = {name: df.select(row_json(*df.columns).alias("preview")).take(1) for name, df in tables.items()}
    rows = [(name, first[0].preview if first else None) for name, first in found.items()]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, "relation string, preview string")


def has_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: whether it has at least one row (read as in :func:`preview`)."""
    rows = [(name, bool(df.select(F.lit(1)).take(1))) for name, df in tables.items()]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, "relation string, has_rows boolean")


def row_counts(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows of each table, keyed by (stage, relation); one global aggregate per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("relation"), "n_rows"
        )
        for (stage, name), df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def bernoulli(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (repeats counted apart).

    The same seed over the same input files gives the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def with_draw(df: DataFrame, seed: int, column: str = "__u") -> DataFrame:
    """``df`` with a uniform [0, 1) draw per row, taken where the rows are read.

    Draw before any shuffle. The values then depend only on the input splits,
    so every re-evaluation and every task retry sees the same draws.
    """
    return df.withColumn(column, F.rand(seed))


def stratified_keep_one(
    df: DataFrame, stratum: Column | str, fraction: float, seed: int, draw: str | None = None
) -> DataFrame:
    """Per stratum, each row kept with probability ``fraction``; a stratum left empty keeps one row.

    Each row has a draw ``u`` uniform in [0, 1), either the existing column
    ``draw`` (see :func:`with_draw`) or one drawn here. A row is kept when
    ``u < fraction``. For a stratum where no row is kept, the row with the
    smallest ``u`` is added instead. That row comes from a ``min_by``
    aggregate, which works map-side, so a heavy stratum costs one candidate
    row per task rather than being gathered in one place.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    cols = [c for c in df.columns if c != draw]
    key = F.col(stratum) if isinstance(stratum, str) else stratum
    drawn = (df.withColumnRenamed(draw, "__u") if draw else with_draw(df, seed)).withColumn("__stratum", key)
    kept = drawn.where(F.col("__u") < fraction).select(*cols)
    fallback = (
        drawn.groupBy("__stratum")
        .agg(
            F.count_if(F.col("__u") < fraction).alias("__kept"),
            F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("__u")).alias("__row"),
        )
        .where(F.col("__kept") == 0)
        .select("__row.*")
    )
    return kept.unionByName(fallback)


# Delimited text that keeps outer spaces, quotes and backslashes as they are.
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def read_text_sample(spark: SparkSession, path: str, schema: StructType | str, header: bool = False) -> DataFrame:
    """Read delimited text that :func:`export_sample` wrote; values may hold line breaks."""
    # Empty fields are NULL in any case. Naming another mark for NULL keeps empty text from becoming NULL too.
    return spark.read.schema(schema).options(header=header, multiLine=True, nullValue="\0", **_EXACT_TEXT).csv(path)


def export_sample(
    df: DataFrame,
    path: str,
    n: int = 1000,
    order_by: list[str] | None = None,
    fmt: str = "parquet",
    header: bool = False,
    mode: str = "error",
) -> None:
    """Write the first ``n`` rows of ``df`` as one Parquet or delimited-text output.

    The sample is bounded by ``n``, so it is written by a single task as one
    file. Delimited text keeps every value exactly: NULL is an empty field and
    empty text a quoted one; :func:`read_text_sample` reads it back.
    ``mode='error'`` refuses an existing output.
    """
    rows = first_rows(df, n, order_by).coalesce(1)
    writer = rows.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(header=header, **_EXACT_TEXT).csv(path)
    else:
        raise ValueError(f"unknown sample format {fmt!r}")
