"""Data-quality profiles: missing values, duplicates and key uniqueness.

Profiles are aggregates. Each table is scanned once per profile, and only
small summaries reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from starmart.functions.parse import value_text
from starmart.operators.conform import DEFAULT_MAX_BROADCAST_ROWS
from starmart.session import shared_root

_FLOATING = (DoubleType, FloatType)


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs (NaN counts as NULL for floating columns), fraction.

    Column names are reported exactly as found, spaces included. Each table
    is one global aggregate, which yields a row even for an empty table.
    """
    parts = []
    for relation, df in tables.items():
        names = df.columns
        totals = df.agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.count_if(_is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(names)],
        )
        rows = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("n_null")) for i, c in enumerate(names)]
        )
        parts.append(
            totals.select(F.col("__n").alias("n_rows"), F.inline(rows)).select(
                F.lit(relation).alias("relation"),
                "column_name",
                "n_rows",
                "n_null",
                F.try_divide(F.col("n_null").cast("double"), F.col("n_rows").cast("double")).alias("null_fraction"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def key_text(df: DataFrame, columns: list[str]) -> Column:
    """Values joined by ``|``: NULL as empty text, doubles in shortest round-trip form."""
    return F.concat_ws(
        "|", *[F.coalesce(value_text(F.col(f"`{c}`"), df.schema[c].dataType.simpleString()), F.lit("")) for c in columns]
    )


def _hash_input(df: DataFrame, c: str) -> Column:
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, _FLOATING):
        # -0.0 and 0.0 group together, so they must hash together too.
        return F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col


def _hashed(df: DataFrame) -> DataFrame:
    hashed_in = [_hash_input(df, c) for c in df.columns]
    return df.withColumns({"__h1": F.xxhash64(*hashed_in), "__h2": F.hash(*hashed_in)})


def hash_candidates(df: DataFrame) -> DataFrame:
    """Pairs of row hashes seen more than once: rows that may be repeated.

    Only the two hashes (12 bytes a row) cross the shuffle, and a partial
    aggregate collapses copies within each task.
    """
    return _hashed(df).groupBy("__h1", "__h2").count().where(F.col("count") > 1).select("__h1", "__h2")


def repeated_rows(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Whole rows that occur more than once, with their count ``__n``.

    ``candidates`` holds the hash pairs seen more than once
    (:func:`hash_candidates`). Only rows with such hashes are grouped on all
    columns, which also removes hash collisions.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    narrowed = _hashed(df).join(candidates, ["__h1", "__h2"], "left_semi").select(*cols)
    return narrowed.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)


def duplicate_profile(
    tables: dict[str, DataFrame],
    natural_keys: dict[str, list[str]],
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Per table: repeated whole rows (kind ``row``) and repeated natural keys (kind ``key``).

    ``key_value`` joins the values with ``|`` in column order; NULLs compare
    equal and print as empty text. One job finds the hashes that repeat in any
    table and checkpoints them. They are broadcast if few enough. Otherwise
    adaptive execution can split a hash with very many copies, because it is
    joined to a stored table.
    """
    shared_root(next(iter(tables.values())).sparkSession)
    hashes = [hash_candidates(df).withColumn("__table", F.lit(name)) for name, df in tables.items()]
    candidates = reduce(DataFrame.unionByName, hashes).checkpoint()
    few = candidates.count() <= max_broadcast_rows
    parts = []
    for relation, df in tables.items():
        own = candidates.where(F.col("__table") == relation).drop("__table")
        parts.append(
            repeated_rows(df, F.broadcast(own) if few else own).select(
                F.lit(relation).alias("relation"),
                F.lit("row").alias("kind"),
                key_text(df, df.columns).alias("key_value"),
                F.col("__n").alias("n"),
            )
        )
        keys = natural_keys.get(relation)
        if keys:
            counted = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.count(F.lit(1)).alias("__n"))
            parts.append(
                counted.where(F.col("__n") > 1).select(
                    F.lit(relation).alias("relation"),
                    F.lit("key").alias("kind"),
                    key_text(df, keys).alias("key_value"),
                    F.col("__n").alias("n"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def key_uniqueness(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per dimension: rows, distinct non-NULL keys, NULL-key rows, repeated keys, unique.

    Each dimension is grouped by its key once, then summarised by a global
    aggregate, so an empty dimension still gets a row.
    """
    parts = []
    for name, (df, key) in dims.items():
        per_key = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
        k, n = F.col("__k"), F.col("__n")
        parts.append(
            per_key.agg(
                F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_rows"),
                F.count_if(k.isNotNull()).alias("n_keys"),
                F.coalesce(F.sum(F.when(k.isNull(), n)), F.lit(0)).cast("bigint").alias("n_null_keys"),
                F.count_if(k.isNotNull() & (n > 1)).alias("n_repeated_keys"),
            ).select(
                F.lit(name).alias("dimension"),
                "n_rows",
                "n_keys",
                "n_null_keys",
                "n_repeated_keys",
                (F.col("n_repeated_keys") == 0).alias("unique"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
