"""Compare a Spark result with a DuckDB reference query as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "arrival_records",
    "city_demographics",
    "airport_codes",
    "airline_register",
    "country_codes",
    "travel_modes",
    "visa_categories",
    "state_codes",
    "state_cities",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


# DuckDB type names and the Spark types that hold the same values.
DUCK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
}


def reference_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    types = [DUCK_TYPES.get(str(d[1]), str(d[1])) for d in rel.description]
    return cols, types, rel.fetchall()


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    """The DataFrame has the SQL result's column names and types and the same rows as a bag."""
    cols, types, expected = reference_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == types, [(c, a, b) for c, a, b in zip(cols, spark_types, types) if a != b]
    got = [tuple(r) for r in df.collect()]
    b_got, b_exp = bag(got), bag(expected)
    if b_got != b_exp:
        extra = list((b_got - b_exp).items())[:5]
        missing = list((b_exp - b_got).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}"
        )
