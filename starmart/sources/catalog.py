"""A named catalog of sources, each with a format, a path and a declared schema.

The catalog is what a build iterates over: it opens every source the same way,
renames found columns to their declared spelling, checks the columns the
cleaners need, and reports what was read. Only metadata (file listings and
footers or header lines) is touched when a source is opened; rows are read by
the actions that follow.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.operators.reuse import run_together
from starmart.sources.layouts import read_changing_layouts
from starmart.sources.readers import read_delimited, read_parquet_dataset, read_positional


@dataclass(frozen=True)
class SourceSpec:
    """How to open one source.

    ``fmt`` is ``parquet``, ``changing_parquet`` (files of several layouts),
    ``csv`` (delimited with a header) or ``positional`` (headerless delimited
    read against ``schema``). ``required`` lists the
    columns the cleaning step reads.
    """

    name: str
    path: str
    fmt: str
    schema: StructType
    required: tuple[str, ...] = ()
    sep: str = ","


def _norm(name: str) -> str:
    return name.strip().lower()


def canonical_columns(df: DataFrame, declared: StructType) -> DataFrame:
    """Rename found columns to their declared spelling (trimmed, case-insensitive)."""
    wanted = {_norm(f.name): f.name for f in declared.fields}
    return df.toDF(*[wanted.get(_norm(c), c) for c in df.columns])


def open_source(spark: SparkSession, spec: SourceSpec, declared: bool = False) -> DataFrame:
    """Open one source lazily; a missing path raises.

    With ``declared`` a Parquet source is read against its declared schema
    (schema on read), which skips the job that reads every file footer to
    infer one. Without it the found schema is kept, so it can be checked.
    """
    if spec.fmt == "parquet":
        df = read_parquet_dataset(spark, spec.path, spec.schema if declared else None)
    elif spec.fmt == "changing_parquet":
        df = read_changing_layouts(spark, spec.path, spec.schema, spec.required)
    elif spec.fmt == "csv":
        df = read_delimited(spark, spec.path, sep=spec.sep)
    elif spec.fmt == "positional":
        df = read_positional(spark, spec.path, spec.schema, sep=spec.sep)
    else:
        raise ValueError(f"unknown source format {spec.fmt!r} for {spec.name}")
    return canonical_columns(df, spec.schema)


def missing_required(df: DataFrame, spec: SourceSpec) -> list[str]:
    """Required columns that the opened source lacks."""
    found = {_norm(c) for c in df.columns}
    return [c for c in spec.required if _norm(c) not in found]


@dataclass
class Catalog:
    """Sources by name, in a fixed order."""

    specs: dict[str, SourceSpec] = field(default_factory=dict)

    def open(self, spark: SparkSession, names: list[str] | None = None, declared: bool = True) -> dict[str, DataFrame]:
        """Open sources by name (all by default), each once, side by side.

        Unless told otherwise, a source whose types differ from the declared
        ones is read against its declared schema. A declared column that the
        files lack would read as NULL, so it raises.
        """

        def opened(spec: SourceSpec) -> DataFrame:
            df = open_source(spark, spec)
            if not declared:
                return df
            found = {column: status for _, column, _, _, status in schema_conformance(df, spec.schema)}
            missing = [column for column, status in found.items() if status == "missing"]
            if missing:
                raise ValueError(f"source {spec.name} lacks the columns {', '.join(missing)}")
            return df if set(found.values()) == {"ok"} else open_source(spark, spec, declared=True)

        wanted = names or list(self.specs)
        return dict(zip(wanted, run_together([lambda n=n: opened(self.specs[n]) for n in wanted]), strict=True))

    def open_checked(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Open every source as found; fail if any declared column is missing or mistyped.

        Extra columns are allowed; the cleaners never read them.
        """
        frames = self.open(spark, declared=False)
        problems = []
        for name, df in frames.items():
            for row in schema_conformance(df, self.specs[name].schema):
                if row[4] in ("missing", "type_mismatch"):
                    problems.append(f"{name}.{row[1]}: {row[4]}")
        if problems:
            raise ValueError("sources do not match their declared schemas: " + ", ".join(problems))
        return frames


def schema_conformance(df: DataFrame, declared: StructType, relation: str = "") -> list[tuple]:
    """Compare a source's columns with its declared schema (metadata only).

    One tuple ``(relation, column_name, declared_type, found_type, status)`` per
    column in the union of declared and found columns; names match after
    trimming and ignoring case, and the declared spelling wins.
    """
    found = {_norm(f.name): f for f in df.schema.fields}
    rows = []
    seen = set()
    for f in declared.fields:
        key = _norm(f.name)
        seen.add(key)
        hit = found.get(key)
        if hit is None:
            rows.append((relation, f.name, f.dataType.simpleString(), None, "missing"))
        else:
            status = "ok" if hit.dataType == f.dataType else "type_mismatch"
            rows.append((relation, f.name, f.dataType.simpleString(), hit.dataType.simpleString(), status))
    for key, hit in found.items():
        if key not in seen:
            rows.append((relation, hit.name, None, hit.dataType.simpleString(), "extra"))
    return rows


SCHEMA_CHECK_SCHEMA = StructType(
    [
        StructField("relation", StringType()),
        StructField("column_name", StringType()),
        StructField("declared_type", StringType()),
        StructField("found_type", StringType()),
        StructField("status", StringType()),
    ]
)


def schema_conformance_frame(spark: SparkSession, frames: dict[str, DataFrame], schemas: dict[str, StructType]) -> DataFrame:
    """Schema check of several sources as one small DataFrame."""
    rows = [r for name, df in frames.items() for r in schema_conformance(df, schemas[name], name)]
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def load_report(frames: dict[str, DataFrame], specs: dict[str, SourceSpec]) -> DataFrame:
    """Rows and columns read per source, and whether the required columns are there.

    Each source's count is a global aggregate (one row even for an empty
    source); the union runs as one job.
    """
    parts = []
    for name, df in frames.items():
        ok = not missing_required(df, specs[name])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("source"),
                F.col("n_rows"),
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
                F.lit(ok).alias("required_ok"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
