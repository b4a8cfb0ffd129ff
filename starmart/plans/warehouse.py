"""Writing, reading back, loading and auditing the arrivals warehouse.

Layout under a warehouse root::

    <root>/demographics ... <root>/mode    six dimension tables (Parquet)
    <root>/fact                            the conformed fact, one directory per arrival date
    <root>/rejected                        rows that failed conformance, with the failed relations
    <root>/backfill_progress               days a backfill has finished (Parquet, appended)
    <root>/backfill_staging                raw records partitioned by arrival day, for a backfill
    <root>/day_swaps                       new contents of stored days while they are being put in place
    <root>/erased_travellers               admission numbers that no load may bring back

The dimensions are written before the fact. The fact is conformed against
the dimensions as stored, not against a second evaluation of the cleaners.
A build counts as usable only after the written tables are read back with
their declared schemas and the integrity audit passes.

Writes use Spark's save modes. ``error`` refuses an existing output. Anything
is replaced only when ``overwrite`` is asked, and Spark's file committer does
the replacing. The only files deleted here are the staged contents of a day
swap, by the run that wrote them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections import deque
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegerType, StringType, StructField, StructType

from starmart.operators.conform import DEFAULT_MAX_BROADCAST_ROWS, all_ok, failed_relations, integrity_report, verdict
from starmart.operators.reuse import persisted, run_together
from starmart.functions.parse import days_after, truncate_to
from starmart.plans.arrivals import (
    ARRIVAL_RECORDS_SCHEMA,
    DEFAULT_EPOCH,
    DIMENSION_NAMES,
    DIMENSION_SCHEMAS,
    FACT_COLUMNS,
    FACT_SCHEMA,
    FOREIGN_KEYS,
    PARTITION_COLUMN,
    clean_arrivals,
)
from starmart.plans.star import Star
from starmart.sources.catalog import schema_conformance
from starmart.sources.catalog import Catalog

FACT_DIR = "fact"
REJECTED_DIR = "rejected"
PROGRESS_DIR = "backfill_progress"
STAGING_DIR = "backfill_staging"
SWAPS_DIR = "day_swaps"
ERASED_DIR = "erased_travellers"
TRAVELLER = "immigration_admission_number"
# Partition column of the staged raw records: their decoded arrival date.
STAGE_DAY = "arrival_day"
# Spark's directory name for rows whose partition value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Upper bound on rows per fact file; a heavy day is spread over several files.
MAX_RECORDS_PER_FILE = 5_000_000

FACT_DATA_SCHEMA = StructType([f for f in FACT_SCHEMA.fields if f.name != PARTITION_COLUMN])
FACT_READ_SCHEMA = StructType(FACT_DATA_SCHEMA.fields + [StructField(PARTITION_COLUMN, DateType())])
REJECTED_DATA_SCHEMA = StructType(FACT_DATA_SCHEMA.fields + [StructField("failed_relations", ArrayType(StringType()))])
REJECTED_READ_SCHEMA = StructType(REJECTED_DATA_SCHEMA.fields + [StructField(PARTITION_COLUMN, DateType())])
REJECTED_COLUMNS = FACT_COLUMNS + ["failed_relations"]
# Files that a stream added hold one more column: the micro-batch that brought a row.
BATCH_COLUMN = "stream_batch"
# In the new contents of days, the number of the file that a row belongs to.
DAY_FILE = "day_file"
STORED_SCHEMAS = {
    FACT_DIR: StructType(FACT_READ_SCHEMA.fields + [StructField(BATCH_COLUMN, StringType())]),
    REJECTED_DIR: StructType(REJECTED_READ_SCHEMA.fields + [StructField(BATCH_COLUMN, StringType())]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's own file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table is complete when its write job committed (the ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose write job committed, in ascending order."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().getName() for status in found or [])


# --------------------------------------------------------------- sinks


def write_dimension(df: DataFrame, path: str, mode: str = "error") -> None:
    """One dimension as Parquet. It is small, so it is coalesced into a few files."""
    df.coalesce(8).write.mode(mode).parquet(path)


def write_dimensions(dims: dict[str, DataFrame], root: str, mode: str = "error") -> dict[str, str]:
    """The six cleaned dimensions, each under ``<root>/<name>``, written side by side.

    Returns once all six have committed.
    """
    paths = {name: table_path(root, name) for name in DIMENSION_NAMES}
    run_together([lambda n=name: write_dimension(dims[n], paths[n], mode) for name in DIMENSION_NAMES])
    return paths


def _fact_writer(
    fact: DataFrame, max_records_per_file: int, columns: list[str] | None = None, rebalance: bool = True
):
    """Fact rows routed by arrival date, with heavy days split.

    ``rebalance`` hash-partitions by date, so each day lands in few tasks and
    few files. Adaptive execution then splits any day larger than the advisory
    partition size across several tasks. Each of those tasks writes its own
    file into the same day directory, so a heavy day never funnels through
    one task.
    """
    rows = fact.select(*(columns or FACT_COLUMNS))
    if rebalance:
        rows = rows.hint("rebalance", PARTITION_COLUMN)
    # An overwrite replaces the whole table whatever the session's setting; day loads override this.
    writer = rows.write.option("maxRecordsPerFile", max_records_per_file).option("partitionOverwriteMode", "static")
    return writer.partitionBy(PARTITION_COLUMN)


def write_fact(fact: DataFrame, path: str, mode: str = "error", max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """The fact as Parquet, one directory per arrival date (NULL dates in their own directory)."""
    _fact_writer(fact, max_records_per_file).mode(mode).parquet(path)


def write_rejected(rejected: DataFrame, path: str, mode: str = "error") -> None:
    """Rejected fact rows with their failed relations, laid out like the fact."""
    _fact_writer(rejected, MAX_RECORDS_PER_FILE, REJECTED_COLUMNS).mode(mode).parquet(path)


# ----------------------------------------------------------- read-back


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The written fact with its declared schema and column order.

    The partition column's type comes from the schema, not from inference, so
    dates stay dates and the NULL-date directory reads back as NULL. An empty
    fact (no data files) reads as no rows.
    """
    return spark.read.schema(FACT_READ_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows with their declared schema and column order."""
    return spark.read.schema(REJECTED_READ_SCHEMA).parquet(path).select(*REJECTED_COLUMNS)


def read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(DIMENSION_SCHEMAS[name]).parquet(table_path(root, name))


def read_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six written dimensions by name."""
    return {name: read_dimension(spark, root, name) for name in DIMENSION_NAMES}


def audit(spark: SparkSession, root: str, stored_dims: Star | None = None) -> DataFrame:
    """Integrity report of a written warehouse, read back with declared schemas.

    ``stored_dims`` may carry the dimensions already read back from ``root``
    with their key sets measured, so they are not measured again.
    """
    fact = read_fact(spark, table_path(root, FACT_DIR))
    stored = stored_dims.with_fact(fact) if stored_dims is not None else Star({}, fact, read_dimensions(spark, root))
    return integrity_report(stored.fact, stored.keys, FOREIGN_KEYS)


# --------------------------------------------------------------- build


@dataclass
class BuildResult:
    root: str
    fact: DataFrame
    report: DataFrame
    passed: bool


def build(
    spark: SparkSession,
    catalog: Catalog,
    root: str,
    mode: str = "error",
    epoch: dt.date = DEFAULT_EPOCH,
    reuse_flags: bool = False,
) -> BuildResult:
    """Full build: read, clean, write dimensions, conform and write the fact, read back, audit.

    Every source is opened and checked against its declared schema first
    (a missing source path or column fails here). With ``mode='error'`` an
    existing output fails before anything is written. The build raises if the
    audit of the written warehouse does not pass.

    The fact and the rejected rows are written by two passes over the raw
    fact. With ``reuse_flags`` the fact is flagged once, persisted, and split
    into both outputs. That is one pass, at the cost of holding the flagged
    fact in executor memory and disk.
    """
    return build_from_sources(spark, catalog.open_checked(spark), root, mode, epoch, reuse_flags)


def build_from_sources(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    mode: str = "error",
    epoch: dt.date = DEFAULT_EPOCH,
    reuse_flags: bool = False,
) -> BuildResult:
    """:func:`build` over sources that are already open (keyed by source name)."""
    targets = [table_path(root, n) for n in DIMENSION_NAMES + [FACT_DIR, REJECTED_DIR]]
    if mode == "error":
        existing = [p for p in targets if path_exists(spark, p)]
        if existing:
            raise FileExistsError(f"warehouse output already exists: {existing}")
    stored = write_tables(spark, Star.from_sources(sources, epoch), root, mode, reuse_flags)
    return _audited(spark, stored, root)


def write_tables(spark: SparkSession, star: Star, root: str, mode: str = "error", reuse_flags: bool = False) -> Star:
    """Write all tables of a warehouse without auditing them; return the star over the stored dimensions."""
    write_dimensions(star.dims, root, mode)
    return _write_fact_tables(spark, star, root, mode, reuse_flags)


def _write_fact_tables(spark: SparkSession, star: Star, root: str, mode: str, reuse_flags: bool = False) -> Star:
    stored = star.with_dims(read_dimensions(spark, root)).with_fact(without_erased(spark, root, star.fact))
    if reuse_flags:
        # One pass over the raw fact: flag it, keep it, and split it into kept and rejected rows.
        with persisted(stored.flagged()) as flagged:
            ok = all_ok(FOREIGN_KEYS)
            write_fact(flagged.where(ok), table_path(root, FACT_DIR), mode)
            rejected = flagged.where(~ok).withColumn("failed_relations", failed_relations(FOREIGN_KEYS))
            write_rejected(rejected, table_path(root, REJECTED_DIR), mode)
    else:
        # Two independent passes, side by side; nothing is held between them.
        run_together(
            [
                lambda: write_fact(stored.conformed(), table_path(root, FACT_DIR), mode),
                lambda: write_rejected(stored.rejected(), table_path(root, REJECTED_DIR), mode),
            ]
        )
    return stored


def _audited(spark: SparkSession, stored: Star, root: str) -> BuildResult:
    report = audit(spark, root, stored)
    passed = verdict(report)
    if not passed:
        raise RuntimeError(f"integrity audit failed for warehouse {root}")
    return BuildResult(root, read_fact(spark, table_path(root, FACT_DIR)), report, passed)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two DataFrames hold the same bag of rows (two anti-difference jobs)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def resume(
    spark: SparkSession,
    catalog: Catalog,
    root: str,
    epoch: dt.date = DEFAULT_EPOCH,
) -> BuildResult:
    """Finish a build that stopped part-way, as if it had run uninterrupted.

    A dimension counts as written only if its write committed (``_SUCCESS``)
    and it holds exactly the rows the cleaner gives now. Otherwise it is
    rewritten. The fact and the rejected rows are always rewritten with
    ``overwrite``, so old and new files never mix. A second resume finds every
    dimension verified and rewrites the same fact.
    """
    return resume_from_sources(spark, catalog.open_checked(spark), root, epoch)


def resume_from_sources(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    epoch: dt.date = DEFAULT_EPOCH,
) -> BuildResult:
    """:func:`resume` over sources that are already open."""
    star = Star.from_sources(sources, epoch)
    for name in DIMENSION_NAMES:
        path = table_path(root, name)
        ok = is_complete(spark, path) and same_rows(read_dimension(spark, root, name), star.dims[name])
        if not ok:
            write_dimension(star.dims[name], path, "overwrite")
    return _audited(spark, _write_fact_tables(spark, star, root, "overwrite"), root)


# --------------------------------------------------- erased travellers


def mark_erased(spark: SparkSession, root: str, rows: DataFrame, number: Column | None = None) -> DataFrame:
    """``rows`` with the boolean ``__erased``: whether their traveller was erased from this warehouse.

    ``number`` gives a row's admission number; rows without one are never erased.
    """
    path = table_path(root, ERASED_DIR)
    if not is_complete(spark, path):
        return rows.withColumn("__erased", F.lit(False))
    listed = spark.read.schema(ERASED_SCHEMA).parquet(path).distinct()
    listed = F.broadcast(listed) if listed.count() <= DEFAULT_MAX_BROADCAST_ROWS else listed
    listed = listed.select(F.col("admission_number").alias("__number"), F.lit(True).alias("__listed"))
    found = rows.join(listed, (F.col(TRAVELLER) if number is None else number) == F.col("__number"), "left")
    return found.withColumn("__erased", F.col("__listed").isNotNull()).drop("__number", "__listed")


ERASED_SCHEMA = "admission_number bigint"


def without_erased(spark: SparkSession, root: str, rows: DataFrame, number: Column | None = None) -> DataFrame:
    """``rows`` without those of travellers who were erased from this warehouse."""
    if not is_complete(spark, table_path(root, ERASED_DIR)):
        return rows
    return mark_erased(spark, root, rows, number).where(~F.col("__erased")).drop("__erased")


# ---------------------------------------------------------- daily load


def partition_dir(fact_path: str, day: dt.date | None) -> str:
    value = NULL_PARTITION if day is None else day.isoformat()
    return f"{fact_path}/{PARTITION_COLUMN}={value}"


def in_days(column: str, days: list[dt.date | None]) -> F.Column:
    """``column`` is one of ``days``; ``None`` in ``days`` matches a NULL date."""
    dates = [d for d in days if d is not None]
    cond = F.col(column).isin(*dates) if dates else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(column).isNull()
    return cond


def raw_day_filter(epoch: dt.date, days: list[dt.date | None]) -> F.Column | None:
    """A range predicate on the raw day count that Parquet can push down.

    Only rows that can decode to one of ``days`` pass, so the scan skips the
    row groups of other days. Returns None when a NULL day is asked for,
    because NULL dates also come from NaN and out-of-range counts.
    """
    if any(d is None for d in days) or not days:
        return None
    conds = []
    for d in days:
        k = (d - epoch).days
        if k > 0:
            conds.append((F.col("arrdate") >= k) & (F.col("arrdate") < k + 1))
        elif k < 0:
            conds.append((F.col("arrdate") > k - 1) & (F.col("arrdate") <= k))
        else:
            conds.append((F.col("arrdate") > -1) & (F.col("arrdate") < 1))
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def check_records(raw: DataFrame) -> None:
    """Raise if arrival records lack a declared column or hold it in another type.

    Without this check, a faulty batch would fail conformance row by row and
    replace the stored days with nothing.
    """
    found = schema_conformance(raw, ARRIVAL_RECORDS_SCHEMA)
    problems = [f"{column}: {status}" for _, column, _, _, status in found if status in ("missing", "type_mismatch")]
    if problems:
        raise ValueError("arrival records do not match their declared schema: " + ", ".join(problems))


def load_days(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    days: list[dt.date | None],
    epoch: dt.date = DEFAULT_EPOCH,
    stored: Star | None = None,
    surviving: dict | None = None,
    grouped_by_day: bool = False,
    with_rejected: bool = True,
) -> DataFrame:
    """Load the arrivals of ``days`` into a warehouse, replacing only those days.

    The batch is every raw record whose decoded arrival date is in ``days``
    (``None`` stands for the NULL date). It is cleaned, conformed against the
    stored dimensions, and written with dynamic partition overwrite, so only
    the days that receive rows are replaced and every other day keeps its
    files. A day in ``days`` whose rows all fail conformance is cleared by
    overwriting its directory with an empty table. If the warehouse keeps
    rejected rows, the same days of that table are replaced too. Loading the
    same days again gives the same fact.

    ``stored`` is a :class:`Star` over the stored dimensions; pass one to reuse
    its measured key sets across many loads. ``surviving`` maps each day to
    its conformed row count when the caller already knows it (see
    :func:`day_plan`); otherwise a pre-pass counts them. ``grouped_by_day``
    says the input already comes in files that each hold one day, of bounded
    size (as from :func:`stage_by_day`). Each input split then writes its own
    file without a rebalance shuffle. ``with_rejected=False`` leaves the table
    of rejected rows alone. Records that do not match their declared schema
    raise before anything is written. Returns one row per requested day: the
    rows written for it.
    """
    check_records(raw)
    fact_path = table_path(root, FACT_DIR)
    rejected_path = table_path(root, REJECTED_DIR)
    pushed = raw_day_filter(epoch, days)
    source = raw.where(pushed) if pushed is not None else raw
    batch = without_erased(spark, root, clean_arrivals(source, epoch).where(in_days(PARTITION_COLUMN, days)))
    if stored is None:
        stored = Star({}, None, read_dimensions(spark, root))
    finish_swaps(spark, root)
    keep_rejected = with_rejected and path_exists(spark, rejected_path)
    rebalance = not grouped_by_day
    rejected_days: set = set()
    if surviving is not None and not keep_rejected:
        _overwrite_days(stored.conformed(batch), fact_path, FACT_COLUMNS, rebalance)
    else:
        # The batch is read and flagged once; the counts and both writes share it.
        with persisted(stored.flagged(batch)) as flagged:
            ok = all_ok(FOREIGN_KEYS)
            # At most one row per requested day.
            per_day = flagged.groupBy(PARTITION_COLUMN).agg(F.count_if(ok).alias("kept"), F.count_if(~ok).alias("rejected")).collect()
            surviving = {r[0]: r["kept"] for r in per_day}
            rejected_days = {r[0] for r in per_day if r["rejected"] > 0}
            writes = [lambda: _overwrite_days(flagged.where(ok), fact_path, FACT_COLUMNS, rebalance)]
            if keep_rejected:
                failed = flagged.where(~ok).withColumn("failed_relations", failed_relations(FOREIGN_KEYS))
                writes.append(lambda: _overwrite_days(failed, rejected_path, REJECTED_COLUMNS, rebalance))
            run_together(writes)
    written = {d: n for d, n in surviving.items() if d in days and n > 0}
    for day in days:
        if day not in written:
            _clear_day(spark, fact_path, day, FACT_DATA_SCHEMA)
        if keep_rejected and day not in rejected_days:
            _clear_day(spark, rejected_path, day, REJECTED_DATA_SCHEMA)
    return spark.createDataFrame([(d, written.get(d, 0)) for d in days], LOAD_REPORT_SCHEMA)


def _overwrite_days(rows: DataFrame, path: str, columns: list[str], rebalance: bool = True) -> None:
    """Replace exactly the days present in ``rows`` (dynamic partition overwrite)."""
    (
        _fact_writer(rows, MAX_RECORDS_PER_FILE, columns, rebalance)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def _clear_day(spark: SparkSession, path: str, day: dt.date | None, data_schema: StructType) -> None:
    """Leave one day of a date-partitioned table empty: Spark overwrites its directory with no rows."""
    spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(partition_dir(path, day))


# ----------------------------------------------------------- day swaps


def stored_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The stored fact or rejected rows with the column that names a row's micro-batch; no rows if not yet written."""
    path = table_path(root, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_SCHEMAS[table])
    return spark.read.schema(STORED_SCHEMAS[table]).parquet(path)


def append_rows(rows: DataFrame, root: str, table: str) -> None:
    """Add rows to the days they belong to, beside what is stored there."""
    columns = STORED_SCHEMAS[table].fieldNames()
    _fact_writer(rows, MAX_RECORDS_PER_FILE, [c for c in columns if c in rows.columns]).mode("append").parquet(table_path(root, table))


def swap_days(spark: SparkSession, root: str, contents: dict[str, tuple[DataFrame, list[dt.date | None]]]) -> None:
    """Give stored days new contents that were computed from the stored rows themselves.

    ``contents`` maps a table (the fact or the rejected rows) to its new rows
    and the days they fill; a day without rows ends empty. All new contents are
    written aside first, each task's rows as they are, and the list of days last.
    From then on the swap can be repeated (:func:`finish_swaps`), so a run that
    stops while days are being replaced loses no row. Rows may name the file
    they belong to in the column ``DAY_FILE``, numbered from 0 over all days.
    """
    swap = f"{table_path(root, SWAPS_DIR)}/{uuid.uuid4().hex[:12]}"
    for table, (rows, _) in contents.items():
        columns = [*STORED_SCHEMAS[table].fieldNames(), DAY_FILE]
        rows.select(*[c for c in columns if c in rows.columns]).write.parquet(f"{swap}/{table}")
    days = [(table, day) for table, (_, filled) in contents.items() for day in filled]
    spark.createDataFrame(days, _SWAP_DAYS).coalesce(1).write.parquet(f"{swap}/days")
    _put_in_place(spark, root, swap)
    # Without its marker the swap is never repeated, however far the deletion of this run's files gets.
    for path in (f"{swap}/days/_SUCCESS", swap):
        own = spark._jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)


_SWAP_DAYS = "relation string, day date"


def _put_in_place(spark: SparkSession, root: str, swap: str) -> None:
    """Overwrite the listed days with the rows written aside.

    The writer sorts what a task holds by day. A task therefore gets the rows of
    one numbered file, or else no more than adaptive execution puts in a partition.
    """
    listed = spark.read.schema(_SWAP_DAYS).parquet(f"{swap}/days").collect()

    def put(table: str) -> None:
        path = table_path(root, table)
        schema = StructType([*STORED_SCHEMAS[table].fields, StructField(DAY_FILE, IntegerType())])
        rows = spark.read.schema(schema).parquet(f"{swap}/{table}")
        last_files = dict(rows.groupBy(PARTITION_COLUMN).agg(F.max(DAY_FILE)).collect())  # one row per calendar day
        numbered = [n for n in last_files.values() if n is not None]
        if numbered:
            rows = rows.repartitionById(max(numbered) + 1, DAY_FILE)
        _overwrite_days(rows, path, STORED_SCHEMAS[table].fieldNames(), rebalance=not numbered)
        for day in {r.day for r in listed if r.relation == table} - last_files.keys():
            _clear_day(spark, path, day, FACT_DATA_SCHEMA if table == FACT_DIR else REJECTED_DATA_SCHEMA)

    run_together([lambda t=table: put(t) for table in sorted({r.relation for r in listed})])


def finish_swaps(spark: SparkSession, root: str) -> int:
    """Repeat day swaps that a stopped run left unfinished; return how many."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path(root, SWAPS_DIR)}/*/days/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    swaps = [status.getPath().getParent().getParent().toString() for status in found or []]
    open_swaps = [swap for swap in swaps if not is_complete(spark, f"{swap}/finished")]
    for swap in open_swaps:
        _put_in_place(spark, root, swap)
        spark.createDataFrame([], _SWAP_DAYS).write.mode("overwrite").parquet(f"{swap}/finished")
    return len(open_swaps)


# ------------------------------------------------------------ backfill


LOAD_REPORT_SCHEMA = "arrival_date date, n_rows bigint"
# Days of a backfill that load side by side. Most days are the work of a single task.
DAYS_AT_ONCE = 16


def day_plan(raw: DataFrame, stored: Star, epoch: dt.date = DEFAULT_EPOCH) -> list[tuple[dt.date | None, int, int]]:
    """Every decoded arrival date of the records (ascending, NULL last) with its conformed and rejected rows.

    One pass: the records are cleaned, flagged against the stored dimensions
    and reduced by a partial aggregate to one row per calendar day before they
    reach the driver.
    """
    flagged = stored.flagged(clean_arrivals(raw, epoch))
    ok = all_ok(FOREIGN_KEYS)
    days = flagged.groupBy(PARTITION_COLUMN).agg(F.count_if(ok).alias("kept"), F.count_if(~ok).alias("rejected")).collect()
    return sorted((tuple(r) for r in days), key=lambda r: (r[0] is None, r[0] or dt.date.min))


def input_code(raw: DataFrame, epoch: dt.date) -> str:
    """A short code of the records' content and the epoch, the same in any row order."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in raw.columns])
    parts = raw.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.shiftright(row, 32))).first()
    return hashlib.sha256(repr((tuple(parts), epoch)).encode()).hexdigest()[:16]


def stage_by_day(spark: SparkSession, raw: DataFrame, path: str, epoch: dt.date = DEFAULT_EPOCH) -> DataFrame:
    """The raw records partitioned by their decoded arrival date, written once to ``path``.

    Later reads of one day prune to that day's directory, so loading every day
    separately costs one pass over the input in total, not one pass per day.
    A staging table that already committed is reused, which lets a stopped
    backfill resume without staging again.
    """
    if not is_complete(spark, path):
        staged = raw.withColumn(STAGE_DAY, days_after(epoch, "arrdate"))
        (
            staged.hint("rebalance", STAGE_DAY)
            .write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .option("partitionOverwriteMode", "static")
            .partitionBy(STAGE_DAY)
            .parquet(path)
        )
    schema = StructType(ARRIVAL_RECORDS_SCHEMA.fields + [StructField(STAGE_DAY, DateType())])
    return spark.read.schema(schema).parquet(path)


def backfill(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    epoch: dt.date = DEFAULT_EPOCH,
) -> DataFrame:
    """Load every arrival day, one day per load, started in ascending order (NULL last).

    The records are first staged by arrival day (:func:`stage_by_day`), so each
    day's load reads only its own day. Staging and progress lie in folders named
    for the input's content, under ``<root>/backfill_staging`` and
    ``<root>/backfill_progress``, so another input starts afresh. A finished
    run is closed, and the same input then loads every day again. Stored days
    that the input lacks are cleared. Rejected rows
    of all days are written at once, as a build does. Up to
    ``DAYS_AT_ONCE`` days load side by side, each into its own partition.
    Finished days are appended to the progress in ascending order, so a stopped
    backfill resumes at the first day not recorded there. Days that had loaded
    beyond it are simply loaded again, which gives the same result, because a
    load is idempotent. The dimensions must already be
    written under ``root``. Their key sets are measured once and kept for the
    whole backfill, so no day recomputes them. Returns the final fact. The
    staging table stays in place for resumption and can be dropped once the
    backfill has finished.
    """
    check_records(raw)
    raw = without_erased(spark, root, raw, truncate_to("admnum", "bigint"))
    run = input_code(raw, epoch)
    finish_swaps(spark, root)
    earlier = 0
    while is_complete(spark, f"{table_path(root, PROGRESS_DIR)}/{run}-{earlier}-closed"):
        earlier += 1
    progress = f"{table_path(root, PROGRESS_DIR)}/{run}-{earlier}"
    done: set = set()
    if path_exists(spark, progress):
        # With a declared schema, a run stopped during its first progress write reads as none done.
        done = {r["arrival_date"] for r in spark.read.schema(LOAD_REPORT_SCHEMA).parquet(progress).collect()}
    staged = stage_by_day(spark, raw, f"{table_path(root, STAGING_DIR)}/{run}", epoch)
    stored = Star({}, None, read_dimensions(spark, root))
    keys = stored.keys.persist()
    try:
        with ThreadPoolExecutor(max_workers=DAYS_AT_ONCE) as loader:
            plan = day_plan(staged.drop(STAGE_DAY), stored, epoch)
            if any(day not in done for day, _, _ in plan):
                rejected = table_path(root, REJECTED_DIR)
                _overwrite_days(stored.rejected(clean_arrivals(staged.drop(STAGE_DAY), epoch)), rejected, REJECTED_COLUMNS)
                for day, _, n in plan:
                    if n == 0 and path_exists(spark, partition_dir(rejected, day)):
                        _clear_day(spark, rejected, day, REJECTED_DATA_SCHEMA)
            planned = {day for day, _, _ in plan}
            for table, schema in ((FACT_DIR, FACT_DATA_SCHEMA), (REJECTED_DIR, REJECTED_DATA_SCHEMA)):
                for (day,) in stored_rows(spark, root, table).select(PARTITION_COLUMN).distinct().collect():
                    if day not in planned:
                        _clear_day(spark, table_path(root, table), day, schema)

            def load(day: dt.date | None, n: int) -> tuple[dt.date | None, int]:
                one_day = staged.where(in_days(STAGE_DAY, [day])).drop(STAGE_DAY)
                load_days(spark, one_day, root, [day], epoch, stored, {day: n}, grouped_by_day=True, with_rejected=False)
                return day, n

            loads = deque(loader.submit(load, day, n) for day, n, _ in plan if day not in done)
            try:
                while loads:
                    finished = [loads.popleft().result()]
                    while loads and loads[0].done() and not loads[0].exception():
                        finished.append(loads.popleft().result())
                    spark.createDataFrame(finished, LOAD_REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(progress)
            finally:
                for waiting in loads:
                    waiting.cancel()
            spark.createDataFrame([], LOAD_REPORT_SCHEMA).write.mode("overwrite").parquet(f"{progress}-closed")
    finally:
        keys.unpersist()
    return read_fact(spark, table_path(root, FACT_DIR))


def partition_counts(spark: SparkSession, fact_path: str) -> DataFrame:
    """Rows per arrival-date directory of a written fact (NULL for the NULL-date directory)."""
    return (
        read_fact(spark, fact_path)
        .groupBy(F.col(PARTITION_COLUMN).alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
