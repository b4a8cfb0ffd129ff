"""Structured Streaming jobs over a stream of arrival-record files.

Every stream reads Parquet files of raw arrival records against the declared
schema, which is fixed when the stream starts. A file that does not read as
Parquet fails the query instead of being skipped silently. Dimensions are
static: the cleaned dimensions as stored in a warehouse, joined stream-to-static,
with a key set broadcast only when its measured size allows.

Progress and state live in each query's checkpoint location, so a query can
stop at any point and restart with the same checkpoint:

* sinks that append files use Spark's file sink, whose metadata log commits
  each micro-batch exactly once;
* running aggregates are written with ``foreachBatch`` into one folder per
  micro-batch id. A batch replayed after a failure overwrites its own folder,
  so replays are idempotent.

No watermark is set by default. Arrival files can come in any order, and a
record may arrive months after its arrival date, so no bound on lateness is
safe. The state of the running aggregates grows with the number of
(day, port) or (relation, key) pairs, which is bounded by the calendar and
the code lists, not by the number of records. Record deduplication keeps
every seen record id, on disk; pass ``dedup_watermark`` to bound that state when
copies are known to arrive within a time span.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.conform import KEY, all_ok, failed_relations
from starmart.plans.arrivals import (
    ARRIVAL_RECORDS_SCHEMA,
    DEFAULT_EPOCH,
    FACT_COLUMNS,
    FOREIGN_KEYS,
    PARTITION_COLUMN,
    SOURCES,
    clean_arrivals,
)
from starmart.plans.deliveries import replace_rows, same_batch
from starmart.plans.star import Star
from starmart.plans.warehouse import FACT_READ_SCHEMA, path_exists, read_dimensions, read_fact

DEFAULT_FILES_PER_BATCH = 4
# For state that grows with the records: it lies on disk, and a batch stores only its changes.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def record_stream(spark: SparkSession, input_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Raw arrival records from Parquet files as they land in ``input_dir``.

    Every file that lands is read as Parquet with the declared schema. A file
    that is not Parquet fails the micro-batch instead of being skipped, so
    nothing is dropped silently. Names starting with ``_`` or ``.`` (commit
    markers, temporary files) are ignored, as by every Spark file source.
    """
    return (
        spark.readStream.schema(ARRIVAL_RECORDS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = sink(df.writeStream.option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings for a query that starts in this block; it keeps them, the session does not."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``available_now`` to finish; re-raise their failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def conformed_append(
    spark: SparkSession,
    input_dir: str,
    warehouse_root: str,
    fact_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
    epoch: dt.date = DEFAULT_EPOCH,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> list[StreamingQuery]:
    """Clean and conform arriving records; append the fact by arrival date and quarantine the rest.

    Two queries share the stream definition. One appends conformed rows to
    ``fact_path``, partitioned by arrival date, so a late record lands in its
    own day's directory. The other appends rejected rows, with the relations
    they failed, to ``quarantine_path``. Each commits through its own
    checkpoint, so after any number of restarts every record is written once.

    A fact that a batch build wrote is refused: once a stream adds its log of
    files there, readers follow the log and no longer see the built rows. Use
    :func:`warehouse_append` for it.
    """
    if path_exists(spark, fact_path) and not path_exists(spark, f"{fact_path}/_spark_metadata"):
        raise ValueError(f"{fact_path} was not written by a stream; append to a folder of its own")
    stored = Star({}, None, read_dimensions(spark, warehouse_root))
    flagged = stored.flagged(clean_arrivals(record_stream(spark, input_dir, files_per_batch), epoch))
    ok = all_ok(FOREIGN_KEYS)
    conformed = flagged.where(ok).select(*FACT_COLUMNS)
    rejected = flagged.where(~ok).select(*FACT_COLUMNS, failed_relations(FOREIGN_KEYS).alias("failed_relations"))
    return [
        _start(
            conformed,
            lambda w: w.format("parquet").outputMode("append").partitionBy(PARTITION_COLUMN).option("path", fact_path),
            f"{checkpoint_root}/fact",
            available_now,
        ),
        _start(
            rejected,
            lambda w: w.format("parquet").outputMode("append").option("path", quarantine_path),
            f"{checkpoint_root}/quarantine",
            available_now,
        ),
    ]


def warehouse_append(
    spark: SparkSession,
    input_dir: str,
    warehouse_root: str,
    checkpoint: str,
    available_now: bool = True,
    epoch: dt.date = DEFAULT_EPOCH,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Add arriving records to a warehouse that a build or day loads have filled.

    Conformed records become additional files in the fact's day folders, and
    the others join the rejected rows, so every reader of the warehouse sees
    them and a later day load replaces them with the rest of their day. New
    rows carry the label of their micro-batch. Spark may repeat the batch that
    was running when a query stopped, which is always the first one after a
    restart. That batch first takes out what it had added before, so each
    record is stored once. Load days only while the stream is stopped.
    """
    name = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    running: dict[str, Star] = {}

    def add(batch: DataFrame, batch_id: int) -> None:
        session, label = batch.sparkSession, f"{name}-{batch_id}"
        earlier = None if running else same_batch(label)
        stored = running.setdefault("star", Star({}, None, read_dimensions(session, warehouse_root)))
        replace_rows(session, warehouse_root, clean_arrivals(batch, epoch), earlier, stored, label)

    return _start(record_stream(spark, input_dir, files_per_batch), lambda w: w.foreachBatch(add), checkpoint, available_now)


def read_stream_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact a stream appended, through the sink's log of committed files."""
    return read_fact(spark, fact_path)


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def daily_counts(
    spark: SparkSession,
    input_dir: str,
    warehouse_root: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    epoch: dt.date = DEFAULT_EPOCH,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Running conformed arrivals per (arrival date, port).

    Update mode emits, each micro-batch, the groups whose count changed. Those
    rows go to ``<out>/batch_id=<id>``. Counts only grow, so the current count
    of a group is its largest emitted count (:func:`read_daily_counts`).
    """
    stored = Star({}, None, read_dimensions(spark, warehouse_root))
    conformed = stored.conformed(clean_arrivals(record_stream(spark, input_dir, files_per_batch), epoch))
    counts = conformed.groupBy(PARTITION_COLUMN, "immigration_country_port").agg(F.count(F.lit(1)).alias("n_records"))
    return _start(counts, lambda w: w.outputMode("update").foreachBatch(_batch_writer(out)), checkpoint, available_now)


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current running counts: the latest (largest) count of each (date, port)."""
    updates = spark.read.schema(
        f"{PARTITION_COLUMN} date, immigration_country_port string, n_records bigint, batch_id bigint"
    ).parquet(out)
    return updates.groupBy(PARTITION_COLUMN, "immigration_country_port").agg(F.max("n_records").alias("n_records"))


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out rows whose record id and arrival already stand in the same Arrow batch."""
    for batch in batches:
        record, arrival = (batch.column(c).view(pa.int64()).dictionary_encode("encode") for c in ("cicid", "arrdate"))
        pairs = record.indices.to_numpy().astype("int64") * len(arrival.dictionary) + arrival.indices.to_numpy()
        first = np.unique(pairs, return_index=True)[1]
        yield batch if len(first) == batch.num_rows else batch.take(pa.array(np.sort(first)))


def record_dedup(
    spark: SparkSession,
    input_dir: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    epoch: dt.date = DEFAULT_EPOCH,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    dedup_watermark: str | None = None,
) -> StreamingQuery:
    """Cleaned arrivals with re-delivered records dropped: each record id reaches ``out`` once.

    Seen record ids are kept in the checkpointed state store, so a restart
    does not re-emit a record written before. With ``dedup_watermark`` (for
    example ``"30 days"``) the state keeps ids only for that span of arrival
    time, and copies must arrive within it.

    The ids lie in RocksDB on the executors' disks, so their number is not
    limited by memory. A stream that began with another state store keeps it.
    Copies of one record could make up a large share of a batch, and streaming
    deduplication has no map-side step. So repeats within an Arrow batch are
    dropped before the rows are shuffled by record id.
    """
    records = record_stream(spark, input_dir, files_per_batch).select(*SOURCES["immigration"][2])
    records = records.mapInArrow(_without_repeats, records.schema)
    if dedup_watermark:
        # Arrival time as an event time: days from the epoch, shifted to the Unix epoch.
        shift = (dt.date(1970, 1, 1) - epoch).days
        event = F.timestamp_seconds((F.col("arrdate") - F.lit(shift)) * 86400)
        records = records.withColumn("__event", event).withWatermark("__event", dedup_watermark)
        unique = records.dropDuplicatesWithinWatermark(["cicid"]).drop("__event")
    else:
        unique = records.dropDuplicates(["cicid"])
    cleaned = clean_arrivals(unique, epoch)
    with _settings(spark, STATE_ON_DISK):
        return _start(
            cleaned,
            lambda w: w.format("parquet").outputMode("append").option("path", out),
            checkpoint,
            available_now,
        )


def read_dedup_output(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(FACT_READ_SCHEMA).parquet(out).select(*FACT_COLUMNS)


def orphan_monitor(
    spark: SparkSession,
    input_dir: str,
    warehouse_root: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    epoch: dt.date = DEFAULT_EPOCH,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Running orphan keys per relation over the raw record stream.

    Every cleaned record becomes one (relation, key text) pair per foreign key.
    Pairs with no match in the stored dimension's key set are counted per
    pair. The running counts go out as in :func:`daily_counts`, and
    :func:`read_orphan_monitor` rolls them up per relation.
    """
    stored = Star({}, None, read_dimensions(spark, warehouse_root))
    rels = [fk.relation for fk in FOREIGN_KEYS]
    fact = clean_arrivals(record_stream(spark, input_dir, files_per_batch), epoch)
    pairs = fact.select(*[F.col(fk.fact_column).cast("string").alias(fk.relation) for fk in FOREIGN_KEYS]).unpivot(
        [], rels, "relation", "key"
    )
    keys = stored.keys
    dim_keys = reduce(
        DataFrame.unionByName,
        [
            keys.frames[r].select(F.lit(r).alias("__rel"), F.col(KEY).cast("string").alias("__k"), F.lit(True).alias("__hit"))
            for r in rels
        ],
    )
    if all(keys.broadcastable[r] for r in rels):
        dim_keys = F.broadcast(dim_keys)
    joined = pairs.join(dim_keys, (F.col("relation") == F.col("__rel")) & (F.col("key") == F.col("__k")), "left")
    orphans = joined.where(F.col("__hit").isNull()).groupBy("relation", "key").agg(F.count(F.lit(1)).alias("n"))
    return _start(orphans, lambda w: w.outputMode("update").foreachBatch(_batch_writer(out)), checkpoint, available_now)


def read_orphan_monitor(spark: SparkSession, out: str) -> DataFrame:
    """Per relation: orphan key values and rows so far (every relation present, zeros included)."""
    rels = [fk.relation for fk in FOREIGN_KEYS]
    updates = spark.read.schema("relation string, key string, n bigint, batch_id bigint").parquet(out)
    latest = updates.groupBy("relation", "key").agg(F.max("n").alias("n"))
    totals = latest.agg(
        *[F.count_if(F.col("relation") == r).alias(f"k_{i}") for i, r in enumerate(rels)],
        *[F.coalesce(F.sum(F.when(F.col("relation") == r, F.col("n"))), F.lit(0)).alias(f"r_{i}") for i, r in enumerate(rels)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("relation"),
                F.col(f"k_{i}").cast("bigint").alias("orphan_keys"),
                F.col(f"r_{i}").cast("bigint").alias("orphan_rows"),
            )
            for i, r in enumerate(rels)
        ]
    )
    return totals.select(F.inline(rows))


def compact_running(spark: SparkSession, out: str, keys: list[str], value: str, snapshot: str) -> int:
    """Fold the per-batch folders of a running aggregate into a snapshot; return its last batch id.

    The snapshot holds, per key, the latest (largest) value and the batch it
    came from. Readers combine it with only the batch folders after that id,
    which partition pruning reads alone (:func:`read_running`). Batch folders
    are left in place. Compacting again folds the newer batches into a fresh
    snapshot folder.
    """
    updates = spark.read.parquet(out)
    latest = updates.groupBy(*keys).agg(F.max(value).alias(value), F.max("batch_id").alias("batch_id"))
    latest.write.mode("error").parquet(snapshot)
    last = spark.read.parquet(snapshot).agg(F.max("batch_id")).first()[0]
    return -1 if last is None else int(last)


def read_running(
    spark: SparkSession, out: str, keys: list[str], value: str, snapshot: str | None = None, after: int = -1
) -> DataFrame:
    """The current value of a running aggregate: the latest per key over snapshot and newer batches."""
    updates = spark.read.parquet(out).where(F.col("batch_id") > after).select(*keys, value)
    if snapshot is not None:
        updates = updates.unionByName(spark.read.parquet(snapshot).select(*keys, value))
    return updates.groupBy(*keys).agg(F.max(value).alias(value))
