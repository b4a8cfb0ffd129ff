"""Exact deduplication by merging sorted runs of text digests in a tree.

Every stored partition of the input starts as one run of (digest, identifier)
entries. In each round, ``FAN_IN`` neighbouring runs are exchanged and merged
into one, until a single run, spread over all tasks, is left. A merge sorts its
entries by digest and keeps one identifier and one count per text. A text with
many copies shrinks in the first round to one entry per run, so no task ever
receives all of its copies. Entries are equal only if both the SHA-256 digest
and the byte length agree.

Defined cases: a NULL text counts as empty. A NULL ``doc_id`` stays only if no
copy has an identifier. Of rows that agree in text and ``doc_id``, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import attach_groups, checked_side, stored

# Runs merged into one in each round.
FAN_IN = 8
# A row's number holds the partition that wrote it above this many bits.
_PARTITION_BITS = 33


def _digest(text: str):
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def find_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """For each row, which document of equal text stays.

    Returns ``doc_id``, ``keep_id`` (the document that stays), ``group_size``
    (rows of equal text), ``kept`` (true for exactly one row of each text) and
    ``text_sha256``. ``keep`` is ``"smallest"`` or ``"largest"`` identifier.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    missing = F.col("doc_id").isNull() if keep == "smallest" else F.col("doc_id").isNotNull()
    rows = stored(
        docs.select(
            "doc_id",
            F.unhex(_digest("text")).alias("digest"),
            F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    runs = rows.select(
        "digest",
        "n_bytes",
        F.shiftright("row", _PARTITION_BITS).alias("run"),
        F.struct(missing.alias("missing"), "doc_id", "row").alias("entry"),
        F.lit(1).cast("long").alias("copies"),
    )
    last = rows.agg(F.max(F.shiftright("row", _PARTITION_BITS))).first()[0] or 0
    while True:
        last //= FAN_IN
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("digest", "n_bytes", "run")
            .agg(best("entry").alias("entry"), F.sum("copies").alias("copies"))
        )
        if last == 0:
            break
    groups = runs.select("digest", F.col("entry.doc_id").alias("keep_id"), F.col("entry.row").alias("keep_row"), "copies")
    return attach_groups(rows, groups, "digest", "copies").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each text, its columns unchanged."""
    found = stored(find_copies(docs, keep), "copies")
    key = [F.col("doc_id").eqNullSafe(F.col("__id")), F.col("__digest") == F.col("text_sha256")]
    texts = docs.withColumn("__digest", _digest("text"))
    gone = found.where(~F.col("kept") & ~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    # Rows repeated under the very identifier that stays are few; they are reduced by themselves.
    again = found.where(~F.col("kept") & F.col("doc_id").eqNullSafe(F.col("keep_id")))
    gone, again = (
        checked_side(x.select(F.col("doc_id").alias("__id"), "text_sha256").distinct()) for x in (gone, again)
    )
    once = texts.join(gone, key, "left_anti").join(again, key, "left_anti")
    repeated = texts.join(again, key, "left_semi").dropDuplicates(["doc_id", "__digest"])
    return once.unionByName(repeated).drop("__digest")
