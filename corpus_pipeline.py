"""From raw documents to a cleaned, mixed and encoded training corpus.

Each stage reads what the one before it kept:

1. ``quality rules`` drops poor documents and those of poor hosts.
2. ``exact dedup`` leaves one document of each text.
3. ``near dedup`` leaves one document of each group of similar texts.
4. ``source mixing`` puts the documents into an order with fixed source shares.
5. ``encoding`` adds the numbers of each text's pieces, and each document's place
   in the mixed order: sort by ``mix_slot, mix_row``. Stored files alone do not
   keep an order, since Spark reads them back by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import exact_dedup, jobs, mixing, piece_codec, quality_rules, similar_sets
from starmart.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return similar_sets.one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.in_mixed_order(docs, mixing.tempered_parts(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    mixed = mixing.mix_sources(docs, mixing.tempered_parts(docs))
    return piece_codec.encode(mixed.select(*docs.columns, "mix_slot", "mix_row"), jobs.vocabulary_file())


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
