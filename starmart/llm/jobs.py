"""One job per operator, over the whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    exact_dedup,
    lattice_scores,
    lexical_search,
    licence_rules,
    mixing,
    page_text,
    piece_codec,
    quality_rules,
    sharding,
    similar_sets,
    token_counts,
    warc,
)

SHARDS = 24


def vocabulary_file() -> str:
    """The piece vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder that holds the vocabularies")
    return os.path.join(folder, "piece_bpe_32k.model")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of ``SHARDS`` shards of near-equal bytes, and its slot there."""
    packed = sharding.pack_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return packed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_sets.similar_groups(_table(spark, tables_dir, "documents"), width=3, percent=90)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each text stays: the one with the largest identifier."""
    return exact_dedup.find_copies(_table(spark, tables_dir, "documents"), keep="largest")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document by its own and its host's rules."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lattice_scores.score_documents(_table(spark, tables_dir, "documents"), held_out, vocabulary_file())


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the web archives written from all pages and read back."""
    return warc.archived_pages(_table(spark, tables_dir, "pages"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mix that favours small sources."""
    docs = _table(spark, tables_dir, "documents")
    mixed = mixing.mix_sources(docs.select("doc_id", "source"), mixing.tempered_parts(docs))
    return mixed.select("doc_id", "source", "mix_source", "mix_block", "mix_slot", "mix_row")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, and whether decoding them restores the text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = piece_codec.decode(piece_codec.encode(docs, vocabulary_file()), vocabulary_file())
    n_pieces = F.coalesce(F.size("pieces"), F.lit(0)).cast("long")
    return decoded.select("doc_id", n_pieces.alias("n_pieces"), "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(_table(spark, tables_dir, "pages"))


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return licence_rules.scan_licences(_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), vocabulary_file())
