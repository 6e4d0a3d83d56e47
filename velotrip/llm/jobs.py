"""The operators applied to whole tables, one function of
``(spark, tables_dir)`` each.

``tables_dir`` holds ``<table>.parquet``.  Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from velotrip.llm.centroid_clusters import cluster_vectors
from velotrip.llm.chunk_dedup import remove_repeated_chunks
from velotrip.llm.decontamination import benchmark_overlap
from velotrip.llm.embedding_links import embedding_links
from velotrip.llm.filter_audit import audit_filters
from velotrip.llm.license_scan import scan_licenses
from velotrip.llm.near_duplicates import near_duplicates
from velotrip.llm.page_text import extract_pages
from velotrip.llm.piece_encoding import piece_digests
from velotrip.llm.quality import score_quality
from velotrip.llm.suffix_dedup import remove_repeated_strings
from velotrip.llm.tables import read_table
from velotrip.llm.token_files import read_token_files, write_token_files
from velotrip.session import scratch_uri


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def document_repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand in earlier ones."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents"))


def document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them, as digests."""
    return piece_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model").read_bytes())


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return embedding_links(read_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files, and their places read back."""
    uri = scratch_uri(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").read_text(), uri)
    return read_token_files(spark, uri)


def document_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings that stand earlier."""
    left = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, and how tight the clusters are."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text filter removes, in every order of the filters."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
