"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the documents that the one before it kept and decides on
all of them.  ``run`` applies the stages to the table ``documents``; between
two of them the documents are written as Parquet and read again, so that a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrip.llm.decontamination import benchmark_overlap
from velotrip.llm.jobs import tokenizer_file
from velotrip.llm.near_duplicates import near_duplicates
from velotrip.llm.piece_encoding import encode_pieces
from velotrip.llm.quality import score_quality
from velotrip.llm.suffix_dedup import remove_repeated_strings
from velotrip.llm.tables import read_table
from velotrip.session import bounded_broadcast, stored


def _without(docs: DataFrame, removed: DataFrame, name: str) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``removed``."""
    return docs.join(bounded_broadcast(stored(removed.select("doc_id"), name)), "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, scored.where("predicted = 0"), "poor-documents")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"), "duplicate-documents")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the strings that stand earlier in the corpus."""
    left = remove_repeated_strings(docs)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*(new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def keep_documents_without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = benchmark_overlap(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.where("contaminated"), "contaminated-documents")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, the piece ids of every document, with an end id, the spans
    they stand for and the text decoded from them."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model").read_bytes())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", keep_documents_without_benchmark),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids, spans and decoded text of the documents in ``tables_dir``
    that pass all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
