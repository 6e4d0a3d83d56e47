"""Benchmark decontamination: which documents contain benchmark passages.

A benchmark item is cut into windows of consecutive words, and a document is
contaminated where such a window stands in it word for word.  The search is
a prefix-filtered set join: the words of a window are ordered by how rare
they are in the corpus, and since a document that holds the window holds all
of its words, joining on the first word of that order (the prefix that
containment needs) finds every place.  The window's length and the word's
offset then bound where it can stand, and the words there are compared
exactly.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.session import stored
from velotrip.llm.word_places import (
    LOOKUP_MAX_ROWS,
    document_words,
    lookup_places,
    rarest_words,
    whole_phrase,
    word_counts,
    words_of,
)


def item_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``item_id`` and ``phrase``: each window of ``window`` item words.

    An item of fewer words, but not none, is one window of its own length.
    """
    length = F.size("item_words")
    last = F.greatest(length - window, F.lit(0))
    return (
        benchmark.select("item_id", words_of(F.col("text")).alias("item_words"))
        .where(length > 0)
        .select("item_id", "item_words", F.explode(F.sequence(F.lit(0), last)).alias("first"))
        .select("item_id", F.slice("item_words", F.col("first") + 1, F.lit(window)).alias("phrase"))
        .distinct()
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_rows: int = LOOKUP_MAX_ROWS
) -> DataFrame:
    """Benchmark passages in each document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per document row:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``n_items`` (items with an occurring window), ``items_sha256``
    (of their ids, sorted as text and joined by commas) and ``contaminated``.

    A null or empty text has no words and is clean.  Repeated items count
    once per ``item_id``; items with a null id mark words as hit but are not
    counted or listed.  Without items or documents the result is clean or
    empty.  Rows that share a ``doc_id`` share their hits.
    """
    windows = item_windows(benchmark, window)
    phrases = stored(
        windows.groupBy("phrase").agg(F.collect_set("item_id").alias("items")).withColumn(
            "phrase_id", F.sha2(F.array_join("phrase", " "), 256)
        ),
        "benchmark-windows",
    )
    counts = word_counts(docs, phrases.select(F.explode("phrase").alias("word")), max_rows)
    lookup = stored(
        rarest_words(phrases.select("phrase_id", "phrase"), counts)
        .where(F.col("occurrences") > 0)
        .select("word", "offset", "phrase", "phrase_id", F.size("phrase").alias("length")),
        "benchmark-prefixes",
    )
    places = stored(
        lookup_places(docs, lookup, whole_phrase(), max_rows).select("doc_id", "start", "length", "phrase_id"),
        "benchmark-places",
    )
    hit = (
        places.select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_hit"))
    )
    items = (
        places.select("doc_id", "phrase_id")
        .distinct()
        .join(phrases.select("phrase_id", F.explode("items").alias("item_id")), "phrase_id")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    none = F.array().cast("array<string>")
    return (
        document_words(docs)
        .select("doc_id", F.size("words").cast("long").alias("n_words"))
        .join(hit, "doc_id", "left")
        .join(items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )
