"""Finding the places where given word sequences stand in documents.

Everything here is a DataFrame expression.  A sequence can only stand where
its rarest word stands, so each sequence is looked up by that one word: the
words of a document are exploded next to the document's word array, joined
to the sequences' rarest words, and the few rows that match are verified
against the word array in the same stage.  No text is shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separators are the ASCII characters that are neither digits nor letters;
# every other character, so every non-ASCII one, belongs to a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Above this many lookup rows the lookup table is shuffled, not broadcast.
# A row holds one sequence of some tens of words, about half a kilobyte.
LOOKUP_MAX_ROWS = 100_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words_of(text: Column) -> Column:
    """The lower-cased words of a text in order; none for a null text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``words`` of every document."""
    return docs.select("doc_id", words_of(F.col("text")).alias("words"))


def is_small(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def word_counts(docs: DataFrame, vocabulary: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """How often each ``word`` of ``vocabulary`` occurs in all documents.

    Returns ``word`` and ``occurrences``, 0 for a word that never occurs.
    """
    vocabulary = vocabulary.select("word").distinct()
    side = F.broadcast(vocabulary) if is_small(vocabulary, max_rows) else vocabulary
    counted = (
        document_words(docs)
        .select(F.explode("words").alias("word"))
        .join(side, "word")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return vocabulary.join(counted, "word", "left").select("word", F.coalesce("n", F.lit(0)).alias("occurrences"))


def rarest_words(phrases: DataFrame, counts: DataFrame, keep: int = 1) -> DataFrame:
    """The ``keep`` rarest words of each sequence, with their offsets.

    ``phrases`` has ``phrase_id`` and ``phrase`` (array of words).  Returns
    ``phrase_id``, ``phrase``, ``word``, ``offset`` and ``occurrences``.  A
    word standing twice in a sequence is looked up at its first offset, which
    is enough to find every place.  Ties go to the alphabetically first word.
    """
    placed = (
        phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "word"))
        .groupBy("phrase_id", "word")
        .agg(F.min("offset").alias("offset"))
        .join(counts, "word")
        .groupBy("phrase_id")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct("occurrences", "word", "offset"))), 1, keep).alias("rarest"))
        .select("phrase_id", F.inline("rarest"))
    )
    return phrases.join(placed, "phrase_id")


def lookup_places(docs: DataFrame, lookup: DataFrame, matches: Column, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Rows of ``lookup`` at each place of a document where they match.

    ``lookup`` has ``word``, ``offset``, ``phrase`` and columns of its own.
    A row is tried where ``word`` stands, with ``start`` the place at which
    the sequence would begin; places that would leave the document are
    skipped, and ``matches`` (over ``words``, ``start`` and the lookup's
    columns) decides.  Returns ``doc_id``, ``start`` and the lookup's columns
    but ``phrase``.

    A lookup table of at most ``max_rows`` rows is broadcast, and matching
    happens beside the scan.  A larger one is joined by shuffling single
    words, and the word arrays of the documents join the candidates after.
    """
    start = (F.col("pos") - F.col("offset")).alias("start")
    inside = (F.col("start") >= 0) & (F.col("start") + F.size("phrase") <= F.size("words"))
    kept = ["doc_id", "start", *[c for c in lookup.columns if c != "phrase"]]
    texts = document_words(docs)
    if is_small(lookup, max_rows):
        tried = texts.select("doc_id", "words", F.posexplode("words").alias("pos", "word")).join(
            F.broadcast(lookup), "word"
        )
        return tried.select("*", start).where(inside).where(matches).select(*kept)
    single = texts.select("doc_id", F.posexplode("words").alias("pos", "word"))
    tried = single.join(lookup, "word").select("*", start).drop("pos")
    return tried.join(texts, "doc_id").where(inside).where(matches).select(*kept)


def whole_phrase() -> Column:
    """Whether all words of ``phrase`` stand at ``start``, in order."""
    return F.slice(F.col("words"), F.col("start") + 1, F.size("phrase")) == F.col("phrase")
