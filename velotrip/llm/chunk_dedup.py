"""Substring deduplication by content-defined chunks.

A gear hash rolls over each text: every byte shifts the hash by one bit and
adds a random number, so the hash depends on the last 32 bytes only.  Where
it is the smallest among ``SPACING`` neighbours, a chunk is taken.  The places
move with the text around them, so a passage gives the same chunks wherever it
stands, whatever was inserted before it, and no stretch of ``SPACING`` places
is without one.  Chunks have one size and overlap: a passage of ``SPACING``
- 1 bytes more than a chunk always holds one.  Chunks with equal digests are
equal, and all but the first in document order repeat it.

Neighbouring chunks that repeat the same place are one run, and a run goes on
byte by byte in both directions as long as its text and that of the earlier
place agree.  Runs that turn out long enough are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.llm.batches import memory_returned, record_batches, text_groups
from velotrip.llm.cut_text import cut_spans
from velotrip.llm.packed import packed_by_document
from velotrip.llm.shingles import hashed_stretches
from velotrip.session import stored

SPACING = 40  # most bytes from one chunk's start to the next

_REACH = 32  # bytes that the gear hash depends on
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
_GEAR[0] = 0  # zero bytes between texts leave no trace


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Places whose next 32 bytes have the smallest hash of ``SPACING`` neighbours."""
    gear = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        gear[shift:] += gear[:-shift] << np.uint32(shift)
    smallest = gear[_REACH - 1 :].astype(np.uint64) << np.uint64(32)
    if len(smallest) < SPACING:
        return np.zeros(0, np.int64)
    smallest |= np.arange(len(smallest), dtype=np.uint64)
    reach = 1
    while 2 * reach <= SPACING:
        smallest = np.minimum(smallest[:-reach], smallest[reach:])
        reach *= 2
    if SPACING > reach:
        smallest = np.minimum(smallest[: reach - SPACING], smallest[SPACING - reach :])
    chosen = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return chosen[np.diff(chosen, prepend=-1) != 0]


def text_chunks(texts: list[str], size: int, least: int = 8) -> tuple[np.ndarray, ...]:
    """Number of the text, start, length and digest of each chunk.

    Where a text goes round in a circle, equal chunks follow each other.  All
    after the first are one long chunk, and the first joins them if the circle
    is shorter than ``least`` bytes, so that a run of one character does not
    repeat itself.
    """
    coded = [text.encode() for text in texts]
    data = np.frombuffer((b"\0" * _REACH).join([*coded, b""]), np.uint8)
    sizes = np.array([len(text) for text in coded])
    firsts = np.cumsum(sizes + _REACH) - sizes - _REACH
    # Texts begin and end with a chunk too.
    long = sizes >= size + SPACING - 1
    starts = np.unique(np.concatenate([chunk_starts(data), firsts[long], (firsts + sizes)[long] - size]))
    owners = np.searchsorted(firsts, starts, "right") - 1
    inside = starts + size <= (firsts + sizes)[owners]
    starts, owners = starts[inside], owners[inside]
    digests = hashed_stretches(data, starts, starts + size)

    gaps = np.diff(starts, prepend=-size - 1)
    again = (np.diff(digests, prepend=np.uint64(0)) == 0) & (np.diff(owners, prepend=-1) == 0) & (gaps <= size)
    second = again & ~np.concatenate([[False], again[:-1]])
    new = np.flatnonzero(~again | second & (gaps >= least))
    last = np.append(new[1:], len(starts))[: len(new)] - 1
    return owners[new], (starts - firsts[owners])[new], starts[last] + size - starts[new], digests[new].view(np.int64)


def document_chunks(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``start``, ``length`` (bytes) and ``digest`` of each chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_groups(batches):
            owners, starts, lengths, digests = text_chunks(texts, size)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()).take(pa.array(owners)),
                    pa.array(starts.astype(np.int32)),
                    pa.array(lengths.astype(np.int32)),
                    pa.array(digests),
                ],
                ["doc_id", "start", "length", "digest"],
            )

    schema = "doc_id long, start int, length int, digest long"
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(memory_returned(run), schema)


def repeated_runs(chunks: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of each run of chunks that repeats an
    earlier place, with its ``source`` document and ``source_start``."""
    place = F.struct("doc_id", "start")
    first = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = (
        chunks.join(first.select("digest", "first"), "digest")
        .where(place > F.col("first"))
        .select(
            "doc_id",
            "start",
            (F.col("start") + F.col("length")).alias("end"),
            F.col("first.doc_id").alias("source"),
            (F.col("start") - F.col("first.start")).alias("shift"),
        )
    )
    same = Window.partitionBy("doc_id", "source", "shift").orderBy("start")
    reached = F.max("end").over(same.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeated.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(same))
        .groupBy("doc_id", "source", "shift", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "start", "end", "source", (F.col("start") - F.col("shift")).alias("source_start"))
    )


def surroundings(docs: DataFrame, places: DataFrame, reach: int) -> DataFrame:
    """``before`` and ``after``: the ``reach`` bytes on either side of each of
    ``places`` (``doc_id``, ``start``, ``end``)."""

    def pack(starts: np.ndarray, ends: np.ndarray) -> bytes:
        return np.stack([starts, ends]).astype("<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text, packed in zip(*(batch[name] for name in ("doc_id", "text", "places")), strict=True):
                    doc_id, data = doc_id.as_py(), text.as_py().encode()
                    for start, end in np.frombuffer(packed.as_py(), "<i4").reshape(2, -1).T.tolist():
                        yield doc_id, start, end, data[max(0, start - reach) : start], data[end : end + reach]

        kinds = {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "before": pa.binary(), "after": pa.binary()}
        yield from record_batches(rows(), pa.schema(kinds))

    return docs.select("doc_id", "text").join(packed_by_document(places.distinct(), pack, "places"), "doc_id").mapInArrow(
        memory_returned(run), "doc_id long, start int, end int, before binary, after binary"
    )


def _agreeing(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings have in common."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def extended_runs(docs: DataFrame, runs: DataFrame, least_bytes: int) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of those runs that repeat at least
    ``least_bytes`` bytes, up to as many more on either side included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, start, end, before, after, source_before, source_after in zip(*(c.to_pylist() for c in batch.columns)):
                    start -= _agreeing(before[::-1], source_before[::-1])
                    end += _agreeing(after, source_after)
                    if end - start >= least_bytes:
                        yield doc_id, start, end

        yield from record_batches(rows(), pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}))

    runs = runs.withColumn("source_end", F.col("source_start") + F.col("end") - F.col("start"))
    source = ["source", "source_start", "source_end"]
    places = runs.select("doc_id", "start", "end").union(runs.select(*source))
    around = stored(surroundings(docs, places, least_bytes), "run-surroundings")
    return (
        runs.join(around, ["doc_id", "start", "end"])
        .join(around.toDF(*source, "source_before", "source_after"), source)
        .select("doc_id", "start", "end", "before", "after", "source_before", "source_after")
        .mapInArrow(memory_returned(run), "doc_id long, start int, end int")
    )


def remove_repeated_chunks(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Texts without the passages that stand earlier.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per document row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed passages)
    and ``text`` (what is left).  A passage is repeated if an equal one stands
    in a document of smaller id, or earlier in the same one.  Passages of
    ``least_bytes`` or more are removed, shorter ones stay; with the default any
    passage of more than 50 words goes.  What is removed stands earlier byte for
    byte.

    A null text is an empty one; empty texts have no chunks.  Documents
    without a ``doc_id`` are returned whole.  Rows that share a ``doc_id``
    are one document.  Other columns are ignored.
    """
    size = least_bytes - SPACING + 1
    if size < _REACH:
        raise ValueError(f"least_bytes must be at least {_REACH + SPACING - 1}")
    runs = stored(repeated_runs(document_chunks(docs, size)), "repeated-runs")
    return cut_spans(docs, extended_runs(docs, runs, least_bytes)).select("doc_id", "n_bytes", "n_removed", "n_spans", "text")
