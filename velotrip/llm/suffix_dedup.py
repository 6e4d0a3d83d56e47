"""Exact substring deduplication by sorting suffixes.

Every byte covered by a string of ``length`` bytes that also starts earlier
is removed.  Equal strings are found side by side in suffix order, and the
order is built by a difference cover (``velotrip.llm.suffix_order``), a part
of the corpus at a time.

To make the parts, each string is filed under the piece of ``PIECE`` bytes
in it whose hash is smallest.  Equal strings have the same smallest piece,
so they meet in one part, whatever stands around them.  Neighbouring strings
mostly share it too and travel together as one segment.  A piece that occurs
once in the corpus cannot belong to a repeated string and stays behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.llm.batches import memory_returned, text_groups
from velotrip.llm.cut_text import cut_spans
from velotrip.llm.packed import packed_by_document
from velotrip.llm.shingles import hashed_stretches, hashed_windows
from velotrip.llm.suffix_order import suffix_ranks

# Bytes of the piece that a string is filed under.
PIECE = 32

# A piece that occurs more often is too common to file strings under: with some
# 130 bytes for each, its segments would outgrow a task.  Its strings are filed
# one by one, under a hash of their own.
COMMON = 100_000

# Segments held back where they are cut, to find equal ones; letters of
# different segments compared at once, but for those of a single piece; and
# strings whose suffixes are sorted at once.
HELD_SEGMENTS = 50_000
HELD_LETTERS = 1_000_000
SORTED_STRINGS = 150_000

SEGMENTS = "key long, doc_id long, start int, segment binary"
SPANS = "doc_id long, start int, end int"


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def string_runs(texts: list[str], length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings filed under the same piece.

    Returns the bytes of all texts and, for each run, the number of its text,
    the place of its first string in the bytes and in the text, how many
    strings it has, and the hash of the piece.
    """
    coded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(coded), np.uint8)
    sizes = np.array([len(text) for text in coded])
    firsts = np.cumsum(sizes) - sizes
    n = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return data, none, none, none, none, none
    hashes = hashed_windows(data, PIECE)
    # The upper half of a hash decides, then the first place.
    smallest = hashes & np.uint64(0xFFFFFFFF00000000)
    smallest |= np.arange(len(hashes), dtype=np.uint64)
    span, reach = length - PIECE + 1, 1
    while 2 * reach <= span:
        smallest = np.minimum(smallest[:-reach], smallest[reach:])
        reach *= 2
    if span > reach:
        smallest = np.minimum(smallest[: reach - span], smallest[span - reach :])
    chosen = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owners = np.repeat(np.arange(len(texts)), sizes)[:n]
    inside = np.arange(n) + length <= (firsts + sizes)[owners]
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (owners[1:] != owners[:-1]) | (inside[1:] != inside[:-1])])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, n))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    return data, owners[starts], starts, starts - firsts[owners[starts]], counts, hashes[chosen[starts]].view(np.int64)


def run_keys(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``run`` (its number in the text) and ``key`` of every run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_groups(batches):
            _, owners, _, _, _, keys = string_runs(texts, length)
            numbers = np.arange(len(owners)) - np.searchsorted(owners, owners)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()).take(pa.array(owners)), pa.array(numbers.astype(np.int32)), pa.array(keys)],
                ["doc_id", "run", "key"],
            )

    return docs.mapInArrow(memory_returned(run), "doc_id long, run int, key long")


def pack_runs(runs: np.ndarray, common: np.ndarray) -> bytes:
    """Two bits for each run: whether its piece is repeated, and common."""
    bits = np.zeros((runs.max() + 1, 2), np.uint8)
    bits[runs, 0] = 1
    bits[runs, 1] = common
    return np.packbits(bits).tobytes()


def cut_segments(docs: DataFrame, length: int) -> DataFrame:
    """Segments of the runs that ``runs`` marks, as ``pack_runs`` packs them.

    Of equal segments met in a task only the first is sent on; the others
    repeat it and are sent as bare spans, without bytes.
    """

    def pieces(text: str, marks: bytes) -> Iterator[tuple[bytes, int, int]]:
        """Bytes, place and key of each segment to send."""
        data, _, _, starts, counts, keys = string_runs([text], length)
        marks = np.unpackbits(np.frombuffer(marks, np.uint8))[: 2 * len(starts)]
        repeated, common = np.pad(marks, (0, 2 * len(starts) - len(marks))).reshape(-1, 2).T.astype(bool)
        whole, coded = repeated & ~common, data.tobytes()
        for start, count, key in zip(starts[whole].tolist(), counts[whole].tolist(), keys[whole].tolist()):
            yield coded[start : start + count + length - 1], start, key
        if common.any():
            hashes = hashed_windows(data, length).view(np.int64)
            for start in _ranges(starts[common], counts[common]).tolist():
                yield coded[start : start + length], start, int(hashes[start])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[int, int, int]] = {}

        def flush() -> pa.RecordBatch:
            rows = [(key, doc_id, start, segment) for segment, (doc_id, start, key) in held.items()]
            held.clear()
            return _segments(rows)

        for batch in batches:
            later: list[list[int]] = []
            for doc_id, text, marks in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
                doc_id = doc_id.as_py()
                for segment, start, key in pieces(text.as_py(), marks.as_py()):
                    earlier = held.get(segment)
                    if earlier is None or (doc_id, start) < earlier[:2]:
                        held[segment] = (doc_id, start, key)
                    if earlier is not None and earlier[:2] != (doc_id, start):
                        owner, place = max(earlier[:2], (doc_id, start))
                        if later and later[-1][0] == owner and later[-1][1] <= place <= later[-1][2]:
                            later[-1][2] = max(later[-1][2], place + len(segment))
                        else:
                            later.append([owner, place, place + len(segment)])
                if len(held) >= HELD_SEGMENTS:
                    yield flush()
            if later:
                yield _segments([(owner, owner, a, (b - a).to_bytes(4, "little")) for owner, a, b in later])
        if held:
            yield flush()

    return docs.select("doc_id", "text", "runs").mapInArrow(memory_returned(run), SEGMENTS)


def _segments(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["key", "doc_id", "start", "segment"])


def later_strings(data: np.ndarray, places: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Those ``places`` in ``data`` whose string also stands at an earlier one.

    ``places`` ascend; ``order`` tells which of them is earlier.  The suffixes
    of the text that their strings cover are sorted, and each string is
    compared with its neighbour.
    """
    new = np.diff(places, prepend=-2) != 1
    runs = np.flatnonzero(new)
    counts = np.diff(np.append(runs, len(places)))
    text = data[_ranges(places[runs], counts + length - 1)]
    begins = np.arange(len(places)) + (np.cumsum(new) - 1) * (length - 1)

    ranks = suffix_ranks(text.astype(np.int64) + 1, length)[begins]
    by_rank = np.argsort(ranks, kind="stable")
    sorted_begins = begins[by_rank]
    # Eight bytes at a time, those that differ last first.
    words = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(8, np.uint8)), 8)
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    equal = np.arange(len(places) - 1)
    for step in sorted({*range(0, length - 7, 8), length - 8}, reverse=True):
        equal = equal[words[sorted_begins[equal] + step] == words[sorted_begins[equal + 1] + step]]
    first = np.ones(len(places), bool)
    first[equal + 1] = False
    earliest = np.minimum.reduceat(order[by_rank], np.flatnonzero(first))
    return places[by_rank[order[by_rank] > earliest[np.cumsum(first) - 1]]]


def repeated_spans(doc_ids: np.ndarray, starts: np.ndarray, segments: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """``doc_id``, start and end of the strings in different ``segments`` that
    repeat an earlier one, joined where they follow each other.

    Strings whose hash is met once are left out of the sorting.
    """
    sizes = np.array([len(segment) for segment in segments])
    firsts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(segments), np.uint8)
    places = _ranges(firsts, sizes - length + 1)
    hashes = hashed_windows(data, length)[places]
    by_hash = np.argsort(hashes)
    same = hashes[by_hash[1:]] == hashes[by_hash[:-1]]
    met = np.zeros(len(places), bool)
    met[by_hash[1:][same]] = met[by_hash[:-1][same]] = True

    places, hashes = places[met], hashes[met]
    owners = np.searchsorted(firsts, places, "right") - 1
    order = np.unique(doc_ids, return_inverse=True)[1][owners] << 32 | starts[owners] + places - firsts[owners]
    parts = 1 + len(places) // SORTED_STRINGS
    later = [np.zeros(0, np.int64)]
    for part in range(parts):
        own = hashes % np.uint64(parts) == part
        if own.any():
            later.append(later_strings(data, places[own], order[own], length))
    later = np.sort(np.concatenate(later))
    owners = np.searchsorted(firsts, later, "right") - 1
    new = np.flatnonzero((np.diff(later, prepend=-2) != 1) | (np.diff(owners, prepend=-1) != 0))
    last = np.append(new[1:], len(later))[: len(new)] - 1
    shift = starts[owners] - firsts[owners]
    return doc_ids[owners[new]], (later + shift)[new], (later + shift)[last] + length


def sort_segments(segments: DataFrame, length: int) -> DataFrame:
    """Spans of all strings that repeat an earlier one."""

    def spans(doc_ids, starts, ends) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x, k) for x, k in ((doc_ids, pa.int64()), (starts, pa.int32()), (ends, pa.int32()))],
            ["doc_id", "start", "end"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[int, int]] = {}
        letters, last = 0, None

        def compared() -> pa.RecordBatch:
            doc_ids, starts = (np.array(x) for x in zip(*held.values()))
            found = repeated_spans(doc_ids, starts, list(held), length)
            held.clear()
            return spans(*found)

        for batch in batches:
            known = []
            for key, doc_id, start, segment in zip(*(column.to_pylist() for column in batch.columns)):
                if len(segment) == 4:  # a span already known to repeat
                    known.append((doc_id, start, start + int.from_bytes(segment, "little")))
                    continue
                if letters >= HELD_LETTERS and key != last:
                    yield compared()
                    letters = 0
                place, last = (doc_id, start), key
                earlier = held.get(segment)
                if earlier is None:
                    letters += len(segment)
                elif earlier != place:  # a repeated row has the same place
                    place, later = sorted((earlier, place))
                    known.append((*later, later[1] + len(segment)))
                held[segment] = place
            if known:
                yield spans(*zip(*known))
        if held:
            yield compared()

    parts = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return segments.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(memory_returned(run), SPANS)


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Texts without the strings of ``length`` bytes that stand earlier.

    ``docs`` has ``doc_id`` and ``text``; texts count as bytes in UTF-8.  A
    string stands earlier if it starts in a document of smaller id, or
    before in the same one; strings may overlap and never cross documents.
    What repeats is decided on the texts as given.

    Returns one row per document row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` (of the bytes left),
    ``text`` (those bytes as text, without what is left of a character that
    was cut) and ``row`` (the other columns of ``docs``).

    A null text is an empty one; texts shorter than ``length`` stay whole, as
    do documents without a ``doc_id``.  Rows that repeat an id and its text are
    one document: none stands earlier, and all lose the same strings.  Different
    texts need different ids.
    """
    if length < PIECE + 8:
        raise ValueError(f"length must be at least {PIECE + 8}")
    texts = docs.select("doc_id", "text").where(f"doc_id IS NOT NULL AND octet_length(text) >= {length}")
    runs = run_keys(texts, length)
    often = runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    repeated = runs.join(often, "key").select("doc_id", "run", (F.col("n") > COMMON).alias("common"))
    marked = texts.join(packed_by_document(repeated, pack_runs, "runs"), "doc_id")
    return cut_spans(docs, sort_segments(cut_segments(marked, length), length))
