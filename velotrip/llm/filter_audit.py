"""How text filters act on each other, in every order they can be applied.

Which filters a document fails is all that its fate in any order depends on,
so five filters leave 32 kinds of documents.  Each kind is mapped to one wide
integer: a packed counter with a field for each outcome at each step of each
order.  A part of the corpus is the sum of its documents' integers, and a
field is wide enough never to run into the next.  Documents are counted by
kind before that, so the sum takes a few additions a part however many
documents there are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.llm.batches import memory_returned

# The filters, each with what makes a text fail it.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80 different words in 100",
    "C": "more than 10 characters A-Z in 100",
    "D": "any of # $ % & * |",
    "E": "the text of a document with a smaller id",
}
ORDERS = tuple("".join(order) for order in permutations(FILTERS))
STEPS = len(FILTERS)

OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

# A field is a signed 64-bit number: no table has 2**63 rows.
FIELD_BYTES = 8

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOL = re.compile(rb"[#$%&*|]")


def failed_alone(text: bytes, characters: int) -> int:
    """Bits of the filters A to D that a text fails; A is the lowest.

    Words are runs of bytes other than ASCII white space.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * capitals > 10 * characters) << 2
        | (_SYMBOL.search(text) is not None) << 3
    )


@cache
def packed_outcomes(failed: int, good: bool, toxic: bool) -> int:
    """The counters that one document of a kind adds to its part."""
    fields = np.zeros((len(ORDERS), STEPS, len(OUTCOMES)), "<i8")
    for order, steps in zip(ORDERS, fields):
        gone = False
        for name, counts in zip(order, steps):
            bit = 1 << list(FILTERS).index(name)
            fails = bool(failed & bit)
            removed = fails and not gone
            gone |= fails
            counts[:] = not gone, removed, fails and not removed, failed == bit, removed and good, removed and toxic
    return int.from_bytes(fields.tobytes(), "little")


def unpacked_outcomes(total: int) -> np.ndarray:
    """Counters of each order and step from a sum of packed ones."""
    shape = (len(ORDERS), STEPS, len(OUTCOMES))
    return np.frombuffer(total.to_bytes(int(np.prod(shape)) * FIELD_BYTES, "little"), "<i8").reshape(shape)


def part_report(part: str, kinds: list[tuple[int, bool, bool, int]]) -> pa.RecordBatch:
    """All orders and steps of a part from its documents' kinds and counts."""
    counts = unpacked_outcomes(sum(n * packed_outcomes(*kind) for *kind, n in kinds))
    filters = np.array([list(order) for order in ORDERS])
    shapley = np.zeros(filters.shape, np.int64)
    for name in FILTERS:
        shapley[filters == name] = counts[..., OUTCOMES.index("removed")][filters == name].sum()
    rows = len(ORDERS) * STEPS
    columns = {
        "part": pa.array([part] * rows),
        "filter_order": pa.array(np.repeat(ORDERS, STEPS)),
        "step": pa.array(np.tile(np.arange(1, STEPS + 1, dtype=np.int32), len(ORDERS))),
        **{name: pa.array(counts[..., i].ravel()) for i, name in enumerate(OUTCOMES)},
        "shapley": pa.array(shapley.ravel()),
    }
    return pa.RecordBatch.from_pydict(columns)


def text_kinds(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (filters A to D) and ``digest`` of each
    text; the texts themselves go no further."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            sizes = pc.utf8_length(texts).to_pylist()
            failed, digests = [], []
            for text, characters in zip(texts.cast(pa.binary()), sizes):
                text = text.as_py()
                failed.append(failed_alone(text, characters))
                digests.append(hashlib.sha256(text).digest())
            columns = [batch["doc_id"], batch["part"], pa.array(failed, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failed", "digest"])

    named = F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), named, F.col("text")).mapInArrow(
        memory_returned(run), "doc_id long, part string, failed int, digest binary"
    )


def count_kinds(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """``n`` documents for each ``part`` and kind: ``failed`` (all filters),
    ``good`` and ``toxic``.

    Copies are counted per digest before they meet, so a text that makes up
    much of the corpus is a few rows by then.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    kind = ["part", "failed", "good", "toxic"]
    marked = text_kinds(docs, part).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Rows that repeat an id are copies of each other, none the earlier one.
    rows = marked.groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("n"))
    copies = rows.groupBy("digest", *kind).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first"),
        F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"),
    )
    # A digest has a few rows for each part by now.
    earliest = F.min("first").over(Window.partitionBy("digest"))
    kept = F.when(F.col("first") == F.col("earliest"), F.col("n_first")).otherwise(0) + F.col("n_unnamed")
    copied = 1 << list(FILTERS).index("E")
    both = F.array(
        F.struct("failed", kept.alias("n")),
        F.struct((F.col("failed") + copied).alias("failed"), (F.col("n") - kept).alias("n")),
    )
    split = copies.withColumn("earliest", earliest).select("part", "good", "toxic", F.inline(both))
    return split.groupBy(*kind).agg(F.sum("n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each of ``FILTERS`` does at each step of each order.

    ``docs`` has ``doc_id``, ``text`` and the column ``part``, whose values
    are reported each for itself; ``labels`` has ``doc_id``, ``quality`` (1 is
    good) and ``toxic`` (1 is toxic).

    Returns one row per ``part``, ``filter_order`` (its letters, applied from
    the left) and ``step`` (from 1), with numbers of documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (they fail its filter but were
    removed earlier), ``unique_fails`` (they fail no other filter),
    ``good_lost`` and ``toxic_lost`` (good and toxic ones removed by it) and
    ``shapley`` (what its filter removes, summed over all orders).

    A null text is an empty one, a null part an empty string.  A document
    without an id has no smaller one before it and is none.  Rows of the same
    id are no copies of an earlier document for each other.  Without labels a
    document is neither good nor toxic; of several for one id any that says so
    counts.  An empty table gives an empty report.  Other columns are ignored.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows of a part follow each other; there are at most 128.
        part, kinds = None, []
        for batch in batches:
            for name, *kind in zip(*(column.to_pylist() for column in batch.columns)):
                if name != part and kinds:
                    yield part_report(part, kinds)
                    kinds = []
                part = name
                kinds.append(kind)
        if kinds:
            yield part_report(part, kinds)

    counts = ", ".join(f"{name} long" for name in (*OUTCOMES, "shapley"))
    return (
        count_kinds(docs, labels, part)
        .select("part", "failed", "good", "toxic", "n")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(report, f"part string, filter_order string, step int, {counts}")
    )
