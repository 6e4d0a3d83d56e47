"""Near-duplicate documents by weighted MinHash and banded joining.

A document is the weighted set of its word shingles, each weighing as much
as it occurs.  DartMinHash turns it into a short signature; documents that
agree on a whole band of the signature meet in a bucket, and those that meet
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.functions.components import connected_components
from velotrip.llm.batches import memory_returned, text_groups
from velotrip.llm.dart_minhash import dart_minhash, unit_strips
from velotrip.llm.shingles import hashed_shingles, mixed
from velotrip.session import bounded_broadcast, stored

# At a similarity of 0.8 all 24 bands of 5 fail for one pair in 14,000.
BANDS, ROWS = 24, 5

# Documents of a bucket compared in one task, and shingles counted at once.
BLOCK = 500
COUNTED = 8_192


def signatures(docs: DataFrame, words: int = 5, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id``, ``same`` and ``bands`` of every document with words.

    ``same`` is equal for documents with equal weighted shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_groups(batches):
            shingles, owners = hashed_shingles(texts, words)
            strips = unit_strips(shingles, owners)
            found = dart_minhash(strips, owners, len(texts), bands * rows).reshape(-1, bands, rows)
            factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)
            keys = mixed((found * factors).sum(axis=2, dtype=np.uint64)).view(np.int64)
            filled, first = np.unique(owners, return_index=True)
            if not len(filled):
                continue
            same = [np.add.reduceat(mixed(strips ^ np.uint64(salt)), first).view(np.int64) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_ids[i] for i in filled], pa.int64()),
                    pa.array(np.stack(same, axis=1).tolist(), pa.list_(pa.int64())),
                    pa.FixedSizeListArray.from_arrays(keys[filled].ravel(), bands).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "same", "bands"],
            )

    schema = "doc_id long, same array<long>, bands array<long>"
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(memory_returned(run), schema)


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """``doc_id`` and ``strips``: a number for each occurrence of a shingle.

    The n-th occurrence of a shingle has the same number in every document,
    so the sets' Jaccard similarity is the weighted one of the shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_groups(batches):
            shingles, owners = hashed_shingles(texts, words)
            strips = unit_strips(shingles, owners).astype(np.uint32).view(np.int32)
            offsets = np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(offsets, strips)], ["doc_id", "strips"]
            )

    return docs.select("doc_id", "text").mapInArrow(memory_returned(run), "doc_id long, strips array<int>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are so similar."""
    common = F.size(F.array_intersect("strips_a", "strips_b"))
    return (
        pairs.join(sets.toDF("a", "strips_a"), "a")
        .join(sets.toDF("b", "strips_b"), "b")
        .where(common >= similarity * (F.size("strips_a") + F.size("strips_b") - common))
        .select("a", "b")
    )


def pairs_in_buckets(placed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs (``a``, ``b``) of documents from different groups.

    ``placed`` has ``bucket``, ``doc_id`` and ``top``, the document's group.
    All documents of a bucket are compared, a pair of blocks at a time, and
    one pair is returned for any two groups that are found linked.
    """
    sizes = placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    cut = (
        placed.join(sizes, "bucket")
        .select("bucket", "doc_id", "top", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .select("bucket", "doc_id", "top", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["strips"].str.len().to_numpy()
        owners = np.repeat(np.arange(len(rows)), sizes)
        _, strips, counts = np.unique(np.concatenate(rows["strips"].to_list()), return_inverse=True, return_counts=True)
        shared = counts[strips] > 1
        owners, strips = owners[shared], (np.cumsum(counts > 1) - 1)[strips[shared]]
        common = np.zeros((len(rows), len(rows)), np.float32)
        for start in range(0, int((counts > 1).sum()), COUNTED):
            some = (strips >= start) & (strips < start + COUNTED)
            held = np.zeros((len(rows), COUNTED), np.float32)
            held[owners[some], strips[some] - start] = 1
            common += held @ held.T
        docs, tops = rows["doc_id"].to_numpy(), rows["top"].to_numpy()
        close = common >= similarity * (sizes[:, None] + sizes - common)
        a, b = np.nonzero(close & (tops[:, None] < tops))
        _, first = np.unique(np.stack([tops[a], tops[b]]), axis=1, return_index=True)
        return pd.DataFrame({"a": docs[a[first]], "b": docs[b[first]]})

    return cut.join(sets, "doc_id").groupBy("bucket", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents linked by near duplicates.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per document row:
    ``doc_id``, ``component_id`` (smallest ``doc_id`` that links reach) and
    ``kept`` (whether it is that document).  Two documents are linked if the
    weighted Jaccard similarity of their shingles of ``words`` words is at
    least ``similarity``; a text of fewer words is one shingle.

    A null or empty text, or one without words, is linked with nothing.  A
    null ``doc_id`` has a null component and is kept.  Rows that share a
    ``doc_id`` are one document.  Other columns are ignored.

    Equal documents count as one.  The others of a bucket are first compared
    with its smallest, which joins most of them at the cost of one comparison
    each.  Only buckets that then still hold several groups, and more than
    the two documents just compared, are compared in full.
    """
    signed = stored(signatures(docs, words), "signatures")
    classes = signed.groupBy("same").agg(F.min("doc_id").alias("top"))
    members = stored(signed.select("doc_id", "same").join(classes, "same").select("doc_id", "top"), "equal-documents")
    placed = (
        signed.join(members.where("doc_id = top").select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", F.posexplode("bands").alias("band", "key"))
        .select("doc_id", F.xxhash64("band", "key").alias("key"))
        .distinct()
    )
    # Buckets with the same documents are one.
    buckets = (
        placed.groupBy("key")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.bit_xor(F.xxhash64("doc_id")).alias("held"))
        .where("n > 1")
    )
    buckets = buckets.groupBy("n", "first", "held").agg(F.min("key").alias("key"))
    placed = stored(placed.join(buckets, "key").select("doc_id", F.col("key").alias("bucket"), "n", "first"), "buckets")
    met = bounded_broadcast(placed.select("doc_id").distinct())
    sets = stored(shingle_sets(docs.join(met, "doc_id", "left_semi"), words), "shingle-sets")

    pairs = placed.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(similar_pairs(pairs, sets, similarity), "near-duplicates")
    grouped = (
        placed.where("n > 2")
        .join(connected_components(links).toDF("doc_id", "top"), "doc_id", "left")
        .select("bucket", "doc_id", F.coalesce("top", "doc_id").alias("top"))
    )
    several = grouped.groupBy("bucket").agg(F.min("top").alias("low"), F.max("top").alias("high")).where("low < high")
    left = stored(grouped.join(several, "bucket").select("bucket", "doc_id", "top"), "mixed-buckets")
    links = links.union(stored(pairs_in_buckets(left, sets, similarity), "near-duplicates"))

    tops = connected_components(links).toDF("top", "component_id")
    members = members.join(tops, "top", "left").select("doc_id", F.coalesce("component_id", "top").alias("component_id"))
    return (
        docs.select("doc_id")
        .join(members.distinct(), "doc_id", "left")
        .select("doc_id", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
