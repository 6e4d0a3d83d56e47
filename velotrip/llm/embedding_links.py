"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are brought to length 1, where a cosine is a distance.  A hash is
the number of the slot that a vector falls in along a random direction; a
table joins several, and vectors that share all of them meet in a bucket.
Close vectors share most slots, far ones few, and several tables make it
unlikely that a close pair never meets.  Pairs that meet are checked by
their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions.components import connected_components
from velotrip.llm.shingles import mixed
from velotrip.session import bounded_broadcast, stored

# Width of a slot.  Distances between vectors of length 1 reach from 0 to 2.
SLOT = 2.0

# Chance that a pair at the least cosine never meets in any table.
MISSED = 0.02

# Vectors of a group compared in one task.
BLOCK = 2_000

# Vectors of a bucket that are all compared with each other at once.  Unrelated
# ones hardly ever fill it, see ``table_shape``.
SMALL_BUCKET = 16

# Leaders of a larger bucket in a round.
LEADERS = 3


def same_slot(distance: float, slot: float = SLOT) -> float:
    """Chance that two vectors so far apart share a slot."""
    x = slot / distance
    return math.erf(x / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


def table_shape(n_vectors: int, cosine: float, missed: float = MISSED) -> tuple[int, int]:
    """Hashes in a table, and tables.

    So many hashes that a vector meets about one unrelated vector in a table,
    and then so many tables that pairs at ``cosine`` are found.
    """
    hashes = max(1, math.ceil(math.log(max(n_vectors, 2)) / -math.log(same_slot(math.sqrt(2)))))
    meets = same_slot(math.sqrt(2 - 2 * cosine)) ** hashes
    return hashes, math.ceil(math.log(missed) / math.log1p(-meets))


def divided(values: str, by: Column) -> Column:
    """An array's numbers divided by one number, which a lambda would work out
    again for each of them."""
    return F.zip_with(values, F.array_repeat(by, F.size(values)), lambda x, y: x / y + 0.0)


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the usable vectors, brought to length 1."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("values", lambda x: F.abs(x)))
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    return (
        embeddings.select("vec_id", values.alias("values"))
        .where("vec_id IS NOT NULL AND size(values) > 0")
        .where(usable)
        .withColumn("largest", largest)
        .where("largest > 0")
        # Scaled first, so that squares neither vanish nor overflow.
        .select("vec_id", divided("values", F.col("largest")).alias("values"))
        .select("vec_id", divided("values", length).alias("embedding"))
    )


def hashed_vectors(vectors: DataFrame, hashes: int, tables: int) -> DataFrame:
    """``vec_id``, ``signs`` (of 64 projections) and ``keys``, one for a table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mixed(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            ids, lists = batch["vec_id"].to_numpy(), batch["embedding"]
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                unit = np.stack([lists[int(i)].values.to_numpy() for i in own])
                draw = np.random.default_rng(int(size))
                signs = np.packbits(unit @ draw.normal(size=(size, 64)) > 0, axis=1).view(np.int64).ravel()
                slots = unit @ draw.normal(size=(size, hashes * tables)) + draw.uniform(0, SLOT, hashes * tables)
                slots = np.floor(slots / SLOT).astype(np.int64).view(np.uint64).reshape(-1, tables, hashes)
                keys = mixed((slots * factors).sum(axis=2, dtype=np.uint64) + np.uint64(size)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[own]),
                        pa.array(signs),
                        pa.FixedSizeListArray.from_arrays(keys.ravel(), tables).cast(pa.list_(pa.int64())),
                    ],
                    ["vec_id", "signs", "keys"],
                )

    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, signs long, keys array<long>")


def close_pairs(pairs: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose vectors of length 1 are so close."""
    dot = F.aggregate(F.zip_with("vector_a", "vector_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return (
        pairs.join(vectors.select("vec_id", "embedding").toDF("a", "vector_a"), "a")
        .join(vectors.select("vec_id", "embedding").toDF("b", "vector_b"), "b")
        .where(dot >= cosine)
        .select("a", "b")
    )


def meetings(placed: DataFrame, few: float) -> DataFrame:
    """Rows of ``placed`` with an earlier vector of the bucket (``other``),
    whether both differ in at most ``few`` signs (``close``) and whether the
    bucket is ``large``.

    A small bucket has a row for each pair that is close.  A large one has a
    row for each vector, with the first of the bucket.
    """
    bucket = Window.partitionBy("table", "key").orderBy("vec_id")
    whole = bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    others = F.when(F.col("large"), F.array("first")).otherwise(F.col("earlier"))
    differ = F.bit_count(F.col("signs").bitwiseXOR(F.col("other_signs")))
    return (
        placed.withColumn("own", F.struct("vec_id", "signs"))
        .withColumns(
            {
                "large": F.count("*").over(whole) > SMALL_BUCKET,
                "first": F.first("own").over(whole),
                "earlier": F.collect_list("own").over(bucket.rowsBetween(1 - SMALL_BUCKET, -1)),
            }
        )
        .select(*placed.columns, "large", F.inline(others).alias("other", "other_signs"))
        .withColumn("close", (F.col("other") < F.col("vec_id")) & (differ <= few))
        .where("large OR close")
        .drop("other_signs")
    )


def in_groups(placed: DataFrame, tops: DataFrame | None) -> DataFrame:
    """``placed`` with ``top``, the group of the vector, at first itself."""
    if tops is None:
        return placed.withColumn("top", F.col("vec_id"))
    return placed.join(tops, "vec_id", "left").withColumn("top", F.coalesce("top", "vec_id"))


def led(grouped: DataFrame, few: float, rounds: int) -> DataFrame:
    """``a`` and ``b``: vectors and leaders of their bucket that are in another
    group and differ in at most ``few`` signs.  Every round has other leaders."""
    bucket = ["table", "key"]
    order = F.xxhash64("vec_id", F.lit(rounds))
    several = grouped.groupBy(*bucket).agg(F.min("top").alias("low"), F.max("top").alias("high")).where("low < high")
    leaders = (
        grouped.groupBy(*bucket, F.pmod(order, F.lit(LEADERS)).alias("slot"))
        .agg(F.min(F.struct(order.alias("order"), "vec_id", "top", "signs")).alias("leader"))
        .join(several, bucket)
        .select(*bucket, "leader")
    )
    return (
        grouped.join(leaders, bucket)
        .where(F.col("top") != F.col("leader.top"))
        .where(F.bit_count(F.col("signs").bitwiseXOR(F.col("leader.signs"))) <= few)
        .select(F.least("vec_id", "leader.vec_id").alias("a"), F.greatest("vec_id", "leader.vec_id").alias("b"))
        .distinct()
    )


def bridges(grouped: DataFrame, few: float) -> DataFrame:
    """``a`` and ``b``: pairs of vectors that share a bucket but no group, and
    differ in at most ``few`` signs.

    ``grouped`` has ``table``, ``key``, ``vec_id``, ``signs`` and ``top`` (the
    group).  In every bucket the vectors outside its largest group are
    compared with all, so a bucket that one group fills costs next to nothing.
    """
    bucket = ["table", "key"]
    largest = (
        grouped.groupBy(*bucket, "top")
        .count()
        .groupBy(*bucket)
        .agg(F.max_by("top", F.struct("count", "top")).alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1")
    )
    every = grouped.join(largest, bucket).select(*bucket, "vec_id", "signs", "top", "largest")
    outside = every.where("top <> largest").select(*bucket, *(F.col(c).alias(f"other_{c}") for c in ("vec_id", "signs", "top")))
    once = (F.col("top") == F.col("largest")) | (F.col("vec_id") < F.col("other_vec_id"))
    return (
        every.join(outside, bucket)
        .where((F.col("top") != F.col("other_top")) & once)
        .where(F.bit_count(F.col("signs").bitwiseXOR(F.col("other_signs"))) <= few)
        .select(F.least("vec_id", "other_vec_id").alias("a"), F.greatest("vec_id", "other_vec_id").alias("b"))
        .distinct()
    )


def count_links(grouped: DataFrame, cosine: float, block: int = BLOCK) -> DataFrame:
    """``vec_id`` and ``n_close``: vectors of the same group that are as close.

    ``grouped`` has ``vec_id``, ``top`` (its group), ``copies`` and
    ``embedding``.  A group is cut into blocks, and each pair of blocks is
    one product of matrices, so no task holds more than two blocks.  Copies
    count, the vector itself doesn't.
    """
    large = grouped.groupBy("top").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    # Few rows: joined by a broadcast, they leave a large group where it lies.
    large = bounded_broadcast(stored(large, "large-groups", True))
    cut = (
        grouped.join(large, "top", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    )
    every = F.explode(F.expr("sequence(0, blocks - 1)"))
    asking = cut.select("top", F.col("own").alias("i"), every.alias("j"), "vec_id", "copies", "embedding", F.lit(True).alias("asks"))
    asked = cut.select("top", every.alias("i"), F.col("own").alias("j"), "vec_id", "copies", "embedding", F.lit(False).alias("asks"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["asks"]], rows[~rows["asks"]]
        if left.empty or right.empty:
            return pd.DataFrame({"vec_id": [], "n_close": []}, dtype="int64")
        close = np.stack(left["embedding"]) @ np.stack(right["embedding"]).T >= cosine
        close |= left["vec_id"].to_numpy()[:, None] == right["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": left["vec_id"], "n_close": close @ right["copies"].to_numpy()})

    return (
        asking.union(asked)
        # Else the groups stay where the join put them, a large one in one task.
        .repartition("top", "i", "j")
        .groupBy("top", "i", "j")
        .applyInPandas(compare, "vec_id long, n_close long")
        .groupBy("vec_id")
        .agg((F.sum("n_close") - 1).alias("n_close"))
    )


def embedding_links(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links between embeddings whose cosine is at least ``cosine``.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Returns one row per
    row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` that links reach, itself included)
    and ``kept`` (whether it is that vector).

    Vectors that are null, empty or zero, or hold a null or a number that is
    not finite, link with nothing; so do vectors of different lengths and
    rows without a ``vec_id``.  Other columns are ignored.

    Equal vectors are compared once, with their number.  In small buckets, which
    is most of them, all pairs are compared at once.  The vectors of a large one
    are compared with a few leaders, different ones each round, as long as links
    turn up, and then with all that share the bucket but no group.  Within a
    group all links are counted.
    """
    unit = stored(unit_vectors(embeddings), "unit-vectors")
    classes = stored(
        unit.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "different-vectors"
    )
    hashes, tables = table_shape(classes.count(), cosine)
    placed = hashed_vectors(classes, hashes, tables).select("vec_id", "signs", F.posexplode("keys").alias("table", "key"))
    # Vectors so close differ in few signs: six deviations above the mean.
    angle = math.acos(cosine) / math.pi
    few = 64 * angle + 6 * math.sqrt(64 * angle * (1 - angle))

    met = stored(meetings(placed, few), "vector-meetings")
    large = met.where("large").select(*placed.columns)
    pairs = met.where("close").select(F.col("other").alias("a"), F.col("vec_id").alias("b")).distinct()
    new = stored(close_pairs(pairs, classes, cosine), "vector-links", True)
    links = tops = None
    rounds = 0
    while not new.isEmpty():
        links = new if links is None else links.union(new)
        tops = connected_components(links).toDF("vec_id", "top")
        if large.isEmpty():
            break
        rounds += 1
        new = stored(close_pairs(led(in_groups(large, tops), few, rounds), classes, cosine), "vector-links", True)
    if not large.isEmpty():
        last = stored(close_pairs(bridges(in_groups(large, tops), few), classes, cosine), "vector-links", True)
        if not last.isEmpty():
            links = last if links is None else links.union(last)
            tops = connected_components(links).toDF("vec_id", "top")

    found = classes.select("vec_id", "copies", "embedding")
    if tops is None:
        found = found.select("embedding", F.col("vec_id").alias("top"), (F.col("copies") - 1).alias("n_links"))
    else:
        close = count_links(found.join(tops, "vec_id"), cosine)
        found = (
            found.join(tops, "vec_id", "left")
            .join(close, "vec_id", "left")
            .select(
                "embedding",
                F.coalesce("top", "vec_id").alias("top"),
                F.coalesce("n_close", F.col("copies") - 1).alias("n_links"),
            )
        )
    # Sorted by a number first, since whole vectors are slow to compare.
    unit, found = (x.withColumn("hash", F.xxhash64("embedding")) for x in (unit, found))
    linked = unit.join(found, ["hash", "embedding"]).select("vec_id", "top", "n_links").distinct()
    return (
        embeddings.select("vec_id")
        .join(linked, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("top", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
