"""k-means over integer vectors, with an exact and sparing centroid search.

Centroids are sorted by the mean of their components.  The search for a
vector's nearest centroid starts at the vector's own mean and goes outward on
both sides.  Two vectors are at least as far apart as their means and their
deviations from the mean say, so most centroids are ruled out by two numbers,
and a side ends where the means alone are too far apart.  What is left is
compared in whole numbers, which makes the result exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.session import stored

# Components reach this size at most, so that a squared distance of up to 256
# of them stays within 64 bits, as does the sum of 2**36 vectors.
LIMIT = 2**26

# Vectors compared at once.
BLOCK = 4096

# Share by which a bound computed in floating point is trusted less.
SLACK = 1e-9


def whole_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a list column hold a usable vector, and those vectors
    with each component x turned into floor(``scale`` * x)."""
    sized = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False))
    values = column.filter(pa.array(sized)).flatten().cast(pa.float64())
    scaled = np.floor(scale * np.asarray(pc.fill_null(values, np.nan)).reshape(-1, dimensions))
    usable = (np.abs(scaled) <= LIMIT).all(axis=1)  # false for NaN
    kept = np.flatnonzero(sized)[usable]
    return kept, scaled[usable].astype(np.int64)


class CentroidSearch:
    """Nearest centroids by squared Euclidean distance; of equally near ones
    the first."""

    def __init__(self, centroids: np.ndarray) -> None:
        order = np.argsort(centroids.sum(axis=1), kind="stable")
        self.numbers = order
        self.centroids = centroids[order]
        self.sums, self.deviations, self.norms = self._outline(self.centroids)

    @staticmethod
    def _outline(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = vectors.sum(axis=1)
        means = sums / vectors.shape[1]
        return sums, np.linalg.norm(vectors - means[:, None], axis=1), np.linalg.norm(vectors.astype(float), axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, and its distance."""
        count, size = len(self.centroids), vectors.shape[1]
        sums, deviations, norms = self._outline(vectors)
        numbers = np.full(len(vectors), count, np.int64)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        active = np.arange(len(vectors))
        while len(active):
            # The side whose next centroid has the nearer mean comes first.
            own, down, up = sums[active], below[active], above[active]
            gap_down = np.where(down >= 0, own - self.sums[np.maximum(down, 0)], np.inf)
            gap_up = np.where(up < count, self.sums[np.minimum(up, count - 1)] - own, np.inf)
            upward = gap_up < gap_down
            gap = np.where(upward, gap_up, gap_down)
            by_mean = gap * gap / size * (1 - SLACK)
            going = by_mean <= best[active]  # false on both sides once it is on the nearer one
            going &= np.isfinite(gap)
            active, upward, by_mean = active[going], upward[going], by_mean[going]
            at = np.where(upward, above[active], below[active])
            above[active] += upward
            below[active] -= ~upward

            unsure = SLACK * (norms[active] + self.norms[at])
            apart = np.maximum(np.abs(deviations[active] - self.deviations[at]) - unsure, 0)
            near = by_mean + apart * apart * (1 - SLACK) <= best[active]
            rows, at = active[near], at[near]
            distances = ((vectors[rows] - self.centroids[at]) ** 2).sum(axis=1)
            found = self.numbers[at]
            better = (distances < best[rows]) | (distances == best[rows]) & (found < numbers[rows])
            best[rows[better]], numbers[rows[better]] = distances[better], found[better]
        return numbers, best


def _blocks(batches: Iterator[pa.RecordBatch], column: str, dimensions: int, scale: int):
    """Record batches of at most ``BLOCK`` rows, with their usable vectors."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            kept, vectors = whole_vectors(part[column], dimensions, scale)
            if len(kept):
                yield part, kept, vectors


def first_centroids(vectors: DataFrame, column: str, k: int, dimensions: int, scale: int, seed: int) -> np.ndarray:
    """The ``k`` usable vectors whose hashed id is smallest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: list[tuple[str, list[int]]] = []
        for part, kept, whole in _blocks(batches, column, dimensions, scale):
            for row, vector in zip(kept.tolist(), whole.tolist()):
                vec_id = part["vec_id"][row].as_py()
                if vec_id is not None:
                    least.append((hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest(), vector))
            least = sorted(least)[:k]
        if least:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*least)], ["hash", "vector"])

    found = vectors.select("vec_id", column).mapInArrow(run, "hash string, vector array<long>")
    rows = found.orderBy("hash", "vector").limit(k).collect()
    return np.array([row.vector for row in rows], np.int64).reshape(-1, dimensions)


def moved_centroids(vectors: DataFrame, column: str, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid replaced by the mean, rounded down, of the vectors
    nearest to it; one without vectors stays.

    Every task adds up its own vectors, so the exchange carries one row per
    task and centroid however the vectors are spread over the clusters.
    """
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, _, whole in _blocks(batches, column, dimensions, scale):
            numbers, _ = search.nearest(whole)
            order = np.argsort(numbers, kind="stable")
            met, starts = np.unique(numbers[order], return_index=True)
            sums[met] += np.add.reduceat(whole[order], starts)
            counts += np.bincount(numbers, minlength=k)
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    parts = vectors.select(column).mapInArrow(run, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]) for i in range(dimensions)))
    moved = centroids.copy()
    for cluster, n, *sums in totals.collect():  # one row per centroid
        moved[cluster] = [total // n for total in sums]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    column: str = "embedding",
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Cluster ``vectors`` (``vec_id`` and a list of numbers in ``column``).

    Each component x counts as the whole number floor(``scale`` * x).  The
    first centroids are the ``k`` vectors whose ids, hashed with ``seed``, come
    first.  In each of ``rounds`` every vector goes to its nearest centroid,
    and every centroid then moves to the mean, rounded down, of its vectors.
    At last all vectors are assigned once more.  Of equally near centroids the
    one with the smaller number counts.

    Returns one row per usable vector: ``vec_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all), ``centroid_sha256`` (of the centroid's components,
    joined by commas).

    A vector is usable if it has exactly ``dimensions`` components, none null
    or non-finite, and each at most ``LIMIT`` after scaling; others are left
    out.  Repeated rows are clustered each for itself.  A vector without an id
    is assigned but never a first centroid.  Fewer than ``k`` usable vectors
    give fewer clusters, none an empty table.  Other columns are ignored.

    Only centroids pass through the driver, ``k`` vectors a round.
    """
    centroids = first_centroids(vectors, column, k, dimensions, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, column, centroids, scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids) if len(centroids) else None
        for part, kept, whole in _blocks(batches, column, dimensions, scale):
            if search:
                numbers, distances = search.nearest(whole)
                columns = [part["vec_id"].take(pa.array(kept)), pa.array(numbers.astype(np.int32)), pa.array(distances)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    assigned = stored(
        vectors.select(vec_id, column).mapInArrow(run, "vec_id long, cluster int, distance long"), "assigned-vectors"
    )
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
