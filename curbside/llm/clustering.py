"""Exact k-means over integer vectors with a table of distances to fixed pivots.

The distance of every vector to a few pivots is found once and stored beside
it.  By the triangle inequality, the pivot distances of a vector and of a
centroid differ by no more than the two are apart, so in each round most
centroids are ruled out from the table alone.  The rest get exact integer
distances, hence clusters do not depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm.batches import stored

#: Largest size of a scaled component for which squared distances fit 64 bits.
LARGEST = 1 << 27
#: Vectors compared at a time.
SLICE_ROWS = 8192


def choose_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the candidates, each as far as possible from those before it."""
    chosen = [0]
    nearest = _distances(candidates, candidates[0])
    while len(chosen) < min(count, len(candidates)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(candidates, candidates[chosen[-1]]))
    return candidates[chosen]


def _distances(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distances."""
    gap = vectors - other
    return np.einsum("ij,ij->i", gap, gap)


def nearest_centroids(vectors: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of the nearest centroid, ties to the smaller number.

    ``table`` holds each vector's distance to each pivot.  Also returns how
    many exact distances were needed.
    """
    to_pivots = np.sqrt(np.stack([_distances(centroids, p) for p in pivots], axis=1).astype(float))
    bounds = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bounds, np.abs(table[:, p, None] - to_pivots[None, :, p]), out=bounds)
    # Rounding must never rule out a centroid, so bounds give way by more than the error of a root.
    bounds -= 1e-12 * (table.max(axis=1)[:, None] + to_pivots.max(axis=1)[None, :])
    best = bounds.argmin(axis=1)
    gap = vectors - centroids[best]
    distance = np.einsum("ij,ij->i", gap, gap)
    first, compared = best.copy(), len(vectors)
    for c in range(len(centroids)):
        rows = np.flatnonzero((bounds[:, c] <= np.sqrt(distance.astype(float)) * (1 + 1e-12)) & (first != c))
        exact = _distances(vectors[rows], centroids[c])
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (c < best[rows]))
        best[rows[better]], distance[rows[better]] = c, exact[better]
        compared += len(rows)
    return best, distance, compared


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _slices(batches: Iterator[pa.RecordBatch], width: int, pivots: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield part, _matrix(part["vector"], width).astype(np.int64), _matrix(part["table"], pivots)


def cluster_vectors(
    vectors: DataFrame, dimensions: int, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2, pivots: int = 12
) -> DataFrame:
    """Deal vectors (``vec_id``, ``embedding``) to the nearest of ``clusters`` centroids.

    Components become ``floor(scale * x)``.  Centroids start as the vectors
    whose ids have the smallest SHA-256 of ``seed:vec_id`` and move ``rounds``
    times to the floor of their vectors' mean; one without vectors stays.

    Returns one row per vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid``.  Vectors of another length or with a component
    that is NULL, NaN or infinite are left out, as is a NULL vector.  Rows that
    repeat count each time, a NULL ``vec_id`` counts as an empty text when
    centroids start, and other columns are ignored.  With fewer vectors than
    ``clusters`` each starts a centroid; without any there are no rows.
    Raises an error if a scaled component is beyond 2**27.

    Only ``clusters`` vectors, and as many sums a round, reach Spark's driver.
    """
    number = F.col("embedding")
    kept = vectors.select("vec_id", number.cast("array<double>").alias("embedding")).where(
        (F.size("embedding") == dimensions)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    # Stored before they are read, so that tasks send no candidates of their own.
    first = stored(kept.select(order.alias("place"), "embedding").orderBy("place", "embedding").limit(clusters)).collect()
    key = vectors.schema["vec_id"].dataType
    if not first:
        return vectors.sparkSession.createDataFrame([], _result(key))
    centroids = np.array([_scaled(np.array(r.embedding), scale) for r in sorted(first)])
    fixed = choose_pivots(centroids, pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                whole = _scaled(_matrix(part["embedding"], dimensions), scale)
                table = np.sqrt(np.stack([_distances(whole, p) for p in fixed], axis=1).astype(float))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], _lists(whole.astype(np.int32)), _lists(table)], ["vec_id", "vector", "table"]
                )

    fields = [T.StructField("vec_id", key), T.StructField("vector", T.ArrayType(T.IntegerType())), T.StructField("table", T.ArrayType(T.DoubleType()))]
    measured = stored(kept.mapInArrow(measure, T.StructType(fields)))
    for _ in range(rounds):
        centroids = _moved(measured, centroids, fixed)
    return _dealt(measured, centroids, fixed, key)


def _scaled(values: np.ndarray, scale: int) -> np.ndarray:
    whole = np.floor(values * scale)
    if np.abs(whole).max(initial=0) > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST} when scaled by {scale}")
    return whole.astype(np.int64)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(ends, matrix.ravel())


def _moved(measured: DataFrame, centroids: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """The centroids after one round; each task sends one sum per cluster into the shuffle."""
    count, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for _, whole, table in _slices(batches, width, len(fixed)):
            best, _, _ = nearest_centroids(whole, table, centroids, fixed)
            for c in np.unique(best).tolist():
                total[c] += whole[best == c].sum(axis=0)
            rows += np.bincount(best, minlength=count)
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(rows[used]), _lists(total[used])], ["cluster", "rows", "total"])

    parts = measured.mapInArrow(sums, "cluster int, rows long, total array<long>")
    exact = [F.sum(F.col("total")[i].cast("decimal(20,0)")) for i in range(width)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("rows").alias("rows"), F.array(*exact).alias("total")).collect():
        moved[row["cluster"]] = [int(t) // row["rows"] for t in row["total"]]
    return moved


def _result(key: T.DataType) -> T.StructType:
    long = T.LongType()
    kinds = {"vec_id": key, "cluster": T.IntegerType(), "distance": long, "cluster_inertia": long, "inertia": long, "centroid": T.ArrayType(long)}
    return T.StructType([T.StructField(n, k) for n, k in kinds.items()])


def _dealt(measured: DataFrame, centroids: np.ndarray, fixed: np.ndarray, key: T.DataType) -> DataFrame:
    width = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, whole, table in _slices(batches, width, len(fixed)):
            best, distance, _ = nearest_centroids(whole, table, centroids, fixed)
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    fields = [f for f in _result(key) if f.name in ("vec_id", "cluster", "distance")]
    rows = stored(measured.mapInArrow(assign, T.StructType(fields)))
    inertia = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    schema = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    # One row per cluster, whatever the number of vectors.
    table = F.broadcast(measured.sparkSession.createDataFrame(facts, schema))
    return rows.join(table, "cluster").select([f.name for f in _result(key)])
