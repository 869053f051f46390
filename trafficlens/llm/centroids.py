"""Exact clustering around centroids, with a table of inner products that is kept up to date.

Vectors and centroids are whole numbers.  Every vector is stored with its
inner products with all centroids, which give its squared distances.  A moved
centroid changes them only through the components that changed, so a round
adds those changes to the stored products and looks for the nearest again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.session import remove_run_folder, run_folder


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _whole(vectors: DataFrame, size: int, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) with components ``floor(scale * x)`` of the vectors with ``size`` finite numbers."""
    x = F.col(vector_column)
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    largest = math.isqrt(2**61 // size)  # squared distances stay in 64 bits

    def whole(v):
        value = F.floor(v.cast("double") * scale)
        return F.when(F.abs(value) <= largest, value).otherwise(F.raise_error(F.lit(f"a scaled component is beyond {largest}"))).cast("int")

    rows = vectors.where(x.isNotNull() & (F.size(x) == size) & F.forall(x, finite))
    return rows.select(F.col(id_column).alias("id"), F.transform(x, whole).alias("vector"))


def _nearest(vectors: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the first of equal ones, and the squared distance from it."""
    away = (centroids**2).sum(axis=1) - 2 * products
    cluster = away.argmin(axis=1)
    return cluster, away[np.arange(len(away)), cluster] + (vectors**2).sum(axis=1)


def _moved(state: DataFrame, change: np.ndarray) -> DataFrame:
    """``state`` (id, vector, products) after the centroids changed by ``change``; without products they start at the origin."""
    k, size = change.shape
    parts = [(c, np.flatnonzero(change[c])) for c in np.flatnonzero(change.any(axis=1))]

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size)
            products = _matrix(batch.column("products"), k) if "products" in batch.schema.names else np.zeros((len(batch), k), np.int64)
            for c, at in parts:
                products[:, c] += vectors[:, at] @ change[c, at]
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * k)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(ends, pa.array(products.ravel()))], ["id", "vector", "products"])

    schema = T.StructType([*state.schema.fields[:2], T.StructField("products", T.ArrayType(T.LongType()))])
    return state.mapInArrow(update, schema)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, size + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column("vector"), size)
                cluster, _ = _nearest(vectors, _matrix(batch.column("products"), k), centroids)
                np.add.at(totals, cluster, np.column_stack([vectors, np.ones(len(batch), np.int64)]))
        cluster, part = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(part), pa.array(totals[cluster, part])], ["cluster", "part", "total"])

    totals = np.zeros((k, size + 1), np.int64).astype(object)
    # One row for each component of each centroid.
    for row in state.mapInArrow(add_up, "cluster long, part long, total long").groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect():
        totals[row.cluster, row.part] = row.total
    means = centroids.copy()
    for c in np.flatnonzero(totals[:, size]):
        means[c] = totals[c, :size] // totals[c, size]
    return means


def centroid_clusters(
    vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, size: int = 64, scale: float = 256,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds, with sums of squared distances.

    Components are taken as ``floor(scale * x)``.  The centroids start as the
    ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``, or as all
    vectors if they are fewer.  Returns the id, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (its sum over the cluster
    and over all), and ``centroid_sha256`` of the cluster's centroid written as
    decimal numbers with commas.

    Vectors that are null, have another length than ``size``, or hold a null
    or a number that is not finite are left out.  Repeated rows count as often
    as they occur.  A vector without an id belongs to a cluster, but is never a
    first centroid.  No vectors, or none with an id, give no rows.  Components whose squared
    distances could pass 64 bits stop the job.
    """
    spark = vectors.sparkSession
    folder = None

    def kept(state: DataFrame) -> DataFrame:
        """``state`` written in place of the one before it."""
        nonlocal folder
        before, folder = folder, run_folder(spark, "centroid-products")
        state.write.parquet(folder)
        if before:
            remove_run_folder(spark, before)
        return spark.read.schema(state.schema).parquet(folder)

    state = kept(_whole(vectors, size, scale, id_column, vector_column))
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = state.where("id is not null").orderBy(first, "vector").limit(k).select("vector").collect()
    centroids = np.array([row.vector for row in start], np.int64).reshape(-1, size)
    if not start:
        state = state.limit(0)
    change = centroids
    for left in reversed(range(rounds + 1)):
        state = kept(_moved(state, change))
        if left:
            means = _means(state, centroids)
            centroids, change = means, means - centroids
            if not change.any():
                break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = _nearest(_matrix(batch.column("vector"), size), _matrix(batch.column("products"), len(centroids)), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], [id_column, "cluster", "distance"])

    schema = T.StructType([T.StructField(id_column, state.schema["id"].dataType), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    assigned = state.mapInArrow(assign, schema)
    sums = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    clusters = spark.createDataFrame(
        [(c, total, sum(sums.values()), digest(c)) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
