"""Exact search for the vectors with the largest inner products.

Pivot-distance index: every vector is keyed by its nearest pivot and the
distance from it, and sorted neighbours are stored together as rings (annuli).
A ring's distances, the triangle inequality and its longest vector bound any
inner product that a query can have in it.  Queries first search the rings
around themselves.  The scores found there and the rings' distances alone then
tell which others can hold a better one, and only those are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.tables import LARGE_ROWS, written

PIVOTS = 48
SAMPLE = 2_000  # vectors that pivots are chosen from; the index holds all
RING = 1024
QUERIES = 256  # queries compared with a ring at a time
BLOCKS = "block long, pivot int, near double, far double, longest double, ids binary, floors binary, marks binary, vectors binary"
HITS = "query_id long, vec_id long, score long"


def scaled(vectors: DataFrame, queries: Column, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector, asked) with components ``floor(scale * x)``, each pair of id and vector once, of the usable vectors.

    Those are the vectors without a null or a number that is not finite, and of
    the length that most of them have.
    """
    x = F.col(vector_column)
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & F.forall(x, finite))
    whole = F.transform(x, lambda v: F.floor(scale * v.cast("double")).cast("double"))
    length = rows.where(F.size(x) > 0).groupBy(F.size(x).alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size(x) == (length.n if length else 0))
    known = rows.select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"), queries.alias("asked"))
    return known.groupBy("id", "vector").agg(F.max("asked").alias("asked"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Vectors of a bounded sample that lie far from each other."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    sample = _matrix(rows) if len(rows) else np.zeros((1, 1))
    chosen = [0]
    gap = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < PIVOTS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def rings(vectors: DataFrame, pivots: np.ndarray, most: int) -> DataFrame:
    """``BLOCKS``: up to ``most`` of the vectors (id, floor, mark, vector) each, that share a pivot and a distance from it."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = _distances(_matrix(batch.column("vector")), pivots)
                nearest = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest])], ["id", "floor", "mark", "vector", "pivot", "distance"]
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            pivot, distance = (batch.column(c).to_numpy() for c in ("pivot", "distance"))
            ids, floors, marks = (batch.column(c).to_numpy() for c in ("id", "floor", "mark"))
            rows = _matrix(batch.column("vector")) if len(batch) else None
            out = []
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(pivot)) + 1):
                for at in range(0, len(part), most):
                    own = part[at : at + most]
                    out.append({
                        "block": block, "pivot": int(pivot[own[0]]), "near": distance[own[0]], "far": distance[own[-1]],
                        "longest": np.linalg.norm(rows[own], axis=1).max(),
                        "ids": ids[own].tobytes(), "floors": floors[own].tobytes(), "marks": marks[own].tobytes(),
                        "vectors": rows[own].astype(np.float32).tobytes(),
                    })
                    block += 1
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("block", pa.int64()), ("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()), ("longest", pa.float64()),
                ("ids", pa.binary()), ("floors", pa.binary()), ("marks", pa.binary()), ("vectors", pa.binary()),
            ]))

    keyed = vectors.mapInArrow(key, "id long, floor double, mark long, vector array<double>, pivot int, distance double")
    order = ["pivot", "distance", "id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, BLOCKS)


def promising(queries: DataFrame, index: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Pairs (q_block, r_block) of query blocks and rings that can hold a score from a query's floor on.

    Each query block brings its range of distances from every pivot, which
    meets that pivot's rings; no vector of a ring is read.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                floors = np.frombuffer(row["floors"])
                away = _distances(np.frombuffer(row["vectors"], np.float32).reshape(len(floors), -1).astype(float), pivots)
                n = len(pivots)
                columns = np.full(n, row["block"]), np.arange(n, dtype=np.int32), away.min(axis=0), away.max(axis=0), np.full(n, row["longest"]), np.full(n, floors.min())
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["q_block", "pivot", "low", "high", "reach", "floor"])

    spread = queries.select("block", "longest", "floors", "vectors").mapInArrow(spans, "q_block long, pivot int, low double, high double, reach double, floor double")
    rings = index.select(F.col("block").alias("r_block"), "pivot", "near", "far", "longest")
    gap = F.greatest(F.col("low") - F.col("far"), F.col("near") - F.col("high"), F.lit(1e-6)) - 1e-6
    bound = (F.col("reach") ** 2 + F.col("longest") ** 2 - gap**2) / 2
    return spread.join(rings, "pivot").where(bound + 1 >= F.col("floor")).select("q_block", "r_block")


def search(pairs: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """``HITS`` of pairs of a query block (q) and a ring (r), both structs of ``BLOCKS``: at most ``k`` a query and pair.

    A query's results have at least the score of its floor, and with that very
    score an id up to its mark.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                q, r = pair["q"], pair["r"]
                ids, others = np.frombuffer(q["ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                rows = np.frombuffer(q["vectors"], np.float32).reshape(len(ids), -1).astype(float)
                floors, marks = np.frombuffer(q["floors"], np.float64), np.frombuffer(q["marks"], np.int64)
                away = _distances(rows, pivots[r["pivot"]][None])[:, 0]
                gap = np.maximum(np.maximum(away - r["far"], r["near"] - away) - 1e-6, 0)
                bound = ((rows**2).sum(axis=1) + r["longest"] ** 2 - gap**2) / 2
                use = np.flatnonzero(bound + 1 >= floors)
                if not len(use):
                    continue
                scores = rows[use] @ np.frombuffer(r["vectors"], np.float32).reshape(len(others), -1).astype(float).T
                scores[ids[use][:, None] == others] = -np.inf
                floors, marks = floors[use][:, None], marks[use][:, None]
                a, b = np.nonzero(np.isfinite(scores) & ((scores > floors) | (scores == floors) & (others <= marks)))
                order = np.lexsort((others[b], -scores[a, b], a))
                a, b = a[order], b[order]
                best = np.arange(len(a)) - np.searchsorted(a, a) < k
                a, b = a[best], b[best]
                yield pa.RecordBatch.from_arrays([pa.array(ids[use][a]), pa.array(others[b]), pa.array(scores[a, b].astype(np.int64))], ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(compare, HITS)


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(
    vectors: DataFrame, queries: Column, k: int = 20, scale: float = 64, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` largest integer inner products of each row that ``queries`` selects, with all other rows.

    Returns query_id, rank (from 1), vec_id and score; equal scores are ranked
    by id.  Vectors that are null, hold a null or a number that is not finite,
    or have no id take no part.  Equal vectors of one id count once.  An id with
    different vectors stands for all of them: its results are the ``k`` best
    products of any of them with vectors of other ids, and it is listed for
    each of its vectors that is among another's best.  Vectors of another
    length than most take no part.  Scaled components may be at most 2^24.
    """
    usable = written(scaled(vectors, queries, scale, id_column, vector_column), "vectors")
    pivots = choose_pivots(usable)
    none = [F.lit(float("-inf")).alias("floor"), F.lit(0).cast("long").alias("mark")]
    index = written(rings(usable.select("id", *none, "vector"), pivots, RING), "rings", LARGE_ROWS)
    asked = usable.where("asked")
    block = lambda side: F.struct("*").alias(side)

    near = written(rings(asked.select("id", *none, "vector"), pivots, QUERIES), "query-blocks", LARGE_ROWS).select(block("q"))
    around = (F.col("q.pivot") == F.col("r.pivot")) & (F.col("q.near") <= F.col("r.far")) & (F.col("r.near") <= F.col("q.far"))
    first = _best(search(near.join(index.select(block("r")), around), pivots, k), k).where(F.col("rank") == k)
    reached = asked.join(first.select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"), F.col("vec_id").alias("mark")), "id", "left")
    floors = reached.select("id", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"), F.coalesce("mark", F.lit(0)).alias("mark"), "vector")
    blocks = written(rings(floors, pivots, QUERIES), "query-blocks", LARGE_ROWS)
    pairs = (
        promising(blocks, index, pivots)
        .join(blocks.select(F.col("block").alias("q_block"), block("q")), "q_block")
        .join(index.select(F.col("block").alias("r_block"), block("r")), "r_block")
    )
    return _best(search(pairs.select("q", "r"), pivots, k), k).select("query_id", "rank", "vec_id", "score")
