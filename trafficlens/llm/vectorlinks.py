"""Groups of vectors with almost the same direction and the same label.

Vectors are reduced to one byte a component, with a bound of the error that
this makes, and laid into tiles.  Products of these bytes, tile by tile, show
which pairs can reach the least cosine; only tiles with such pairs are
compared again in full precision.  Tiles whose ranges of components lie too
far apart are never multiplied, and equal vectors are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.components import components
from trafficlens.llm.tables import LARGE_ROWS, written

TILE = 2048  # vectors in a tile
SPREAD = 32  # tasks that the pairs of one label's tiles are spread over
HELD = 1 << 20  # entries that a task holds before it hands them on
SLACK = 1e-6  # more than rounding adds to a product of single precision


def _directions(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """(id, label, unit, axis, key, key2) of all rows: unit vectors in double precision and the place of the largest component.

    Vectors that can have links share their keys with equal ones only; all others have no unit vector.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("unit"))
    schema = T.StructType([*rows.schema.fields, T.StructField("axis", T.IntegerType())])

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch.column("unit")), 0).to_numpy()
            named = pc.and_(batch.column("id").is_valid(), batch.column("label").is_valid())
            lengths = np.where(named.to_numpy(zero_copy_only=False), lengths, 0)
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                usable = np.zeros(len(part), bool)
                if size:
                    x = part.column("unit").flatten().to_numpy(zero_copy_only=False).reshape(len(part), size)  # a null is not a number
                    largest = np.abs(x).max(axis=1)
                    usable = np.isfinite(largest) & (largest > 0)
                    x = x[usable] / largest[usable, None]  # squares neither vanish nor overflow
                    units = x / np.linalg.norm(x, axis=1)[:, None] + 0.0
                    ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * np.int32(size))
                    known = part.filter(pa.array(usable))
                    axis = pa.array(np.abs(x).argmax(axis=1).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([*known.columns[:2], pa.ListArray.from_arrays(ends, pa.array(units.ravel())), axis], schema.names)
                rest = part.filter(pa.array(~usable))
                yield pa.RecordBatch.from_arrays([*rest.columns[:2], pa.nulls(len(rest), pa.list_(pa.float64())), pa.nulls(len(rest), pa.int32())], schema.names)

    key = F.when(F.col("unit").isNotNull(), F.xxhash64("label", "unit")).otherwise(F.xxhash64("id"))
    return rows.mapInArrow(normalise, schema).select("*", key.alias("key"), F.xxhash64("unit", "label").alias("key2"))


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One byte a component, the size of a step, and how far each vector is from what its bytes stand for."""
    scales = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scales[:, None])
    return codes.astype(np.int8), scales, np.linalg.norm(units - codes * scales[:, None], axis=1)


def possible(q: tuple[np.ndarray, ...], r: tuple[np.ndarray, ...], least: float) -> np.ndarray:
    """Which pairs of two tiles (codes, scales, errors) can have a cosine of ``least``.

    With errors e and f, the product of two unit vectors differs from that of
    their bytes by at most e + f + e f.
    """
    kind = np.float32 if q[0].shape[1] * 127**2 < 1 << 24 else np.float64  # holds sums of byte products exactly
    products = q[0].astype(kind) @ r[0].T.astype(kind)
    products *= q[1][:, None].astype(kind)
    products *= r[1].astype(kind)
    e, f = q[2][:, None].astype(kind), r[2].astype(kind)
    return products >= kind(least - SLACK) - e - f - e * f


def _tiles(classes: DataFrame) -> DataFrame:
    """Up to ``TILE`` neighbours of one label and length in each row."""
    label = classes.schema["label"].dataType
    blobs = ("nodes", "copies", "codes", "scales", "errors", "units")
    schema = T.StructType([T.StructField("tile", T.LongType()), T.StructField("label", label), T.StructField("length", T.IntegerType())])
    for name in ("low", "high"):
        schema.add(name, T.ArrayType(T.DoubleType()))
    for name in blobs:
        schema.add(name, T.BinaryType())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            labels, lengths = batch.column("label").to_pylist(), batch.column("length").to_pylist()
            kind = list(zip(labels, lengths, strict=True))
            at = 0
            while at < len(batch):
                end = at + 1
                while end < min(len(batch), at + TILE) and kind[end] == kind[at]:
                    end += 1
                part = batch.slice(at, end - at)
                units = part.column("unit").flatten().to_numpy().reshape(end - at, -1)
                codes, scales, errors = quantised(units)
                values = (part.column("node").to_numpy(), part.column("copies").to_numpy(), codes, scales, errors, units)
                row = {"tile": tile, "label": labels[at], "length": lengths[at], "low": units.min(axis=0).tolist(), "high": units.max(axis=0).tolist()}
                arrow = pa.Table.from_pylist([row | {k: v.tobytes() for k, v in zip(blobs, values, strict=True)}]).to_batches()[0]
                yield arrow.set_column(1, "label", pa.array([labels[at]], batch.schema.field("label").type)).set_column(2, "length", pa.array([lengths[at]], pa.int32()))
                tile, at = tile + 1, end

    keyed = classes.withColumn("length", F.size("unit"))
    order = ["label", "length", "axis", F.get("unit", "axis"), "node"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, schema)


def _near_tiles(tiles: DataFrame, least: float) -> DataFrame:
    """Pairs (q, r) of tiles whose ranges of components are near enough for a link; each pair and each tile with itself once."""
    boxes = tiles.select("tile", "label", "length", "low", "high")
    q = boxes.toDF("q", "label", "length", "q_low", "q_high").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    r = boxes.toDF("r", "label", "length", "r_low", "r_high").withColumn("part", F.pmod(F.xxhash64("r"), F.lit(SPREAD)).cast("int"))
    # Of two tiles, each is "q" for half of its partners.
    once = (F.col("q") == F.col("r")) | ((F.col("q") < F.col("r")) == ((F.col("q") + F.col("r")) % 2 == 0))
    minus = lambda a, b: a - b
    gap = F.zip_with(F.zip_with("q_low", "r_high", minus), F.zip_with("r_low", "q_high", minus), lambda a, b: F.greatest(a, b, F.lit(0.0)))
    apart = F.aggregate(gap, F.lit(0.0), lambda s, g: s + g * g)
    return q.join(r, ["label", "length", "part"]).where(once & (apart <= 2 - 2 * least + SLACK)).select("q", "r")


def _with_tiles(pairs: DataFrame, tiles: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with these columns of both tiles, as q_... and r_..."""
    for side in "qr":
        pairs = pairs.join(tiles.select(F.col("tile").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
    return pairs


def _screened(pairs: DataFrame, least: float) -> DataFrame:
    """(q, r, bits): pairs of tiles that can hold a link, with a bit for each pair of their vectors."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                scales = {s: np.frombuffer(row[f"{s}_scales"]) for s in "qr"}
                q, r = ((np.frombuffer(row[f"{s}_codes"], np.int8).reshape(len(scales[s]), -1), scales[s], np.frombuffer(row[f"{s}_errors"])) for s in "qr")
                found = possible(q, r, least)
                if row["q"] == row["r"]:
                    np.fill_diagonal(found, False)
                if found.any():
                    yield pa.RecordBatch.from_arrays([pa.array([row["q"]]), pa.array([row["r"]]), pa.array([np.packbits(found).tobytes()], pa.binary())], ["q", "r", "bits"])

    return pairs.mapInArrow(screen, "q long, r long, bits binary")


def _reached(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node that each row (``a``) and column (``b``) of a table of links is connected with."""
    none = np.iinfo(np.int64).max
    while True:
        low_b = np.minimum(b, np.where(linked, a[:, None], none).min(axis=0))
        low_a = np.minimum(a, np.where(linked, low_b, none).min(axis=1))
        if (low_a == a).all() and (low_b == b).all():
            return a, b
        a, b = low_a, low_b


def _summed(nodes: np.ndarray, counts: np.ndarray, lows: np.ndarray) -> pa.RecordBatch:
    """A row (node, n, low) per node, and one per other pair of nodes that must stay connected."""
    found, of = np.unique(nodes, return_inverse=True)
    n = np.zeros(len(found), np.int64)
    np.add.at(n, of, counts)
    low = np.full(len(found), np.iinfo(np.int64).max)
    np.minimum.at(low, of, lows)
    more = np.unique(np.column_stack([lows, low[of]])[lows != low[of]], axis=0).reshape(-1, 2)
    columns = np.append(found, more[:, 0]), np.append(n, np.zeros(len(more), np.int64)), np.append(low, more[:, 1])
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["node", "n", "low"])


def _confirmed(pairs: DataFrame, least: float) -> DataFrame:
    """(node, n, low): links of each node in full precision, counted with copies, and a smaller node it is connected with."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for row in batch.to_pylist():
                nodes, copies = ({s: np.frombuffer(row[f"{s}_{c}"], np.int64) for s in "qr"} for c in ("nodes", "copies"))
                shape = len(nodes["q"]), len(nodes["r"])
                maybe = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=shape[0] * shape[1]).view(bool).reshape(shape)
                use = {"q": np.flatnonzero(maybe.any(axis=1)), "r": np.flatnonzero(maybe.any(axis=0))}
                q, r = (np.frombuffer(row[f"{s}_units"]).reshape(len(nodes[s]), -1)[use[s]] for s in "qr")
                linked = maybe[np.ix_(use["q"], use["r"])] & (q @ r.T >= least)
                a, b = (nodes[s][use[s]] for s in "qr")
                low_a, low_b = _reached(linked, a, b)
                n_a, n_b = linked @ copies["r"][use["r"]], copies["q"][use["q"]] @ linked
                held.append((a[n_a > 0], n_a[n_a > 0], low_a[n_a > 0]))
                if row["q"] != row["r"]:
                    held.append((b[n_b > 0], n_b[n_b > 0], low_b[n_b > 0]))
                if sum(len(h[0]) for h in held) > HELD:
                    yield _summed(*map(np.concatenate, zip(*held, strict=True)))
                    held = []
        if held:
            yield _summed(*map(np.concatenate, zip(*held, strict=True)))

    return pairs.mapInArrow(confirm, "node long, n long, low long")


def linked_vectors(
    vectors: DataFrame, least: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """The id, ``n_links`` and ``component_id`` of every vector.

    Vectors with equal labels and a cosine of ``least`` or more, in double
    precision, are linked.  ``n_links`` counts the vectors linked with one, and
    ``component_id`` is the smallest id that it reaches by links, itself
    included.  Vectors that are null, all zero, or hold a null or a number that
    is not finite, and vectors without a label or an id, have no links; nor
    have vectors of different lengths.  Each row is a vector, so repeated rows
    are linked with each other.  Different vectors with one id share their
    links.
    """
    rows = _directions(vectors, id_column, vector_column, label_column)
    classes = written(
        rows.where("unit is not null").groupBy("key", "key2")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("label", "unit", "axis"))),
        "vector-classes",
    )
    tiles = written(_tiles(classes), "vector-tiles", LARGE_ROWS)
    pairs = _screened(_with_tiles(_near_tiles(tiles, least), tiles, "codes", "scales", "errors"), least)
    links = written(_confirmed(_with_tiles(pairs, tiles, "nodes", "copies", "units"), least), "vector-links")
    groups = components(links.select("node", "low")).select("node", "component")
    more = links.groupBy("node").agg(F.sum("n").alias("n"))
    known = (
        classes.select("key", "key2", "node", "copies").join(more, "node", "left").join(groups, "node", "left")
        .select("key", "key2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return rows.select("id", "key", "key2").join(known, ["key", "key2"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
