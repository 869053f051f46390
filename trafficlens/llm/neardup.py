"""Near-duplicate documents by the Jaccard similarity of their word shingles.

SuperMinHash signatures: every shingle ranks all slots by a random permutation
of its own, so slots are correlated and vary less than independent hashes, and
a document is done as soon as no later rank can lower a slot.  Bands of slots
name buckets; documents that share one are candidates and are confirmed on
their full shingle sets.  Confirmed links are grouped by union-find.

Documents with equal shingle sets are one node.  Within a bucket every node is
compared with two of its members, and only where this leaves a bucket in more
than one group are its groups compared with each other, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.components import components
from trafficlens.llm.tables import written
from trafficlens.llm.words import ODD, mix, shingle_hashes, slices, word_hashes
from trafficlens.llm.workers import frugal

SLOTS = 96
BAND = 4  # slots of a band: 24 bands miss a pair of similarity 0.8 about 3 times in a million
BROADCAST_NODES = 1_000_000  # of some 40 bytes each
BLOCK = 256  # nodes of a bucket that a task compares with as many others
COLUMNS = 1 << 13
PART = 1 << 15  # shingles whose permutations are in memory at once


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, laid end to end, and their offsets by text."""
    shingles, ends = shingle_hashes(*word_hashes(texts), size)
    sets = [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return np.concatenate([shingles[:0], *sets]), np.cumsum([0, *map(len, sets)])


def signatures(shingles: np.ndarray, ends: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, a row per text.

    In round j each shingle draws the slot that it ranks j-th, and a fraction;
    a slot keeps the smallest sum of the two over all shingles.
    """
    count = len(ends) - 1
    best = np.full(count * slots, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(count), np.diff(ends))
    steps = np.arange(1, slots + 1, dtype=np.uint64) * ODD
    for at in range(0, len(shingles), PART):
        seed, text = shingles[at : at + PART], owner[at : at + PART]
        order = np.tile(np.arange(slots, dtype=np.uint8), (len(seed), 1))
        for rank in range(slots):
            draw = mix(seed + steps[rank])
            other = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - rank) >> np.uint64(32)).astype(np.int64)
            rows = np.arange(len(seed))
            slot = order[rows, other]
            order[rows, other] = order[:, rank]
            np.minimum.at(best, text * slots + slot, np.uint64(rank << 32) | draw >> np.uint64(32))
            worst = best[text[0] * slots : (text[-1] + 1) * slots].reshape(-1, slots).max(axis=1)
            open_ = (worst >= np.uint64((rank + 1) << 32))[text - text[0]]
            if not open_.all():
                seed, text, order = seed[open_], text[open_], order[open_]
            if not len(seed):
                break
    return best.reshape(count, slots)


def set_keys(shingles: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """128 bits that name each non-empty shingle set."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(k)), dtype=np.uint64)])[ends] for k in (1, 2)]
    return [a.tobytes() + b.tobytes() for a, b in zip(*(np.diff(s) for s in sums), strict=True)]


def shingled(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (id, tag, text) as id, tag, ``row``, ``n_shingles``, ``set_key`` and ``bands``; no text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            shingles, ends = distinct_shingles(batch.column("text"), size)
            counts = np.diff(ends)
            bands = signatures(shingles, ends).reshape(len(counts), -1, BAND)
            names = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
            for k in range(BAND):
                names = mix(names * ODD + bands[:, :, k])
            numbers = np.arange(row, row := row + len(counts))
            # An empty set equals no other: its row is its name, and it has no buckets.
            keys = [key if n else str(own).encode() for key, n, own in zip(set_keys(shingles, ends), counts, numbers, strict=True)]
            offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, names.shape[1], 0))])
            buckets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(names[counts > 0].ravel().astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("tag"), pa.array(numbers), pa.array(counts), pa.array(keys, pa.binary()), buckets], schema.names
            )

    schema = T.StructType([rows.schema["id"], T.StructField("tag", T.LongType()), T.StructField("row", T.LongType()),
                           T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    return rows.mapInArrow(frugal(describe), schema)


def shingle_sets(rows: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of the ``wanted`` nodes (node, tag, set_key), from the texts of ``rows`` (tag, text)."""
    count = wanted.count()
    # Few nodes go to every task, so texts need no shuffle; many are joined by their tags.
    chosen = F.broadcast(wanted) if count <= BROADCAST_NODES else wanted

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, ends = distinct_shingles(batch.column("text"), size)
            same = pa.array([a == b for a, b in zip(set_keys(shingles, ends), batch.column("set_key").to_pylist(), strict=True)], pa.bool_())
            sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), sets], ["node", "shingles"]).filter(same)

    found = rows.join(chosen, "tag").select("node", "set_key", "text").mapInArrow(frugal(rebuild), "node long, shingles array<long>")
    return written(found.groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")  # repeated rows share a tag


def _similar(shared, a, b, percent: int):
    return 100 * shared >= percent * (a + b - shared)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(sets.toDF("b", "b_set"), "b").join(sets.toDF("a", "a_set"), "a")
        .where(_similar(shared, F.size("a_set"), F.size("b_set"), percent)).select("a", "b")
    )


def grouped_nodes(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` (bucket, node) with ``group`` and the bucket's size ``n``, where links leave several groups."""
    known = components(links).toDF("node", "group")
    grouped = written(members.join(known, "node", "left").withColumn("group", F.coalesce("group", "node")), "bucket-groups")
    split = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"),
                                          F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")).where("low < high")
    # Bands of similar documents share buckets with the same members: one of them is enough.
    return grouped.join(split.groupBy("who", "n").agg(F.min("bucket").alias("bucket")).drop("who"), "bucket")


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = often > 1
    column = (np.cumsum(several) - 1)[place]
    owner, column = owner[several[place]], column[several[place]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.diag([float(len(s)) for s in sets])
    total = np.zeros_like(shared)
    for first in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        total += has @ has.T
    return np.maximum(shared, total)


def links_between(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join groups of the same bucket, found by comparing all their members.

    A bucket's largest group is only compared with the others, which are few
    as a rule.  Both are cut into blocks of about ``BLOCK`` nodes, and each
    task compares two blocks.  It returns at most one link per node.
    """
    per_group = grouped.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    sizes = per_group.groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"))
    mains, others = (F.ceil(n / BLOCK).cast("int") for n in (F.col("n_main"), F.col("n") - F.col("n_main")))
    hashed = lambda blocks: F.pmod(F.xxhash64("node"), blocks).cast("int")
    pair = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    upto = lambda blocks: F.sequence(F.lit(0), blocks - 1)
    of_main = F.transform(upto(others), lambda k: pair(-1 - hashed(mains), k))
    of_other = F.concat(
        F.transform(upto(mains), lambda k: pair(-1 - k, hashed(others))),
        F.transform(upto(others), lambda k: pair(F.least(hashed(others), k), F.greatest(hashed(others), k))),
    )
    blocks = F.explode(F.when(F.col("group") == F.col("main"), of_main).otherwise(of_other)).alias("block")
    rows = grouped.drop("n").join(sizes, "bucket").select("bucket", blocks, "node", "group").join(sets, "node")

    def compare(table: pa.Table) -> pa.Table:
        nodes, group = table.column("node").to_numpy(), table.column("group").to_numpy()
        found = []
        if len(np.unique(group)) > 1:
            shingles = table.column("shingles").combine_chunks()
            ends = shingles.offsets.to_numpy()
            values = shingles.values.to_numpy()
            shared = _shared([values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)])
            sizes = np.diff(ends)
            near = _similar(shared, sizes[:, None], sizes[None, :], percent) & (group[:, None] != group[None, :])
            for a, b in np.argwhere(np.triu(near)):
                if group[a] != group[b]:
                    found.append((nodes[a], nodes[b]))
                    group = np.where(group == group[b], group[a], group)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy("bucket", "block").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar by at least ``percent`` (Jaccard).

    Returns the id, ``n_shingles``, ``component_id`` (smallest id that links
    reach), ``first`` (true for one row of each component) and ``tag``, which
    ``tagged`` gives the same row.  Texts without words are linked with
    nothing; shorter ones are one shingle.  Ids should be unique: rows that
    repeat one count as documents of their own with that id.
    """
    rows = tagged(docs, id_column, text_column).select(F.col(id_column).alias("id"), "tag", F.col(text_column).cast("string").alias("text"))
    described = written(shingled(rows, size), "shingled")
    # The row to keep has the smallest id; of repeated ids it is the first row.
    keeper = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("keeper")
    nodes = written(
        described.groupBy("set_key").agg(F.min("row").alias("node"), F.min_by(F.struct("tag", "bands"), "row").alias("of"), keeper)
        .select("set_key", "node", "keeper", "of.tag", "of.bands"),
        "shingle-nodes",
    )
    buckets = nodes.select(F.explode("bands").alias("bucket"), "node")
    several = buckets.groupBy("bucket").agg(F.array(F.min("node"), F.max("node")).alias("pivots"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = written(buckets.join(several, "bucket"), "bucket-members")
    sets = shingle_sets(rows.select("tag", "text"), nodes.select("node", "tag", "set_key").join(members.select("node").distinct(), "node"), size)
    pairs = members.select(F.explode("pivots").alias("a"), F.col("node").alias("b")).where("a != b").distinct()
    links = written(confirmed(pairs, sets, percent), "links")
    left = grouped_nodes(members.select("bucket", "node"), links)
    known = components(links.union(written(links_between(left, sets, percent), "more-links"))).toDF("node", "component")
    grouped = nodes.select("set_key", "node", "keeper").join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    keepers = grouped.groupBy("component").agg(F.min("keeper").alias("keeper"))
    of_sets = grouped.drop("keeper").join(keepers, "component").select("set_key", "keeper")
    return described.join(of_sets, "set_key").select(
        F.col("id").alias(id_column), "n_shingles", F.col("keeper.id").alias("component_id"), (F.col("row") == F.col("keeper.row")).alias("first"), "tag"
    )


def tagged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``tag``, a hash of the id and the text."""
    return docs.withColumn("tag", F.xxhash64(id_column, text_column))


def deduplicated(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with all its columns."""
    found = near_duplicates(docs, size, percent, id_column, text_column).select("tag", F.col(id_column).alias("id"), "first")
    # Rows to act on: all of a tag go, or, if equal rows share it, all but one.
    by_tag = written(found.groupBy("tag", "id").agg(F.max("first").alias("stays"), F.count("*").alias("n")).where("not stays or n > 1"), "repeats")
    marks = by_tag.select(F.col("tag").alias("its_tag"), F.col("id").alias("its_id"), "stays")
    marks = F.broadcast(marks) if by_tag.count() <= BROADCAST_NODES else marks
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_column, text_column).alias("tag"), F.col(id_column).alias("id"))
    marked = rows.join(marks, (F.col("tag") == F.col("its_tag")) & F.col("id").eqNullSafe(F.col("its_id")), "left")
    one_of_equal = marked.where("stays").dropDuplicates(["tag", "id"])
    return marked.where("stays is null").union(one_of_equal).select("doc.*")
