"""Near-duplicate vectors through learned binary codes and multi-index Hamming tables.

Rotations learned by iterative quantisation turn a vector into balanced bits, the
signs of its rotated coordinates. Consecutive bits index as many tables; vectors
that agree on all bits of one table are compared by their original values. The
tables are so many that a pair just at the threshold is hardly missed. Equal
vectors travel as one. Large buckets are divided into blocks, and each pair of
blocks is one matrix product that returns counts and a spanning forest, never
the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.components import components
from depotlens.llm.rows import ROW, stored, with_stored_row_key

MAX_TRAINING_VECTORS = 10_000  # vectors that the rotations are learned on
BUCKET_VECTORS = 64  # vectors that a bucket would hold if all were equally full
BLOCK_VECTORS = 1024
MISSED = 0.01  # expected share of missed pairs among those exactly at the threshold
ROUNDS = 30


def learn_rotations(sample: np.ndarray, bits: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean and a matrix whose columns each give one bit.

    A rotation is improved in turns: take the signs of the rotated sample, then
    the rotation that brings the sample closest to those signs.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred, width = sample - mean, sample.shape[1]
    rotations = []
    while width * len(rotations) < bits:
        rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(centred.T @ np.where(centred @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        rotations.append(rotation)
    return mean, np.hstack(rotations)[:, :bits]


def table_sizes(n_vectors: int, threshold: float) -> tuple[int, int]:
    """Bits per table and number of tables for so many vectors.

    A bit differs in proportion to the angle between two vectors, which gives the
    chance that a pair at the threshold agrees on a whole table.
    """
    bits = min(24, max(4, round(math.log2(max(n_vectors, 1) / BUCKET_VECTORS)) if n_vectors > BUCKET_VECTORS else 4))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def _unit(batch: pa.Array) -> np.ndarray:
    x = np.stack([np.frombuffer(v, np.float64) for v in batch.to_pylist()])
    return x / np.linalg.norm(x, axis=1)[:, None]


def _readable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and bytes of each vector; null where it is null, zero or has null or non-finite components."""
    for batch in batches:
        values = []
        for vector in batch.column(2).to_pylist():
            x = np.array(vector if vector and None not in vector else [0.0], np.float64)
            values.append((x + 0.0).tobytes() if np.isfinite(x).all() and x.any() else None)
        digests = [v and hashlib.blake2b(v, digest_size=16).digest() for v in values]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(values, pa.binary())],
            names=["row", "id", "digest", "vector"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    """Rows of equal (bucket, one, other), which arrive next to each other."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, group in groupby(rows, key=lambda r: (r["table"], r["key"], r["one"], r["other"])):
        yield key, list(group)


def _linked(rows: list[dict], table: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of a block pair: links first met in this table, by weight, and the least linked node."""
    x = np.stack([np.frombuffer(r["vector"], np.float64) for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    codes = np.array([r["codes"] for r in rows])
    nodes, weights = np.array([r["node"] for r in rows]), np.array([r["n"] for r in rows])
    part = np.array([r["part"] for r in rows])
    close = x @ x.T >= threshold
    np.fill_diagonal(close, False)
    if rows[0]["one"] != rows[0]["other"]:
        close &= part[:, None] != part[None, :]
    a, b = np.nonzero(close)
    new = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
    counts = np.bincount(a[new], weights=weights[b[new]], minlength=len(rows)).astype(np.int64)
    label = nodes.copy()
    while len(a):
        least = label.copy()
        np.minimum.at(least, a, label[b])
        if (least == label).all():
            break
        label = least
    return counts, label


def link_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """Return id, n_links, component_id and kept for every row.

    Two vectors are linked when their cosine reaches ``threshold``; a component's
    id is the least id in it, and the row with that id is kept. Null and zero
    vectors and those with null or non-finite components link with nothing. Only
    vectors of one length are compared; up to ``BLOCK_VECTORS`` of a length are all
    compared with each other. Repeated rows are equal vectors.
    """
    rows = with_stored_row_key(vectors).select(F.col(ROW).alias("row"), F.col(id_col).cast("long").alias("id"),
                                        F.col(vector_col).cast("array<double>").alias("vector"))
    readable = rows.mapInArrow(_readable, "row long, id long, digest binary, vector binary")
    # one row for each different vector, numbered by its first row
    classes = stored(readable.where("vector is not null").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("id").alias("least_id"), F.count("*").alias("n"),
        F.first("vector").alias("vector")), "vectors")
    lengths = classes.groupBy(F.length("vector").alias("bytes")).count().where(F.col("count") > BLOCK_VECTORS).collect()
    learned = {}  # for each vector length with many vectors, which is one for each model that made them
    for size, count in lengths:
        sample = classes.where(F.length("vector") == size).orderBy("digest").limit(MAX_TRAINING_VECTORS).select("vector").toArrow().column(0)
        bits, tables = table_sizes(count, threshold)
        learned[size] = (bits, tables, *learn_rotations(_unit(sample), bits * tables))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                codes = np.zeros((part.num_rows, 1), np.int64)
                if size in learned:
                    bits, tables, mean, planes = learned[size]
                    signs = (_unit(part.column(2)) - mean) @ planes >= 0
                    codes = (signs.reshape(-1, tables, bits) * (1 << np.arange(bits))).sum(axis=2)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(codes.tolist(), pa.list_(pa.int32()))],
                                                 names=["node", "n", "vector", "codes"])

    entries = (classes.select("node", "n", "vector").mapInArrow(coded, "node long, n long, vector binary, codes array<int>")
               .select("*", F.posexplode("codes").alias("table", "code"))
               .withColumn("key", F.length("vector").cast("long") * (1 << 24) + F.col("code")).drop("code"))
    full = (entries.groupBy("table", "key").count().where(F.col("count") > BLOCK_VECTORS)
            .select(F.col("table").alias("t"), F.col("key").alias("k"),
                    F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    paired = (entries.join(full, (F.col("table") == F.col("t")) & (F.col("key") == F.col("k")), "left")
              .withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
              .select("table", "key", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"),
                      "part", "node", "n", "vector", "codes"))
    spread = paired.repartition("table", "key", "one", "other").sortWithinPartitions("table", "key", "one", "other")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (table, *_), block in _blocks(batches):
            if len(block) > 1:
                counts, label = _linked(block, table, threshold)
                nodes = np.array([r["node"] for r in block])
                met = (counts > 0) | (label != nodes)
                yield pa.RecordBatch.from_arrays([pa.array(x[met]) for x in (nodes, counts, label)],
                                                 names=["node", "links", "label"])

    found = stored(spread.mapInArrow(compared, "node long, links long, label long"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    member = classes.select("node", "least_id").join(groups, "node")
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = (classes.select(F.col("digest").alias("d"), "node", "least_id", "n").join(links, "node", "left")
             .join(member.select("node", "component").join(least, "component"), "node", "left")
             .select("d", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component_id", "least_id").alias("component_id")))
    return (readable.select("id", "digest").join(known, F.col("digest") == F.col("d"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
