"""Joining texts whose word shingles are nearly the same sets.

Two sets with a Jaccard similarity of t or more must share some of their rarest
shingles. Small sets are matched by every pair of their rarest shingles, of which
they have few. Large ones are dealt into more segments than two linked sets can
have differences, so that some segments are the same in both. How many signatures
a set has follows from its size alone, so they grow with the texts. What matches
forms small clusters, and within these whole sets are compared, many at a time, as
products of 0/1 matrices. Pairs never leave a task: it returns a spanning forest of
the links it found.

How rare a shingle is follows from one table of counts over all texts, whose size
is fixed. Shingles that share a count there only look more frequent than they
are, which costs time but no link.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.components import components
from depotlens.llm.rows import ROW, stored, with_stored_row_key
from depotlens.llm.shingles import Shingler, mix

COUNT_BITS = 21
COUNT_PARTS = 256
BLOCK_SETS = 512
MATRIX_COLUMNS = 4096
PEELINGS = 2
SMALL_SPARE = 10
LEVEL_RATIO = 1.25


def cell_counts(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How many arrays of hashes have one in each cell, a cell being a hash prefix of ``COUNT_BITS``.

    Every task counts on its own; the tasks' tables are added up part by part.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            held, n = [], 0
            for hashes in hashes_of(batch):
                held.append(hashes)
                n += len(hashes)
                if n > 1 << COUNT_BITS:
                    total += _per_cell(held)
                    held, n = [], 0
            if held:
                total += _per_cell(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNT_PARTS), pa.int32()), pa.array([p.tobytes() for p in np.split(total, COUNT_PARTS)])],
            names=["part", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    total = np.zeros((COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS), np.int64)
    for r in rows.mapInArrow(counted, schema).repartition("part").mapInArrow(summed, schema).collect():
        total[r["part"]] = np.frombuffer(r["counts"], np.int64)
    return total.ravel()


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """Cell counts of the shingles of all texts, from rows of (row, text)."""
    return cell_counts(texts, lambda batch: Shingler(width).sets(batch.column(1).to_pylist()))


def _row_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return mix(batch.column(0).to_numpy().astype(np.uint64))


def _per_cell(sets: list[np.ndarray]) -> np.ndarray:
    cells = np.concatenate(sets) >> np.uint64(64 - COUNT_BITS)
    return np.bincount(cells.astype(np.int64), minlength=1 << COUNT_BITS).astype(np.uint32)


def small_set_limit(percent: int) -> int:
    """The size from which sets are matched by segments: about where they get fewer than pairs."""
    return SMALL_SPARE * 100 // (100 - percent)


def _spare(n: int, percent: int) -> int:
    """How many of its shingles a set's partner may lack."""
    return n - -(-percent * n // 100)


def _rarest_pairs(hashes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Linked sets share one of these pairs at least."""
    n = len(hashes)
    rarity = counts[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
    keys = rarity.astype(np.uint64) << np.uint64(58) | hashes >> np.uint64(6)
    length = min(_spare(n, percent) + 2, n)
    first = np.sort(np.partition(keys, length - 1)[:length])
    a, b = np.triu_indices(length, 1)
    return mix(first[a] + mix(first[b]))


def _segments(hashes: np.ndarray, level: int, ratio: float, percent: int) -> tuple[np.ndarray, int]:
    """The set's segments for partners of which the smaller is of this size level, and how many are shared at least.

    Sets of sizes a <= b that are linked differ in a * (100 - percent) / percent
    shingles at most, so all but as many segments are equal. An empty segment says
    little and is left out, unless there are so many that all equal ones may be empty.
    """
    differences = (int(ratio ** (level + 1)) + 1) * (100 - percent) // percent
    equal = 3 + differences // 12
    spread = mix(hashes)
    place = (spread % np.uint64(differences + equal)).astype(np.int64)
    sums = np.zeros(differences + equal, np.uint64)
    np.add.at(sums, place, hashes)
    filled = np.bincount(place, minlength=len(sums)) > 0
    empty = np.flatnonzero(~filled)
    filled[empty[:max(0, len(empty) - equal + 1)]] = True
    names = mix(np.arange(len(sums), dtype=np.uint64) + (np.uint64(level + 1) << np.uint64(32)))
    return mix(sums + names)[filled], max(1, equal - len(empty))


def signatures(hashes: np.ndarray, counts: np.ndarray, limit: int, percent: int) -> tuple[np.ndarray, int]:
    """What a set is matched by, and how many of it the set shares with any set it is linked to, at least.

    These are pairs of its rarest shingles, or segments from ``limit`` on. Sets below
    it that may have partners above have both.
    """
    n = len(hashes)
    if _spare(n, percent) == 0 and n * 100 // percent == n:
        return np.empty(0, np.uint64), 1  # only equal sets come close
    out, least = [], []
    if n < limit:
        out.append(_rarest_pairs(hashes, counts, percent))
        least.append(1)
    if n * 100 >= limit * percent:
        ratio = max(LEVEL_RATIO, 100 / percent)  # so that the smaller of two linked sets is at most one level below
        for level in {int(math.log(size) / math.log(ratio)) for size in (n, -(-percent * n // 100))}:
            found, shared = _segments(hashes, level, ratio, percent)
            out.append(found)
            least.append(shared)
    return np.concatenate(out), min(least)


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets are linked, as a matrix, from products over the shingles that several of them have."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(everything := np.concatenate(sets), kind="stable")
    values, owner = everything[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    times = np.diff(np.append(np.flatnonzero(new), len(values)))
    shared = np.repeat(times > 1, times)
    column = np.cumsum(new[shared]) - 1
    owner = owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        low, high = np.searchsorted(column, [at, at + MATRIX_COLUMNS])
        has = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        has[owner[low:high], column[low:high] - at] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _forest(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The least node that each can reach within the block."""
    a, b = np.nonzero(linked)
    label = nodes.copy()
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        if (least == label).all():
            return label
        label = least


def _compare(groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each group of rows (cluster, one, other, node, hashes)."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, block in groupby(rows, key=lambda r: (r["cluster"], r["one"], r["other"])):
            own = {r["node"]: r["hashes"] for r in block}
            if len(own) > 1:
                nodes = np.array(list(own))
                label = _forest(nodes, _linked([np.frombuffer(h, np.uint64) for h in own.values()], percent))
                met = label != nodes
                yield pa.RecordBatch.from_arrays([pa.array(nodes[met]), pa.array(label[met])], names=["a", "b"])

    keys = ("cluster", "one", "other")
    return groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compared, "a long, b long")


def _clusters(postings: DataFrame, percent: int) -> DataFrame:
    """(node, cluster) for sets that may be linked: same signature and sizes that allow it."""
    # most signatures have one set; counted where their rows are, these cross the network once and not for a join again
    shared = postings.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("signature"))).where("sets > 1")
    # sizes within the ratio lie in the same or the next band, and so have a band in common here
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9).cast("int")
    entries = stored(shared.select("node", "needed", "signature", F.explode(F.array(band, band + 1)).alias("band")), "entries")

    def in_lists(entries: DataFrame) -> DataFrame:
        heads = entries.groupBy("signature", "band").agg(F.min("node").alias("head"), F.count("*").alias("n"))
        return entries.join(heads.where("n > 1"), ["signature", "band"])

    # a set that shares fewer signatures with all others than it would with one partner has none
    for _ in range(PEELINGS):
        enough = in_lists(entries).groupBy("node").agg(
            F.count_distinct("signature").alias("n"), F.max("needed").alias("least")).where("n >= least").select("node")
        entries = stored(entries.join(enough, "node", "left_semi"), "entries")
    links = in_lists(entries).where("node != head")
    return components(links.select(F.col("node").alias("a"), F.col("head").alias("b"))).withColumnRenamed("component", "cluster")


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Return id, n_shingles, component_id, kept and the row key for every row.

    Two texts are linked when their sets of ``width``-word shingles share at least
    ``percent`` per cent of their union. A component's id is the least id in it,
    and the first row with that id is kept. A text with fewer words than a shingle
    has one shingle of them all; a null text or one without words has none and is
    linked with nothing. Rows without an id can be linked but come last in their
    component. A row key that ``docs`` has must be read from files; without one, ids
    and texts are written once with a new key, which all passes then read.
    """
    spark = docs.sparkSession
    docs = with_stored_row_key(docs.select(*(c for c in docs.columns if c in (ROW, id_col, text_col))))
    texts = docs.select(F.col(ROW).alias("row"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts = shingle_counts(texts, width)
    limit = small_set_limit(percent)
    rarity = spark.sparkContext.broadcast(np.log2(counts + 1).astype(np.uint8))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            sizes, least, digests, found = [], [], [], []
            for hashes in shingler.sets(batch.column(1).to_pylist()):
                sizes.append(len(hashes))
                own, shared = signatures(hashes, rarity.value, limit, percent)
                least.append(shared)
                spread = mix(hashes)
                digests.append(np.array([hashes.sum(), np.bitwise_xor.reduce(spread), spread.sum()]).tobytes()
                               if len(hashes) else None)
                found.append(own.view(np.int64) if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(least, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(found, pa.list_(pa.int64()))], names=["row", "size", "needed", "digest", "signatures"])

    sets = stored(texts.mapInArrow(described, "row long, size long, needed long, digest binary, signatures array<long>"), "sets")
    # equal sets go on as one: the first row that has it
    classes = sets.where("digest is not null").groupBy("digest").agg(F.min("row").alias("node"))
    repeated = sets.join(classes, "digest").select("row", "node")
    again = stored(repeated.where("row != node"), "copies")
    firsts = sets.where("size(signatures) > 0").join(again, "row", "left_anti")
    clusters = stored(_clusters(firsts.select(
        F.col("row").alias("node"), "size", "needed", F.explode("signatures").alias("signature")), percent), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))

    # most texts are in no cluster; a table of fixed size tells nearly all of them before anything is shuffled
    wanted = spark.sparkContext.broadcast(cell_counts(clusters.select("node"), lambda batch: iter([_row_hashes(batch)])) > 0)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            cells = _row_hashes(batch) >> np.uint64(64 - COUNT_BITS)
            batch = batch.filter(pa.array(wanted.value[cells.astype(np.int64)]))
            found = [s.tobytes() for s in shingler.sets(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["row", "hashes"])

    members = stored(texts.mapInArrow(hashed, "row long, hashes binary").join(placed, F.col("row") == F.col("node"))
                     .select("node", "cluster", "blocks", "block", "hashes"), "members")
    # every block of a cluster also gets the cluster's first set, which holds together what is alike
    own = members.select("cluster", F.col("block").alias("one"), F.lit(-1).alias("other"), "node", "hashes")
    first = members.where("node = cluster and blocks > 1").select(
        "cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("one"), F.lit(-1).alias("other"), "node", "hashes")
    links = stored(_compare(own.unionByName(first), percent), "links")
    # in clusters of several blocks, sets apart from the first one's component meet all other blocks
    large = members.where("blocks > 1")
    # (a cluster is named after its first set, which is also the least of its component)
    loose = large.where("node != cluster").join(
        components(links), ["node"], "left").where("component is null or component != cluster").drop("component")
    parts = loose.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit(1)), "parts").cast("int")
    meets = (loose.join(parts, "cluster").select(
        "cluster", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("one"), part.alias("other"), "node", "hashes")
        .unionByName(large.join(parts, "cluster").select(
            "cluster", F.col("block").alias("one"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
            "node", "hashes")))
    links = links.unionByName(_compare(meets, percent)).unionByName(again.select(F.col("row").alias("a"), F.col("node").alias("b")))
    groups = components(links)
    order = F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("id"), F.col("row").alias("row"))
    ids = docs.select(F.col(ROW).alias("row"), F.col(id_col).alias("id"))
    grouped = ids.join(groups, F.col("row") == F.col("node"))
    least = grouped.groupBy("component").agg(F.min(order).alias("least"))
    known = grouped.join(least, "component").select(F.col("row").alias("linked"), "least")
    return (ids.join(sets.select("row", F.col("size").alias("n_shingles")), "row").join(known, F.col("row") == F.col("linked"), "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("least").isNull(), F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
                    F.coalesce(F.col("least.row") == F.col("row"), F.lit(True)).alias("kept"), F.col("row").alias(ROW)))
