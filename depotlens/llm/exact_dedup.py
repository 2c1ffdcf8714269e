"""Exact de-duplication with compressed radix tries.

Texts are dealt out by length and content hash. The task that owns a part
inserts each full byte string into a trie whose end nodes hold the smallest rank
seen and the number of rows. Rows of a part are ordered by how their texts
begin, so a trie holds one subtree at a time and is emptied when the next one
begins. A map task sends each text once, however often it occurs there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.rows import ROW, with_stored_row_key

SUBTREE_BYTES = 16
MAX_SENT = 500_000

_PARTIAL = "length long, digest binary, subtree binary, text binary, rank long, row long, n long"
_GROUPS = "digest binary, keep_rank long, keep_row long, group_size long"


class Trie:
    """A radix trie over byte strings whose edges carry as many bytes as they can.

    A node is [edge label, children by first byte, value]; the value belongs to
    the string that ends there.
    """

    def __init__(self):
        self.root: list = [b"", {}, None]
        self.ends: list[list] = []

    def end(self, key: bytes) -> list:
        """The node where ``key`` ends, made if it is new."""
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                child = node[1][key[at]] = [key[at:], {}, None]
                return child
            label = child[0]
            if not key.startswith(label, at):
                shared = _shared(label, key[at:at + len(label)])
                upper = node[1][key[at]] = [label[:shared], {label[shared]: child}, None]
                child[0] = label[shared:]
                child = upper
            node, at = child, at + len(child[0])
        return node

    def insert(self, key: bytes, rank: tuple, n: int, digest: bytes) -> None:
        node = self.end(key)
        if node[2] is None:
            node[2] = [rank, n, digest]
            self.ends.append(node[2])
        else:
            node[2][0] = min(node[2][0], rank)
            node[2][1] += n


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _once_per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-case A-Z and merge equal texts of a batch; send a text's bytes once per task."""
    sent: set[bytes] = set()
    for batch in batches:
        groups: dict[bytes, list] = {}
        for rank, row, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text.lower()
            digest = hashlib.sha256(text).digest()
            group = groups.get(digest)
            if group is None:
                groups[digest] = [text, (rank, row), 1]
            else:
                group[1], group[2] = min(group[1], (rank, row)), group[2] + 1
        rows = [(len(text), digest, text[:SUBTREE_BYTES], None if digest in sent else text, *rank, n)
                for digest, (text, rank, n) in groups.items()]
        if len(sent) > MAX_SENT:
            sent.clear()
        sent.update(groups)
        columns = list(zip(*rows)) if rows else [()] * 7
        types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["length", "digest", "subtree", "text", "rank", "row", "n"])


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from the tries of one part, subtree by subtree."""
    names = ["digest", "keep_rank", "keep_row", "group_size"]
    trie, subtree, text = Trie(), None, b""
    done: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*done)) if done else [()] * 4
        done.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)

    for batch in batches:
        for length, digest, start, own_text, rank, row, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (length, start) != subtree:
                done.extend((d, *best, size) for best, size, d in trie.ends)
                trie, subtree = Trie(), (length, start)
            if own_text is not None:
                text = own_text  # rows without it follow the row of the same digest that has it
            trie.insert(text, (rank, row), n, digest)
        yield flush()
    done.extend((d, *best, size) for best, size, d in trie.ends)
    yield flush()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(t.lower()).digest() for t in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(digests, pa.binary())],
                                         names=["id", "row", "digest"])


def text_groups(docs: DataFrame, keep_largest: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, keep_id, group_size, kept and text_sha256 for every row, with its row key.

    Texts are equal when they are the same after lower-casing A-Z. Of a group the
    row with the largest id stays (or smallest, by ``keep_largest``); of rows with
    that same id, the first. A null text equals an empty one; a null id loses to
    any other. ``docs`` must read stored files and have a row key.
    """
    sign = -1 if keep_largest else 1
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(ROW).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rank = F.coalesce(F.col("id") * sign, F.lit((1 << 63) - 1))
    partial = texts.select(rank.alias("rank"), "row", "text").mapInArrow(_once_per_task, _PARTIAL)
    owned = partial.repartition("length", "digest").sortWithinPartitions(
        "length", "subtree", "digest", F.col("text").isNull())
    repeated = owned.mapInArrow(_owned, _GROUPS).where("group_size > 1").withColumnRenamed("digest", "group_digest")
    own = texts.mapInArrow(_digests, "id long, row long, digest binary")
    keep_id = F.when(F.col("keep_rank") != (1 << 63) - 1, F.col("keep_rank") * sign)
    alone = F.col("group_size").isNull()
    return own.join(repeated, F.col("digest") == F.col("group_digest"), "left").select(
        F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(keep_id).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), F.col("row").alias(ROW))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without repeated texts, all columns unchanged."""
    keyed = with_stored_row_key(docs)
    gone = text_groups(keyed, id_col=id_col, text_col=text_col).where("not kept").select(ROW)
    return keyed.join(gone, ROW, "left_anti").select(*docs.columns)
