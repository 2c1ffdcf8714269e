"""Packing examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens. Each
example is a vector of its three sizes, and the next one placed is that whose
vector has the largest dot product with the room left. All of it happens within
the task that reads an example: nothing is shuffled, and a task holds a bounded
pool of examples.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.tokenization import byte_level_encoder, in_worker

END_ID = 1
POOL_EXAMPLES = 512


@dataclass(frozen=True)
class Limits:
    """Room of one sequence. ``loss_tokens`` None: as many as tokens."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int | None = None

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens or self.tokens], float)


class Packer:
    """Places examples of known sizes into numbered sequences.

    ``add`` and ``finish`` yield (key, start, length, sequence, offset). With
    ``cut``, an example may be divided: one longer than a sequence fills whole
    sequences first, a gap that no example fits is filled with the beginning of
    one, and what stays open at the end is divided at powers of two, which need
    no padding. Without it examples stay whole, gaps are padded, and an example
    that exceeds a limit is an error.
    """

    def __init__(self, limits: Limits, cut: bool, first_sequence: int = 0):
        self.room, self.cut, self.sequence = limits.room(), cut, first_sequence
        self.keys: list = []
        self.sizes: list[tuple[int, int]] = []  # tokens, loss-bearing tokens
        self.starts: list[int] = []

    def add(self, key, tokens: int, loss: int) -> Iterator[tuple]:
        start, most = 0, int(self.room[0])
        if not self.cut and (tokens > most or loss > self.room[2]):
            raise ValueError(f"an example of {tokens} tokens, {loss} with loss, exceeds a sequence")
        while self.cut and tokens - start >= most:
            yield key, start, most, self.sequence, 0
            start, self.sequence = start + most, self.sequence + 1
        if tokens > start:
            self.keys.append(key)
            self.starts.append(start)
            self.sizes.append((tokens - start, min(loss, tokens - start)))
        if len(self.keys) >= POOL_EXAMPLES:
            yield from self._pack(POOL_EXAMPLES // 4)

    def finish(self) -> Iterator[tuple]:
        yield from self._pack(0)

    def _pack(self, leave: int) -> Iterator[tuple]:
        """Fill sequences until at most ``leave`` examples wait."""
        vectors = np.array([(n, 1, loss) for n, loss in self.sizes], float).reshape(-1, 3) / self.room
        starts, waiting = np.array(self.starts, np.int64), np.ones(len(self.keys), bool)
        n_waiting = len(self.keys)
        while n_waiting > leave:
            left, placed = np.ones(3), []
            while n_waiting:
                score = np.where(waiting & (vectors <= left + 1e-9).all(axis=1), vectors @ left, -1.0)
                best = int(score.argmax())
                if score[best] < 0:
                    break
                placed.append((best, int(starts[best]), round(vectors[best, 0] * self.room[0])))
                left = left - vectors[best]
                waiting[best] = False
                n_waiting -= 1
            gap = int(round(left[0] * self.room[0]))
            best = int(np.where(waiting, vectors[:, 0], -1.0).argmax())
            if (self.cut and gap and n_waiting and vectors[best, 0] > left[0]
                    and left[1] * self.room[1] > 0.5 and round(left[2] * self.room[2]) >= gap):
                placed.append((best, int(starts[best]), gap))
                starts[best] += gap
                vectors[best, 0] -= gap / self.room[0]
                vectors[best, 2] = min(vectors[best, 2], vectors[best, 0] * self.room[0] / self.room[2])
                gap = 0
            yield from self._place(placed, gap)
        kept = np.flatnonzero(waiting)
        self.keys = [self.keys[i] for i in kept]
        self.starts = starts[kept].tolist()
        self.sizes = [(round(vectors[i, 0] * self.room[0]), round(vectors[i, 2] * self.room[2])) for i in kept]

    def _place(self, placed: list[tuple[int, int, int]], gap: int) -> Iterator[tuple]:
        total = sum(n for _, _, n in placed)
        room = 1 << (total.bit_length() - 1) if gap and self.cut else total
        offset = 0
        for i, start, n in placed:
            while n:
                if offset == room:
                    total -= room
                    room, offset, self.sequence = 1 << (total.bit_length() - 1), 0, self.sequence + 1
                piece = min(n, room - offset)
                yield self.keys[i], start, piece, self.sequence, offset
                start, n, offset = start + piece, n - piece, offset + piece
        self.sequence += 1


def _first_sequence() -> int:
    """Sequence numbers of a task start at its own multiple of 2^36."""
    return TaskContext.get().partitionId() << 36


def pack_examples(examples: DataFrame, limits: Limits = Limits(), id_col: str = "example_id",
                  tokens_col: str = "n_tokens", loss_col: str = "n_loss") -> DataFrame:
    """Place whole instruction examples: id, length, sequence_id, offset.

    Null sizes count as 0; an example without tokens needs no place and has no
    row. Repeated rows are placed once each. An example that exceeds a limit by
    itself raises an error, as dropping or cutting it would spoil it.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, cut=False, first_sequence=_first_sequence())

        def rows(found: list[tuple]) -> pa.RecordBatch:
            keys, _, sizes, sequences, offsets = zip(*found) if found else [()] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, key_type), *(pa.array(x, pa.int64()) for x in (sizes, sequences, offsets))],
                names=["id", "length", "sequence_id", "offset"])

        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            columns = [c.to_pylist() for c in batch.columns]
            yield rows([p for key, n, loss in zip(*columns) for p in packer.add(key, n, loss)])
        if key_type is not None:
            yield rows(list(packer.finish()))

    sizes = examples.select(F.col(id_col).alias("id"), *(
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(n) for c, n in ((tokens_col, "n"), (loss_col, "loss"))))
    kind = sizes.schema["id"].dataType.simpleString()
    return sizes.mapInArrow(place, f"id {kind}, length long, sequence_id long, offset long").withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, tokenizer_json: str, limits: Limits = Limits(),
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, append the end id to each and pack them, cutting freely.

    One row per piece: id, start, length, ids_crc32 (unsigned, of the piece's ids
    as little-endian 32-bit integers), doc_tokens, sequence_id, offset. Every id
    lies in exactly one piece. All tokens of a document bear loss. A null or empty
    text holds the end id alone; repeated rows are packed once each.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = in_worker("byte-level", spec.value, byte_level_encoder)
        packer = Packer(limits, cut=True, first_sequence=_first_sequence())
        held: dict[int, tuple] = {}  # documents with ids still to be placed: id, ids, number placed

        def rows(found: list[tuple]) -> pa.RecordBatch:
            out = []
            for key, start, n, sequence, offset in found:
                doc_id, ids, done = held[key]
                out.append((doc_id, start, n, zlib.crc32(ids[start:start + n]), len(ids), sequence, offset))
                if done + n == len(ids):
                    del held[key]
                else:
                    held[key] = doc_id, ids, done + n
            columns = list(zip(*out)) if out else [()] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)

        key, id_type = 0, None
        for batch in batches:
            id_type, found = batch.column(0).type, []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text), END_ID).astype("<u4")
                held[key] = doc_id, ids, 0
                found.extend(packer.add(key, len(ids), len(ids)))
                key += 1
            yield rows(found)
        if id_type is not None:
            yield rows(list(packer.finish()))

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    packed = texts.mapInArrow(pack, f"id {kind}, " + ", ".join(f"{n} long" for n in names[1:]))
    return packed.withColumnRenamed("id", id_col)
