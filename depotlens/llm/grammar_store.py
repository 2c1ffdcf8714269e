"""A store of token ids compressed by pair grammars.

Documents lie in ascending id order over numbered shards; a shard consists of
blocks. Within a block, frequent neighbouring pairs of symbols are replaced by
new symbols, again and again. A block keeps its rules, how many ids each new
symbol stands for, and where each document's symbols begin, so that any document
can be decoded without the others. Blocks are rows of a Parquet table, which
every store that Spark reaches can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.tokenization import WordEncoder, WordIds, in_worker

END_ID = 1
BLOCK_IDS = 1 << 20
FIRST_SYMBOL = 1 << 16  # ids are below it, symbols of rules start at it
PAIRS_PER_ROUND = 4096
MIN_PAIR_COUNT = 4  # a rule takes as much room as three symbols
_BUCKETS = 1 << 20

BLOCK_SCHEMA = ("shard int, block int, first_id long, n_ids long, doc_ids array<long>, n_tokens array<long>, "
                "first_symbols array<long>, rules binary, rule_lengths binary, symbols binary")


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols: (symbols, rules as pairs, last symbol positions + 1).

    ``ends`` holds the position after each document's last id; no pair crosses
    it. Each round takes the most frequent pairs together; where chosen pairs
    overlap, every second one of a run is replaced. Rounds go on until no pair
    occurs ``MIN_PAIR_COUNT`` times. After a round that took every frequent
    pair, only pairs next to its replacements and those it left over can be
    frequent, so the next round looks at no others.
    """
    symbols = ids.astype(np.uint32)
    rules: list[np.ndarray] = []
    n_rules = 0
    all_pairs = False
    open_at = None  # where the next frequent pairs can begin; None: anywhere
    while len(symbols) > 1:
        if open_at is None:
            at, floor = _full_buckets(symbols, ends, all_pairs)
        else:
            at = open_at
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        distinct, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
        frequent = times >= MIN_PAIR_COUNT
        if not frequent.any():
            if floor == MIN_PAIR_COUNT:
                break
            all_pairs = True  # the fullest buckets held many rare pairs
            continue
        new_symbol = np.cumsum(frequent) - 1 + FIRST_SYMBOL + n_rules
        keep = frequent[which]
        wanted, which = at[keep], which[keep]
        run = np.maximum.accumulate(np.where(np.diff(wanted, prepend=-2) > 1, np.arange(len(wanted)), 0))
        keep = (np.arange(len(wanted)) - run) % 2 == 0
        at, which = wanted[keep], which[keep]
        symbols[at] = new_symbol[which]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        ends = ends - np.searchsorted(at, ends)
        symbols = symbols[left]
        if floor == MIN_PAIR_COUNT:
            made, rest = at - np.arange(len(at)), wanted[~keep]
            open_at = np.unique(np.concatenate([made - 1, made, rest - np.searchsorted(at, rest)]))
            open_at = open_at[(open_at >= 0) & ~np.isin(open_at, ends - 1)]
        rules.append(distinct[frequent])
        n_rules += int(frequent.sum())
    return symbols, np.concatenate(rules) if rules else np.empty(0, np.uint64), ends


def _full_buckets(symbols: np.ndarray, ends: np.ndarray, all_pairs: bool) -> tuple[np.ndarray, int]:
    """Where pairs begin whose hash bucket is among the fullest, and the least count of those buckets.

    ``all_pairs`` takes every bucket that can hold a frequent pair.
    """
    bucket = symbols[:-1] * np.uint32(2654435761)
    bucket ^= symbols[1:] * np.uint32(2246822519)
    bucket = (bucket >> np.uint32(12)).astype(np.intp)
    counts = np.bincount(bucket, minlength=_BUCKETS)
    floor = MIN_PAIR_COUNT
    if not all_pairs:  # the count that the fullest PAIRS_PER_ROUND buckets reach
        as_full = np.cumsum(np.bincount(counts)[::-1])[::-1]
        floor = max(floor, int(np.flatnonzero(as_full >= PAIRS_PER_ROUND)[-1]))
    chosen = np.take(counts >= floor, bucket)
    chosen[ends[:-1] - 1] = False
    return np.flatnonzero(chosen), floor


def expansions(rules: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids behind every symbol of a block, one after another, and where each symbol's begin."""
    starts = np.concatenate([np.arange(FIRST_SYMBOL), FIRST_SYMBOL + np.cumsum(lengths) - lengths])
    ids = np.concatenate([np.arange(FIRST_SYMBOL, dtype=np.uint32), np.zeros(int(lengths.sum()), np.uint32)])
    sizes = np.concatenate([np.ones(FIRST_SYMBOL, np.int64), lengths])
    left, right = (rules >> np.uint64(32)).astype(np.int64), (rules & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # a rule's parts are older and shorter than the rule, so short rules are complete before long ones
    for size in np.unique(lengths):
        rule = np.flatnonzero(lengths == size)
        for part, shift in ((left[rule], 0), (right[rule], sizes[left[rule]])):
            ids[_spans(starts[FIRST_SYMBOL + rule] + shift, sizes[part])] = ids[_spans(starts[part], sizes[part])]
    return ids, starts


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    left, right = (rules >> np.uint64(32)).astype(np.int64), (rules & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.concatenate([np.ones(FIRST_SYMBOL, np.int64), np.zeros(len(rules), np.int64)])
    while (open_ := np.flatnonzero(sizes[FIRST_SYMBOL:] == 0)).size:
        a, b = sizes[left[open_]], sizes[right[open_]]
        sizes[FIRST_SYMBOL + open_] = np.where((a > 0) & (b > 0), a + b, 0)
    return sizes[FIRST_SYMBOL:]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the spans that begin at ``starts``, one span after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def decode(symbols: np.ndarray, lengths: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids behind ``symbols``, given a block's rule lengths and ``expansions``."""
    ids, starts = table
    sizes = np.concatenate([np.ones(FIRST_SYMBOL, np.int64), lengths])[symbols]
    return ids[_spans(starts[symbols], sizes)]


def write_token_store(docs: DataFrame, tokenizer_json: str, path: str,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append the end id and write the store to the new folder ``path``.

    A null text counts as empty and holds the end id alone. Rows with equal ids
    keep an order given by their texts; rows without an id come first. An empty
    table gives an empty store.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = in_worker("ids", spec.value, lambda text: WordIds(WordEncoder(text))).__getitem__
        shard, end = TaskContext.get().partitionId(), np.array([END_ID], "<u2").tobytes()
        doc_ids, parts, filled, first, block = [], [], 0, 0, 0

        def packed() -> pa.RecordBatch:
            sizes = np.array([len(p) // 2 for p in parts], np.int64)
            symbols, rules, ends = compress(np.frombuffer(b"".join(parts), "<u2"), np.cumsum(sizes))
            row = {"shard": shard, "block": block, "first_id": first, "n_ids": int(sizes.sum()), "doc_ids": doc_ids,
                   "n_tokens": sizes, "first_symbols": np.concatenate([[0], ends[:-1]]).astype(np.int64),
                   "rules": rules.astype("<u8").tobytes(), "rule_lengths": rule_lengths(rules).astype("<u4").tobytes(),
                   "symbols": symbols.astype("<u4").tobytes()}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                parts.append(b"".join(map(words, text.split())) + end)
                doc_ids.append(doc_id)
                filled += len(parts[-1]) // 2
                if filled >= BLOCK_IDS:
                    yield packed()
                    first, block = first + filled, block + 1
                    doc_ids, parts, filled = [], [], 0
        if parts:
            yield packed()

    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    ordered = texts.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_store(blocks: DataFrame) -> DataFrame:
    """Decode every document of a store: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    unsigned checksum of the ids as little-endian 32-bit integers.
    """
    def decoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                symbols = np.frombuffer(row.symbols, "<u4")
                lengths = np.frombuffer(row.rule_lengths, "<u4").astype(np.int64)
                ids = decode(symbols, lengths, expansions(np.frombuffer(row.rules, "<u8"), lengths)).astype("<u4")
                sizes = np.asarray(row.n_tokens)
                ends = np.cumsum(sizes)
                view = memoryview(ids).cast("B")
                yield pd.DataFrame({
                    "shard": row.shard, "doc_id": pd.array(row.doc_ids, "Int64"), "start": row.first_id + ends - sizes,
                    "n_tokens": sizes,
                    "ids_crc32": [zlib.crc32(view[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]})

    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = shards.select("shard", F.coalesce(
        F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    docs = blocks.mapInPandas(decoded, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
