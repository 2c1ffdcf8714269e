"""Token counts, packing and the token store against the tokenizers library. All texts are made up."""

import collections
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from depotlens.llm import grammar_store, packing, token_counts
from depotlens.llm.tokenization import byte_level_encoder, tokenizer_file
from depotlens.session import checkpoint_dir

SCHEMA = "doc_id long, text string, id string, n long, length int"
TEXTS = [
    None, "", "   ", "One two  three\n\nfour", "a <|endoftext|>b", "I'LL don''t 's", "é é ß İ ΑΣ ĳ", "x1234y 日本語　z",
    "\x1c a\x1fb \x85 \xa0 x", "ab1" * 3000, "the same words again and again " * 900, "repeated", "repeated",
]


@pytest.fixture()
def docs(stored_rows):
    return stored_rows([(i, t, "other", 5, 1) for i, t in enumerate(TEXTS)], SCHEMA)


def encoded(name):
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_counts_match_library(docs):
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json")).collect()}
    for i, ids in enumerate(encoded("word_bpe_49k.json")):
        assert (got[i].n_tokens, got[i].n_bytes) == (len(ids), len((TEXTS[i] or "").encode()))
        assert got[i].over_limit == (len(ids) > 2048)


def test_token_store_round_trip(spark, docs):
    path = f"{checkpoint_dir(spark)}/store-{uuid.uuid4().hex}"
    grammar_store.write_token_store(docs, tokenizer_file("word_bpe_49k.json"), path)
    got = sorted(grammar_store.read_token_store(spark.read.parquet(path)).collect())
    start = 0
    for row, ids in zip(got, encoded("word_bpe_49k.json"), strict=True):
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        assert row.ids_crc32 == zlib.crc32(np.array([*ids, 1], "<u4").tobytes())
        start += row.n_tokens


def test_grammar_decodes_any_document():
    rng = np.random.default_rng(3)
    ids = rng.zipf(1.3, 60_000).clip(max=60_000).astype("<u2")
    ids[:9000] = 7
    ends = np.append(np.sort(rng.choice(np.arange(1, 60_000), 50, replace=False)), 60_000)
    symbols, rules, last = grammar_store.compress(ids, ends)
    lengths = grammar_store.rule_lengths(rules)
    table = grammar_store.expansions(rules, lengths)
    assert len(symbols) < len(ids) * 0.8
    for i in range(1, len(ends)):
        part = grammar_store.decode(symbols[last[i - 1]:last[i]], lengths, table)
        assert (part == ids[ends[i - 1]:ends[i]]).all()


def test_packing_places_every_id_once(docs):
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(encoded("byte_bpe_50k.json")):
        ids, at = np.array([*ids, 1], "<u4"), 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0


def test_byte_level_ids_of_a_million_blanks():
    spec = tokenizer_file("byte_bpe_50k.json")
    text = "a <|endoftext|>" + " " * 1_000_010 + "b"
    assert byte_level_encoder(spec)(text).tolist() == Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids


def test_packing_keeps_examples_whole_within_all_limits(spark):
    rng = np.random.default_rng(4)
    rows = [(i, int(n), int(n * rng.random())) for i, n in enumerate(rng.integers(1, 900, 700))]
    limits = packing.Limits(tokens=1000, segments=4, loss_tokens=500)
    frame = spark.createDataFrame([r for r in rows if r[2] <= 500], "example_id long, n_tokens long, n_loss long").coalesce(1)
    sizes = {r.example_id: r for r in frame.collect()}
    filled = collections.defaultdict(list)
    for r in packing.pack_examples(frame, limits).collect():
        filled[r.sequence_id].append(sizes.pop(r.example_id))
    assert not sizes
    for group in filled.values():
        assert len(group) <= 4 and sum(r.n_tokens for r in group) <= 1000 and sum(r.n_loss for r in group) <= 500


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
