"""Tokenizing whole texts inside Spark tasks, with caches that live as long as a worker.

The tokenizer file is read once where the job is planned and travels with the
tasks, so executors need no copy of it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct

import numpy as np

MAX_CACHED_WORDS = 1_000_000

# Characters for which lower-casing and composing are plain: visible ASCII and the letters of Latin-1.
_PLAIN = re.compile(r"[!-~\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
# The tokenizer's own split pattern, stated for those characters after lower-casing.
_PARTS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^a-z0-9\xdf-\xf6\xf8-\xff]+")

# Split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordCounts(dict):
    """Token counts of white-space separated words, filled in as words turn up."""

    def __init__(self, encoder: "WordEncoder"):
        self.encoder = encoder

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        n = self[word] = self.encoder.count(word)
        return n


class WordIds(dict):
    """Token ids (little-endian 16-bit) of white-space separated words."""

    def __init__(self, encoder: "WordEncoder"):
        self.encoder = encoder

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encoder.ids(word)
        return ids


class WordEncoder:
    """A tokenizer that drops white space, applied word by word.

    Its tokens never cross white space, so a text's tokens are those of its
    words, one after another. Words of plain letters go straight to the merge
    model, part by part; all others, such as words with marks to compose or
    special strings, go through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        if spec["model"].get("end_of_word_suffix") != "</w>" or len(spec["model"]["vocab"]) > 65536:
            raise ValueError("only word-end BPE tokenizers of up to 65,536 ids work word by word")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.has_special = re.compile("|".join(special) or r"(?!)").search
        letters = byte_letters()
        self.letters = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(33, 256)}
        self.part_ids: dict[str, bytes] = {}
        self.part_counts: dict[str, int] = {}

    def parts(self, word: bytes) -> list[str] | None:
        text = word.decode()
        if not _PLAIN.fullmatch(text) or self.has_special(text):
            return None
        return _PARTS.findall(text.lower())

    def count(self, word: bytes) -> int:
        parts = self.parts(word)
        if parts is None:
            return len(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        known, total = self.part_counts, 0
        for part in parts:
            n = known.get(part)
            if n is None:
                if len(known) >= MAX_CACHED_WORDS // 2:
                    known.clear()
                n = known[part] = len(self.model.tokenize(part.translate(self.letters)))
            total += n
        return total

    def ids(self, word: bytes) -> bytes:
        parts = self.parts(word)
        if parts is None:
            return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u2").tobytes()
        known, out = self.part_ids, []
        for part in parts:
            ids = known.get(part)
            if ids is None:
                if len(known) >= MAX_CACHED_WORDS // 2:
                    known.clear()
                numbers = [t.id for t in self.model.tokenize(part.translate(self.letters))]
                ids = known[part] = struct.pack(f"<{len(numbers)}H", *numbers)
            out.append(ids)
        return b"".join(out)


def byte_level_encoder(tokenizer_json: str):
    """A function from a text to its ids (numpy uint32) for a byte-level BPE tokenizer.

    Special strings inside a text become their special ids, as the tokenizer's
    own library does by default. That library also encodes the texts that the
    faster one cannot split, such as those with a million blanks in a row.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(tokenizer_json)
    byte_of = {c: b for b, c in byte_letters().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    encoding = tiktoken.Encoding("from-file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                 special_tokens=special)
    whole = Tokenizer.from_str(tokenizer_json)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


_WORKER: dict[tuple[str, str], object] = {}


def in_worker(kind: str, tokenizer_json: str, make):
    """One object per worker and tokenizer, kept for the worker's later tasks."""
    key = (kind, hashlib.sha256(tokenizer_json.encode()).hexdigest())
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = make(tokenizer_json)
    return _WORKER[key]
