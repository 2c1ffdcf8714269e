"""Token counts by a two-tier lookup inside the map tasks, without any shuffle.

The first tier is a compact table of frequent words and their token counts,
broadcast to every task. The second is each worker's own cache: a word found in
neither is encoded once and remembered.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.tokenization import WordCounts, WordEncoder, byte_letters, in_worker


def frequent_words(tokenizer_json: str) -> dict[bytes, int]:
    """Token counts of the whole words in the tokenizer's vocabulary.

    A vocabulary lists the words that were frequent where it was learned. Its
    size bounds the table, whatever the size of the corpus.
    """
    encoder = WordEncoder(tokenizer_json)
    byte_of = {c: b for b, c in byte_letters().items()}
    table = {}
    for token in json.loads(tokenizer_json)["model"]["vocab"]:
        if token.endswith("</w>") and all(c in byte_of for c in token[:-4]):
            word = bytes(byte_of[c] for c in token[:-4])
            if word.isalpha():
                table[word] = encoder.count(word)
                table[word.capitalize()] = encoder.count(word.capitalize())
    return table


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) per row.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows give repeated
    results, other columns are ignored, and an empty table gives an empty one.
    """
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_words(tokenizer_json))
    spec = spark.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = frequent.value
        second = in_worker("counts", spec.value, lambda text: WordCounts(WordEncoder(text)))
        find, encode = first.get, second.__getitem__
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in batch.column(1).to_pylist():
                total = 0
                for word in text.split():
                    total += find(word) or encode(word)
                n_bytes.append(len(text))
                n_tokens.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(count, f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
