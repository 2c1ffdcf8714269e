"""The operators applied to the tables of a data folder, one job each.

Every job reads its whole table and returns one row per document, piece, page or
vector. Token ids appear as checksums here; the operators themselves return or
store the real texts, spans and ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm import centroid_clusters, exact_dedup, grammar_store, mixing, packing, page_text, personal_data
from depotlens.llm import quality, secret_scan, shingle_join, source_divergence, token_counts, vector_dedup
from depotlens.llm.rows import ROW, with_stored_row_key
from depotlens.llm.tokenization import tokenizer_file
from depotlens.session import checkpoint_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
GOOD_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.AttentionModel | None:
    """The quality classifier, fitted on labels outside the held-out fifth."""
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.train(docs, labels)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of up to 2,048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return shingle_join.join_similar(table(spark, data_dir, "documents"), width=3, percent=90).drop(ROW)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by position."""
    return secret_scan.scan_secrets(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at their target weights takes."""
    mixed = mixing.mix(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which one stays."""
    return exact_dedup.text_groups(with_stored_row_key(table(spark, data_dir, "documents").select("doc_id", "text"))).drop(ROW)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(table(spark, data_dir, "pages"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vector_dedup.link_vectors(table(spark, data_dir, "embeddings"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a compressed token store and read every one back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    grammar_store.write_token_store(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER), path)
    return grammar_store.read_token_store(spark.read.parquet(path))


def compared_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, and by which words."""
    return source_divergence.compare_sources(table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by position."""
    return personal_data.count_personal_data(table(spark, data_dir, "documents"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding after five rounds with 40 centroids."""
    return centroid_clusters.cluster_vectors(table(spark, data_dir, "embeddings"))
