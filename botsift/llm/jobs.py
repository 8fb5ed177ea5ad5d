"""The operations of this package applied to the tables of a dataset folder.

Each job takes the session and a folder of ``<table>.parquet``, works on the whole
table and returns digests of the operation's output next to the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from botsift.llm import (byte_bpe, language_id, mixing_model, packing, repeated_text, shingle_join,
                         token_alignment, token_counts, toxicity, vector_dedup, vector_search)
from botsift.llm.byte_tokens import vocabulary_path
from botsift.sources.tables import read_table


def fold(key: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Returns doc_id, held_out, lang_pred and score.  Documents without an id are
    neither held out nor learned from.
    """
    documents = read_table(spark, sf_dir, "documents")
    network = language_id.fit_languages(documents.where(fold(F.col("doc_id"), 3) != 1))
    asked = documents.select("doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "text")
    return language_id.identify_languages(asked, network)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return shingle_join.near_duplicate_texts(read_table(spark, sf_dir, "documents"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 1, F.lit(False))
    return mixing_model.score_texts(documents.select("doc_id", "text", held_out.alias("held_out")))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with equal labels."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 embeddings of largest inner product for every twentieth id."""
    return vector_search.nearest_vectors(read_table(spark, sf_dir, "embeddings"))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Greedy word-piece length of every document (doc_id, n_tokens)."""
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return token_counts.token_counts(read_table(spark, sf_dir, "documents"), path)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode(read_table(spark, sf_dir, "documents").select("doc_id", "text"), path)
    decoded = byte_bpe.decode(encoded.select("doc_id", "ids"), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents laid in sequences of 1024 tokens, one row for each piece, with a checksum of its ids."""
    path = vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur again in the corpus."""
    cut = repeated_text.remove_repeats(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_vocabulary_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how common those overlaps are."""
    aligned = token_alignment.align_vocabularies(
        read_table(spark, sf_dir, "documents"), vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir),
        vocabulary_path("piece_bpe_32k.model", tokenizer_dir), keep_groups=False)
    return aligned.select("doc_id", *token_alignment.COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them.

    Returns doc_id, held_out, score and predicted.  Documents without an id are neither held
    out nor learned from.
    """
    documents = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").where(fold(F.col("doc_id"), 5) != 0)
    model = toxicity.fit_toxicity(documents, labels)
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
