"""From raw documents to packed training sequences, in four stages.

Each stage takes the session, the documents that the stage before it kept and the
dataset folder.  It returns documents with the same columns; the last one returns
packed pieces.  ``run`` writes each result to the shared folder before the next stage
reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from botsift.llm import language_id, packing, repeated_text, shingle_join
from botsift.llm.byte_tokens import vocabulary_path
from botsift.session import fresh_path
from botsift.sources.tables import read_table

#: A document is kept if its language is at least this certain.
LEAST_CERTAIN = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, and those whose language can't be told.

    The network learns from the ``lang`` values at hand.  Without any, nothing can be
    judged by it, and only documents without a letter are dropped.
    """
    network = language_id.fit_languages(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    asked = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").alias("body"))
    judged = language_id.identify_languages(asked, network, text="body")
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_CERTAIN)
    return judged.where(known).select("doc.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates.

    Rows that repeat an id with another text are told apart by the text's hash.
    """
    key = F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("document_key", key)
    found = shingle_join.near_duplicate_texts(keyed, key="document_key")
    kept = found.where(F.col("document_key").eqNullSafe(F.col("component_id"))).select(
        F.xxhash64("document_key").alias("row_hash"), F.col("document_key.text_hash").alias("text_hash")).distinct()
    rows = keyed.select(*docs.columns, F.xxhash64("document_key").alias("row_hash"), "document_key.text_hash")
    return rows.join(kept, ["row_hash", "text_hash"], "left_semi").dropDuplicates(["row_hash", "text_hash"]).select(
        *docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 200 bytes or more that occur more than once, and documents that are nothing else.

    Characters cut in half are dropped, and ``n_chars`` follows the new text.
    """
    others = [c for c in docs.columns if c != "text"]
    cut = repeated_text.remove_repeats(docs.select(F.struct(*others).alias("other"), "text"), key="other")
    left = cut.where(F.length("kept") > 0).select("other.*", repeated_text.whole_characters(F.col("kept")).alias("text"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024, one row for each piece."""
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
