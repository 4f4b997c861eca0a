"""Ready-made jobs over the ``documents``, ``labels`` and ``pages`` tables of a folder.

Each is a function of the session and the folder.  Tokenizer files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvet.llm.byte_bpe import decode, encode
from rowvet.llm.exact_dedup import exact_duplicates
from rowvet.llm.katz import language_model_scores
from rowvet.llm.mixing import mix_sources
from rowvet.llm.near_dedup import near_duplicates
from rowvet.llm.neighbours import nearest_vectors
from rowvet.llm.page_text import main_text
from rowvet.llm.quality_rules import quality_rules
from rowvet.llm.repeats import repeated_passages
from rowvet.llm.token_counts import token_counts
from rowvet.llm.toxicity import toxicity_scores
from rowvet.llm.words import without_spaces
from rowvet.sources.tables import table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int, which: int) -> Column:
    """Whether a document falls into one fold of a split by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == which


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that other documents hold too."""
    return repeated_passages(table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(table(spark, folder, "pages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(documents, ranks, offsets=False), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are 85% alike or more."""
    return near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that differ in white space at most, with digests of their texts."""
    documents = table(spark, folder, "documents")
    digest = F.sha2(without_spaces(F.col("text")), 256)
    return exact_duplicates(documents.withColumn("text_sha256", digest), carry=("text_sha256",))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of the sources at weights 5, 2, 1 takes."""
    return mix_sources(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; the labels of every third are held out."""
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), _fold(3, 1))


def document_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; every seventh is held out of training."""
    return language_model_scores(table(spark, folder, "documents"), _fold(7, 2))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every embedding whose id is divisible by 20."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
