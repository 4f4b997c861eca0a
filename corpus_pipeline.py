"""Prepares a training corpus from the ``documents`` table of a folder.

The stages run in order.  Each takes the session, the documents that its predecessor
left, and the folder of the input tables; its result is written as Parquet and read
again for the next one.

Verdicts find their rows by a key that is written with the table, since ``doc_id`` may be
null or repeated.  The first stage adds it, the source mix drops it.  Which of two equal
documents stays, and what the mix draws, follows from these keys: runs agree when the table
is read in the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvet.llm.byte_bpe import encode
from rowvet.llm.exact_dedup import exact_duplicates
from rowvet.llm.mixing import mix_sources
from rowvet.llm.near_dedup import near_duplicates
from rowvet.llm.quality_rules import quality_rules
from rowvet.llm.queries import tokenizer_file
from rowvet.session import run_folder
from rowvet.sources.tables import table


KEY = "_row_key"


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, written so that every later read has the same."""
    if KEY in docs.columns:
        return docs
    path = run_folder(spark, "keyed-documents")
    docs.withColumn(KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents, without those whose verdict is not ``kept``."""
    dropped = verdicts.where("not kept").select(F.col(KEY).alias("_dropped"))
    return docs.join(dropped, F.col(KEY) == F.col("_dropped"), "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs = _keyed(spark, docs)
    return _without(docs, quality_rules(docs, id_col=KEY))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs = _keyed(spark, docs)
    return _without(docs, exact_duplicates(docs, id_col=KEY))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80% alike."""
    docs = _keyed(spark, docs)
    return _without(docs, near_duplicates(docs, id_col=KEY))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of the sources; a document taken twice is there twice."""
    docs = _keyed(spark, docs)
    taken = mix_sources(docs, id_col=KEY).where("taken > 0")
    times = taken.select(F.col(KEY).alias("_taken"), (F.col("taken") / F.col("size")).cast("int").alias("_times"))
    repeated = docs.join(times, F.col(KEY) == F.col("_taken")).drop("_taken")
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_copy", "_times", KEY)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with token ids and their places instead of the text."""
    return encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; the results stay in a new run folder."""
    out = run_folder(spark, "corpus")
    docs = table(spark, folder, "documents")
    for i, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
