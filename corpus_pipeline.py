"""A corpus from raw documents to piece ids, in stages that each work on what the last one kept.

A stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the ``docs`` of the next.  All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.llm.corpus import stored, written
from skein.llm.decontamination import without_benchmark
from skein.llm.line_dedup import without_repeated_lines
from skein.llm.ngram_join import one_of_each_group
from skein.llm.outliers import sound_documents
from skein.llm.pieces import encode_documents, vocabulary_path


def keep_sound(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return sound_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that repeat earlier ones out of the texts; documents without any others go."""
    return without_repeated_lines(docs).where(r"text is null or text rlike '[^ \\t-\\r]'")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return one_of_each_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain questions of the stored benchmark."""
    return without_benchmark(docs, stored(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turns the texts into piece ids."""
    return encode_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_sound),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to the stored documents."""
    docs = stored(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
