"""From raw documents to training samples: each stage works on what the one before kept.

``run`` writes every stage's result to the shared folder and reads it back for
the next, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.llm import decontamination, language, personal_data, pieces, simhash
from bourse.llm.batches import tokenizer_file
from bourse.llm.queries import PIECE_MODEL
from bourse.session import run_dir
from bourse.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled documents cover."""
    return language.drop_unknown_languages(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_bits=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact_personal_data(docs)


def training_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sampled piece ids of each document, and the text that they spell."""
    return pieces.encode_and_decode(docs, tokenizer_file(PIECE_MODEL), keep=("lang", "source"))


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_near_copies),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("pieces", training_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``."""
    docs, folder = read_table(spark, root, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
