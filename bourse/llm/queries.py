"""The corpus operators over a folder of Parquet tables, each over its whole table.

Each function takes a session and ``root``, the folder that holds
``documents.parquet``, ``pages.parquet``, ``embeddings.parquet`` and
``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import (
    decontamination,
    language,
    language_model,
    licenses,
    middles,
    neighbours,
    personal_data,
    pieces,
    simhash,
    syncmers,
    token_files,
    vector_codes,
    warc,
)
from bourse.llm.batches import tokenizer_file
from bourse.operators.joins import bounded_broadcast
from bourse.session import checkpoint_root, run_dir
from bourse.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as sampled SentencePiece ids, and the text that these spell."""
    return pieces.encode_and_decode(read_table(spark, root, "documents"), tokenizer_file(PIECE_MODEL))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document: three-word shingles, at most two bits apart."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in a document, with its place and the share of the notice that is there."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a benchmark item in a document, with its place and edit distance."""
    return decontamination.find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document (``doc_id`` set) and web page (``page_id`` set), judged together."""
    docs = read_table(spark, root, "documents")
    records = language.document_records(docs).unionByName(
        language.page_records(read_table(spark, root, "pages")), allowMissingColumns=True)
    return language.identify_language(records, ["doc_id", "page_id"], language.learn_text_model(docs))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the base spans, and all spans."""
    return personal_data.personal_data_report(read_table(spark, root, "documents")).withColumn("doc_id", F.col("doc_id").cast("long"))


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write every document as token ids to files, and read its place, length and checksum back."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), folder, tokenizer_file(BYTE_TOKENIZER).decode())
    return token_files.read_token_files(spark, folder, with_ids=False)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives, make these seekable, and read all records back."""
    folder = run_dir(spark, "archives")
    warc.write_whole_file_archives(read_table(spark, root, "pages"), f"{folder}/whole", revisit_from=0)
    warc.normalise(spark, f"{folder}/whole", f"{folder}/members")
    return warc.read_archives(spark, f"{folder}/members").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of near copies of every embedding, among those with the same label."""
    return neighbours.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under the word-pair model and under single words."""
    return language_model.score_documents(read_table(spark, root, "documents"))


def syncmer_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited version and to the next document."""
    return syncmers.compare_with_edits(read_table(spark, root, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def vector_codes_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Short code of every usable embedding with its error, and the error of all embeddings of its label."""
    embeddings = read_table(spark, root, "embeddings")
    codebooks = vector_codes.learn_codebooks(embeddings)
    checkpoint_root(spark)
    coded = vector_codes.encode(embeddings, codebooks, keep=("label",)).checkpoint()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))


def fill_in_middle_samples(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle sample of every document, by digest, with the digest of the text restored from it."""
    return middles.fill_in_middle(read_table(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("sample", 256).alias("output_sha256"),
        F.sha2(middles.restored(), 256).alias("restored_sha256"))
