"""The text operators over the tables of a data folder, with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrlens.llm.decontaminate import benchmark_matches
from adrlens.llm.licenses import document_licenses
from adrlens.llm.masked_lm import fit_masked_lm, score_documents
from adrlens.llm.mixing import plan_mixture, words_taken
from adrlens.llm.near_duplicates import near_duplicate_groups
from adrlens.llm.packing import pack_pieces, token_pieces
from adrlens.llm.quality import fit_quality, score_quality
from adrlens.llm.ranked_search import search_documents
from adrlens.llm.repeats import remove_repeats
from adrlens.llm.toxicity import fit_toxicity, score_toxicity
from adrlens.llm.vectors import similar_vectors
from adrlens.sources.tables import read_table

FOLDS = 5


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licence that its whole text is, and those that a line of it grants."""
    return document_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is prose rather than junk, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs), "score")
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("keep"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the number of edited words."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def in_test_fold(doc_id) -> F.Column:
    """Whether a document's labels are kept for testing: one fold in five, by the id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity, by a model that has not seen the labels of the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~in_test_fold(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words go because an earlier document has their passage, and a digest of what stays."""
    kept = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the summed log-probability of its words, each given its neighbours."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, fit_masked_lm(docs))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its links to vectors of the same label, their component and whether it stands for it."""
    return similar_vectors(read_table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words a mixture with the target weights takes."""
    placed, pieces = plan_mixture(read_table(spark, data_dir, "documents"))
    return words_taken(placed, pieces).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near-duplicates, named by the smallest id, and whether it stands for the group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("group_id"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per piece of a document's tokens: a checksum of its ids and its place in the training sequences."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per benchmark item: the 50 documents that rank highest for its terms."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
