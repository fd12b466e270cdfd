"""Each operator of this package applied to the tables of a folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    decontamination,
    filter_audit,
    interpolated_lm,
    language_id,
    line_dedup,
    merkle_manifest,
    multiset_hash,
    piece_bpe,
    quality_cnn,
    simhash_dedup,
    token_store,
    unigram_count,
    word_bpe,
)
from staylens.sources.store import work_folder
from staylens.sources.tables import read_table


def _remainder(n: int) -> Column:
    """Splits documents by a checksum of their id; null ids count as 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(0))


def tokenizer_file(name: str) -> str:
    """A public tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", _remainder(4) == 2)
    profiles = language_id.language_profiles(docs.where(~F.col("held_out")))
    return language_id.identify_language(docs, profiles, ["doc_id", "held_out"])


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text they decode to."""
    return word_bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), ["doc_id"])


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document by a model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", _remainder(10) == 0)
    return interpolated_lm.score_documents(docs, ["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, most=3)


def benchmark_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's share of benchmark text, by windows of ten words."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contaminated_documents(docs, items, window=10)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how alike they are."""
    return multiset_hash.edited_documents(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats, exactly or nearly."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens a unigram tokenizer of 32,000 pieces makes of every document."""
    vocabulary = unigram_count.ranked_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return unigram_count.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary, ["doc_id"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out from learning."""
    docs, labels = (read_table(spark, tables_dir, name).withColumn("held_out", _remainder(5) == 0) for name in ("documents", "labels"))
    network = quality_cnn.train_quality(docs, labels.where(~F.col("held_out")))
    return quality_cnn.score_quality(docs, network, ["doc_id", "held_out"])


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in compressed token files, read back from them."""
    folder = work_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder, end=2)
    return token_store.read_tokens(spark, folder)


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of every document's ids in a vocabulary of merged pieces, and of their decoded text."""
    found = piece_bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes in every language, for every order in which they can run."""
    return filter_audit.filter_interactions(*(read_table(spark, tables_dir, name) for name in ("documents", "labels")))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle tree over all documents, tried out: a third of them are checked with a text in lower case."""
    docs = read_table(spark, tables_dir, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf, changed = (merkle_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text) for text in (F.col("text"), lower))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(_remainder(3) == 0, changed).alias("changed_leaf"))
    found = merkle_manifest.manifest(leaves, "lang", ["doc_id"], "leaf")
    proof = F.sha2(merkle_manifest.proof_text(F.col("proof")), 256).alias("proof_sha256")
    root = merkle_manifest.folded(F.coalesce("changed_leaf", "leaf"), F.col("proof")).alias("folded_root")
    return found.select("doc_id", "leaf", "subroot", "root", proof, root).withColumn("verified", F.col("folded_root") == F.col("root"))
