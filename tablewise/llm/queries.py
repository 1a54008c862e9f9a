"""The operators over whole tables, one function of (spark, data folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.embeddings import near_vectors
from tablewise.llm.languages import identify_languages, train_languages
from tablewise.llm.mixing import cyclic_weights, plan_mix
from tablewise.llm.packing import pack_documents
from tablewise.llm.quality import rate_quality, train_quality
from tablewise.llm.repeats import BYTES, WORDS, remove_repeats
from tablewise.llm.secrets import KINDS, find_secrets, label_samples, spans_text, train_ratio
from tablewise.llm.simhash import near_duplicates
from tablewise.sources.tables import read_table


def sources_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document by a mix of all sources with weights 1, 2, 3 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = plan_mix(docs, cyclic_weights(docs))
    return plan.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                       F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return rate_quality(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them.

    ``held_out`` marks the other fifth, on which accuracy can be measured.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_packed(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, data_dir, "documents"), ranks)


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of all secrets in every document; those found by pattern also counted and digested."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_ratio(label_samples(docs)))
    by_pattern = F.filter("secrets", lambda s: s["rank"] < 3)
    ranks = F.col("secrets.rank")
    counts = [F.size(F.filter(ranks, lambda r: r == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(spans_text(by_pattern), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words that runs of 20 words of an earlier place cover."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), WORDS)
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes that 50-byte strings of earlier documents cover."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), BYTES)
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates of every embedding at a cosine of 0.9, and their groups."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
