"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents so far, data folder) and returns what it
keeps. Its result is stored and read again before the next stage, so a lost
executor never repeats more than one stage. All stages but the last return the
columns of the documents table; ``n_chars``, where there is such a column,
follows changes of the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.mixing import cyclic_weights, mix
from tablewise.llm.packing import pack_documents
from tablewise.llm.quality import keep_good, train_quality
from tablewise.llm.secrets import label_samples, mask_secrets, train_ratio
from tablewise.llm.simhash import keep_one
from tablewise.session import temporary_folder
from tablewise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and badly written documents."""
    return keep_good(docs, train_quality(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group whose fingerprints nearly agree."""
    return keep_one(docs, shingle=4, max_bits=4)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets inside the texts; no document is dropped."""
    return _counted(mask_secrets(docs, train_ratio(label_samples(docs))))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut and leave out documents so that sources meet their weights."""
    return _counted(mix(docs, cyclic_weights(docs)))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and give every piece its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _counted(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = temporary_folder(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
