"""Convert raw documents to token IDs: filter, deduplicate, redact, mix and encode.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars) and ``labels``
(doc_id, toxic). Each stage reads the previous one's Parquet output under ``spark.checkpoint.dir``.
All stages handle nulls, duplicate rows, extra columns and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsift.jobs.tables import read_table
from colsift.llm.bpe import WordBpe
from colsift.llm.common.steps import stored
from colsift.llm.jaccard_join import drop_near_duplicates
from colsift.llm.mixing import mix_documents
from colsift.llm.secret_scan import redact_secrets
from colsift.llm.toxicity import fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier to the labels and drop toxic documents. Documents without words are kept."""
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster.

    Documents with no words or no ID are not clustered.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the source, language and topic distributions.

    Null is treated as its own category.
    """
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``n_tokens`` and ``ids``. Null or blank text yields no token IDs."""
    return WordBpe().encode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all :data:`STAGES` in order and return the encoded documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"after-{name}")
    return docs
