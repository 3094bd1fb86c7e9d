"""Prepares documents for training a language model.

Toxic documents go, one document of each group of near duplicates stays, documents that repeat
benchmark passages go, personal data is replaced by its kind, and the texts are turned into token
ids. Each stage takes the session, the documents that the stage before it kept, and the folder
with labels.parquet and benchmark.parquet. All but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.bpe_codec import encode_and_decode
from cardlens.llm.decontamination import drop_contaminated
from cardlens.llm.near_duplicates import drop_near_duplicates
from cardlens.llm.personal_data import redact
from cardlens.llm.tables import stored
from cardlens.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier scores 0.5 or more."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = "_".join(["toxicity", *docs.columns])  # no column has this name
    return score_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least doc_id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew."""
    clean = redact(docs)
    if "n_chars" not in docs.columns:
        return clean
    length = F.coalesce(F.char_length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers, and what they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(docs, path)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of each group of near duplicates", keep_one_of_each),
    ("drop documents with benchmark passages", drop_benchmark_passages),
    ("replace personal data", replace_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
