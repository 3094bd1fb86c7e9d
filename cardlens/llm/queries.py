"""Jobs over a data folder: each runs one operator on a whole table with production settings.

They take the session and the folder that holds documents.parquet, labels.parquet,
benchmark.parquet and embeddings.parquet. Tokenizer files come from the folder that TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import token_store
from cardlens.llm.bpe_codec import encode_and_decode
from cardlens.llm.decontamination import benchmark_overlap
from cardlens.llm.labelled import fold
from cardlens.llm.near_duplicates import near_duplicates
from cardlens.llm.personal_data import KINDS, find_personal_data
from cardlens.llm.quality import GOOD, fit_quality, score_quality
from cardlens.llm.repeated_text import remove_repeats
from cardlens.llm.simhash import near_copies
from cardlens.llm.suffix_tree_lm import score_texts
from cardlens.llm.toxicity import fit_toxicity, score_toxicity
from cardlens.llm.vector_search import top_inner_products
from cardlens.session import work_path

#: Ends each document in the stored token ids.
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    coded = encode_and_decode(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the ids of all documents to a token store and sums up what is read back."""
    path = work_path(spark, "token-store")
    token_store.write_tokens(_table(spark, sf_dir, "documents"), path,
                             _tokenizer("byte_bpe_50k.json"), END_OF_DOCUMENT)
    tokens = token_store.read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids"))
    return token_store.add_starts(tokens.drop("ids"), path).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they come from."""
    found = benchmark_overlap(_table(spark, sf_dir, "documents"),
                              _table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    documents = _table(spark, sf_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = fit_toxicity(documents, _table(spark, sf_dir, "labels").where(~held_out))
    return score_toxicity(documents.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from training."""
    documents = _table(spark, sf_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_quality(documents, _table(spark, sf_dir, "labels").where(~held_out))
    return score_quality(documents.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_inner_products(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of plain cases, and all spans."""
    found = find_personal_data(_table(spark, sf_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")

    place = F.transform(F.concat("plain", "added"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(joined(F.col("plain")), 256).alias("base_sha256"),
                        joined(F.array_sort(place)).alias("spans"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of copies and similar texts of every document, and how many it is linked to."""
    return near_duplicates(_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "n_links")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the ids is held out from training."""
    held_out = fold("doc_id", 10) == 0
    return score_texts(_table(spark, sf_dir, "documents"), ~held_out).withColumn(
        "held_out", held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                                     "base_score", "score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    return remove_repeats(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s:
                                         n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the least document that close ones connect it with."""
    bits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_copies(_table(spark, sf_dir, "documents")).select(
        "doc_id", bits.alias("fingerprint"), "component_id")
