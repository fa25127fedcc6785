"""The operators over a folder of landed tables, with their production settings.

Each function takes a session and the folder, works on whole tables and whole
texts, and returns figures and digests small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    article,
    bpe,
    decontaminate,
    language,
    near_duplicates,
    personal_data,
    prefix_tokens,
    quality,
    secret_scan,
    top_k,
    vector_groups,
)
from strata.llm.vocabulary import read_definition
from strata.session import shared_root

NEIGHBOURS = 20
TOKEN_LIMIT = 2048
# Scores from which a document counts as good, and as toxic.
GOOD, TOXIC = 0.5, 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    shared_root(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_vocabulary() -> str:
    """The word-end vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding, in steps of 1/64."""
    rows = _table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = rows.filter(F.col("embedding").isNotNull() & finite).select("vec_id", steps.alias("steps"))
    return top_k.exact_top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, NEIGHBOURS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, by kind and place."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(secret_scan.of_kinds("secrets", k)).cast("bigint").alias(f"n_{k}") for k in secret_scan.KINDS]
    strong = secret_scan.joined(secret_scan.of_kinds("secrets", *secret_scan.KINDS[:3]))
    return found.select(
        "doc_id", *counts[:3], _sha256(strong).alias("base_sha256"), secret_scan.joined("secrets").alias("spans"), counts[3]
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = article.extract_articles(_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of each document, and whether it is fit for training."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    models = {target: quality.train(documents, labels, target) for target in ("quality", "toxic")}
    scored = quality.score(documents, models)
    return scored.withColumn("kept", (F.col("quality") >= GOOD) & (F.col("toxic") < TOXIC))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents"), word_vocabulary())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256")
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and how much of it fits the limit."""
    counted = prefix_tokens.count_prefixes(_table(spark, data_dir, "documents"), word_vocabulary())
    total = prefix_tokens.total("prefix_tokens")
    return counted.select(
        "doc_id",
        "n_bytes",
        total.alias("n_tokens"),
        (total > TOKEN_LIMIT).alias("over_limit"),
        prefix_tokens.chars_within("prefix_tokens", TOKEN_LIMIT).alias("chars_within_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held = language.held_out(F.col("doc_id"))
    network = language.fit(documents.filter(~held))
    found = language.identify(documents.select("doc_id", "text"), network)
    return found.select("doc_id", held.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates, and which document of each stays."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, and which vector of each stays."""
    return vector_groups.vector_groups(_table(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, by kind and place."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    counts = [
        F.size(secret_scan.of_kinds("found", k)).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS
    ]
    formed = secret_scan.joined(secret_scan.of_kinds("found", *personal_data.KINDS[:4]))
    return found.select(
        "doc_id", *counts[:4], _sha256(formed).alias("base_sha256"), secret_scan.joined("found").alias("spans"), counts[4]
    )
