"""From raw documents to token shards.

Documents in no known language go, one document of each group of near
duplicates stays, documents with benchmark passages go, credentials are masked,
and what is left is encoded. Every stage is a function of a session, the
documents and the folder of landed tables; its result is written, and read
again by the next stage, so a lost executor or a stopped run costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, language, near_duplicates, secret_scan
from strata.llm.queries import word_vocabulary
from strata.llm.staging import staged
from strata.operators.enrich import sized_broadcast
from strata.session import shared_root

# Mean chance below which a text is in none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.35


def _packed(docs: DataFrame) -> DataFrame:
    """The texts beside their whole rows, whose columns then clash with nothing that is added."""
    return docs.select("text", F.struct("*").alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages.

    Null texts and those without a letter are in none, so they go. Repeated
    rows are judged alike.
    """
    found = language.identify(_packed(docs), language.fit(docs))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.filter(known).select("row.*")


def _without(docs: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    """Documents whose id is not among ``ids``; rows without an id stay."""
    return docs.join(sized_broadcast(staged(ids.distinct(), label)), "doc_id", "left_anti").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of rows that repeat an id, one stays.
    """
    groups = near_duplicates.near_duplicates(docs)
    single = _without(docs, groups.filter("NOT kept").select("doc_id"), "copies")
    repeated = docs.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1").select("doc_id")
    repeated = staged(repeated, "repeated")
    if repeated.isEmpty():
        return single
    once = single.join(sized_broadcast(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _without(single, repeated, "repeated").union(once.select(*docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark.

    Null and empty texts hold none; all rows of an id go if one of them does.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.find_contamination(docs, benchmark)
    return _without(docs, found.filter("n_hit > 0").select("doc_id"), "leaks")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their text and its length counted anew."""
    text = F.col("redacted_text")
    row = F.col("row").withField("text", text).withField("n_chars", F.length(text).cast("bigint"))
    return secret_scan.find_secrets(_packed(docs)).select(row.alias("row")).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them.

    A null text counts as empty and has no tokens.
    """
    return bpe.encode_texts(docs, word_vocabulary())


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``sf_dir``."""
    shared_root(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
