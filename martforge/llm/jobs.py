"""Jobs over the document and page tables, each ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import bpe, decontaminate, identifiers, language, neardup, pages, passages, quality, ranking, shards, simhash, toxicity
from martforge.llm.labelled import fold

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# A document counts as label 1 from this score on.
CUT = 0.3


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual vocabulary in ``folder``, by default the one
    that the environment variable TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree by 80 % or more."""
    return neardup.near_duplicates(_table(spark, tables_dir, "documents"), width=2, threshold=0.8)


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_text(_table(spark, tables_dir, "pages"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels.where(fold("doc_id", 5) != 0)))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    found = language.predict_language(docs, language.fit_language(docs.where(fold("doc_id", 3) != 1)))
    return found.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontaminate.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, to compare tokenizers."""
    return bpe.token_digests(_table(spark, tables_dir, "documents"), tokenizer_ranks())


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that documents repeat from others."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def fingerprint_robustness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions of them; every
    fiftieth document is also looked up among all others."""
    return simhash.edit_robustness(_table(spark, tables_dir, "documents"), queried=F.col("doc_id") % 50 == 0)


def training_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences in training order."""
    return shards.training_shards(_table(spark, tables_dir, "documents"), tokenizer_ranks())


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from three quarters of the labels."""
    docs, labels = _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(fold("doc_id", 4) != 2)))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= CUT).cast("int").alias("predicted")
    )


def benchmark_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, by their terms."""
    return ranking.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)


def identifiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal identifiers of all documents: how many plain ones of each kind, a digest
    of their places, and the places of all, disguised ones included."""
    found = identifiers.find_identifiers(_table(spark, tables_dir, "documents"))
    plain = F.filter("spans", lambda span: ~span["disguised"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda span: span["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in identifiers.KINDS]
    return found.select("doc_id", *counts, F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
