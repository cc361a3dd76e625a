"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``, and returns those it keeps; the last returns token ids.
``run`` writes every stage's result to the shared folder and reads it again, so a
lost executor costs part of one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import bpe, decontaminate, jobs, neardup, passages, toxicity
from martforge.llm.rows import keyed, packed, restored
from martforge.session import state_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from the labels doesn't find toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels)
    return restored(toxicity.score_toxicity(packed(docs), model).where(F.col("toxicity") < jobs.CUT), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles that agree
    by 80 %), the one with the smallest id, or one without an id where none has
    any; of rows equal in id and text, one."""
    rows = keyed(docs)
    kept = neardup.near_duplicates(rows).where("kept").select("doc_id").distinct()
    return restored(rows.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they repeat from documents with smaller
    ids; those with nothing else are dropped.  Documents without an id come last.
    ``n_chars`` is counted anew."""
    rows = keyed(docs)
    left = passages.without_passages(rows, passages.repeated_passages(rows))
    return restored(left, docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents, with or without an id, that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    rows = keyed(docs)
    found = decontaminate.contaminated(rows, benchmark).select("doc_id").distinct()
    return restored(rows.join(found, "doc_id", "left_anti"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens, ids`` of every document."""
    encoded = bpe.encode_documents(docs.select("doc_id", "text", "lang", "source"), jobs.tokenizer_ranks())
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{state_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
