"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The documents' fold: crc32 of the id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` documents that have a label.

    Which ones is decided by a hash of the id, so it doesn't depend on how the
    rows are stored.  Rows without an id or label, and further rows of an id, are
    left out.  The sampled ids are few by construction, so the documents are
    scanned in place rather than shuffled.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows).groupBy("doc_id").agg(F.max("label").alias("label"))
    found = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    return found
