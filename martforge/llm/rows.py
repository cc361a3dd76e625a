"""Rows of a document table under keys of their own.

Tables may repeat an id for different texts, lack ids, and have columns of any name.
Steps that decide by id work on ``keyed`` rows, so that what is found in one text never
happens to another, and ``restored`` gives the table its columns back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import stored


def packed(docs: DataFrame) -> DataFrame:
    """``text, rest``: all other columns of ``docs`` together in one."""
    return docs.select("text", F.struct(*(docs[f"`{c}`"].alias(c) for c in docs.columns if c != "text")).alias("rest"))


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The table that ``rows`` were packed from, with the given columns."""
    return rows.select(*(F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in columns))


def keyed(docs: DataFrame) -> DataFrame:
    """``packed`` rows with a ``doc_id`` that only rows of equal id and text share.

    It is the document's own id.  Where an id stands with several texts, one of them
    keeps it; the others, and rows without an id, get a hash of id and text above
    2**62, so that they come after the documents with ordinary ids.
    """
    rows = packed(docs).withColumn("own", F.col("rest.doc_id").cast("long"))
    mark = F.xxhash64("own", "text")
    several = rows.where("own is not null").groupBy("own").agg(F.min(mark).alias("first"), F.max(mark).alias("last")).where("first < last")
    # Written out, the table has a known size, by which Spark chooses the join.
    joined = rows.join(stored(several.drop("last")), "own", "left")
    other = F.col("own").isNull() | (F.col("first").isNotNull() & (F.col("first") != mark))
    spare = mark.bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    return joined.select(F.when(other, spare).otherwise(F.col("own")).alias("doc_id"), "text", "rest")
