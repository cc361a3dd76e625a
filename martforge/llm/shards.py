"""Token sequences in training order, as fixed-stride shards.

Documents are tokenized and packed into sequences of equal length.  A keyed
Feistel permutation gives every sequence its slot in the training order; cycle
walking keeps the slots dense, so any slot can be computed without a shuffled
list.  Ranges of slots are written as shards in which each sequence takes the
same number of bytes: a reader goes through them in order, and resumes at any
slot by its number alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.bpe import PATTERN
from martforge.llm.textarrays import mix
from martforge.session import materialize

ROUNDS = 4


def permuted(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """Slots of the sequences ``index``: a permutation of ``range(total)`` that
    ``key`` selects.  Values that leave the range go round again."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 32)) * np.uint64(2_654_435_761))
    slots = index.astype(np.uint64)
    open_ = np.arange(len(slots))
    while len(open_):
        left, right = slots[open_] >> half, slots[open_] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        slots[open_] = left << half | right
        open_ = open_[slots[open_] >= total]
    return slots.astype(np.int64)


def packed_sequences(docs: DataFrame, ranks: dict[bytes, int], length: int) -> DataFrame:
    """``part, place, tokens``: the texts of ``docs`` as sequences of ``length``
    tokens, numbered within each task.  A document ends with a token one above
    the highest rank; documents follow each other without gaps, and only the last
    sequence of a task is filled up with that token.  NULL and empty texts add
    nothing."""
    ending = max(ranks.values()) + 1
    kind = token_type(ranks)
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=sent.value, special_tokens={})
        part, place, held = TaskContext.get().partitionId(), 0, np.zeros(0, kind)

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal place
            count = len(tokens) // length
            raw = pa.py_buffer(tokens[: count * length].tobytes())
            bounds = np.arange(count + 1, dtype=np.int32) * length * kind.itemsize
            column = pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(bounds.tobytes()), raw])
            numbers = pa.array(np.arange(place, place + count))
            place += count
            return pa.RecordBatch.from_arrays([pa.array(np.full(count, part)), numbers, column], ["part", "place", "tokens"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                pieces = [held]
                for text in batch.column(0).slice(at, 500).to_pylist():
                    if text:
                        pieces += [np.array(encoder.encode_ordinary(text), kind), np.array([ending], kind)]
                tokens = np.concatenate(pieces)
                yield rows(tokens)
                held = tokens[len(tokens) // length * length :]
        if len(held):
            yield rows(np.concatenate([held, np.full(length - len(held), ending, kind)]))

    return docs.select(F.col("text").cast("string")).mapInArrow(work, "part long, place long, tokens binary")


def token_type(ranks: dict[bytes, int]) -> np.dtype:
    """Smallest unsigned type that holds every rank and the ending token."""
    return np.dtype("<u2" if max(ranks.values()) + 1 < 1 << 16 else "<u4")


def training_shards(
    docs: DataFrame, ranks: dict[bytes, int], length: int = 1024, shard_sequences: int = 512, key: int = 1
) -> DataFrame:
    """``shard, first_slot, sequences, payload`` of all texts of ``docs``.

    ``payload`` holds the tokens of slots ``first_slot`` onwards, each sequence
    ``length`` little-endian numbers of ``token_type(ranks)``; only the last shard
    may be shorter.  An empty table gives no shard.
    """
    spark = docs.sparkSession
    packed = materialize(packed_sequences(docs, ranks, length))
    # One row for each task that made sequences, to number them through.
    counts = packed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    before = np.concatenate([[0], np.cumsum([r["n"] for r in counts], dtype=np.int64)])
    total = int(before[-1])
    firsts = spark.createDataFrame([(r["part"], int(b)) for r, b in zip(counts, before, strict=False)], "part long, before long")

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    placed = packed.join(F.broadcast(firsts), "part").select(slot(F.col("before") + F.col("place")).alias("slot"), "tokens")
    shards = max(1, -(-total // shard_sequences))
    parts = min(shards, max(packed.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, held = None, 0, []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"shard": [shard], "first_slot": [first], "sequences": [len(held)], "payload": [b"".join(held)]}
            )

        for batch in batches:
            for now, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if now // shard_sequences != shard:
                    if held:
                        yield row()
                    shard, first, held = now // shard_sequences, now, []
                held.append(tokens)
        if held:
            yield row()

    return (
        placed.repartitionByRange(parts, F.floor(F.col("slot") / shard_sequences))
        .sortWithinPartitions("slot")
        .mapInArrow(work, "shard long, first_slot long, sequences long, payload binary")
    )


def read_sequences(shards: DataFrame, ranks: dict[bytes, int], length: int, start: int = 0) -> DataFrame:
    """``slot, ids`` of all sequences from slot ``start`` on."""
    kind = token_type(ranks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, payload in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = np.frombuffer(payload, kind).reshape(-1, length).astype(np.int32)
                slots = first + np.arange(len(tokens))
                late = slots >= start
                yield pa.RecordBatch.from_arrays([pa.array(slots[late]), pa.array(list(tokens[late]), pa.list_(pa.int32()))], ["slot", "ids"])

    live = shards.where(F.col("first_slot") + F.col("sequences") > start)
    return live.select("first_slot", "payload").mapInArrow(work, "slot long, ids array<int>")
