"""Near-duplicate documents by HyperMinHash signatures.

A document is the set of its word shingles.  Each of its registers keeps the
smallest hash of the set under the register's own hash function, stored as the
number of leading zeros and ten mantissa bits in two bytes.  Runs of registers
form bands; documents that share a band are candidates.  A candidate pair whose
estimated Jaccard similarity, corrected for registers that agree by chance, lies
far below the threshold is dropped, and every other pair is confirmed on the
full shingle sets.

Documents with equal sets are one node from the start.  A band shared by many
documents never yields all their pairs: each round compares its members with two
of them only, and documents already linked, directly or through others, are not
compared again.  After some rounds the documents that still share a band with
another component are compared in blocks, from which only links come out.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.textarrays import Block, blocks, mix
from martforge.operators.components import connected_components
from martforge.session import materialize

REGISTERS, BAND = 160, 5
MANTISSA = 10
# Slack of the estimate, in standard deviations at the threshold.
SLACK = 6.0

# Rounds in which the members of a band are compared with two of them.
PIVOT_ROUNDS = 3
# Bytes of text in a block of the last comparison; a task compares two blocks.
PAIR_BYTES = 4 << 20

_MULTIPLIERS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.  Words are split at ASCII
    white space with A to Z lower-cased; a text of fewer than ``width`` words is
    one shingle, one without words has none."""
    block = block.lowered()
    starts, ends, bounds = block.words()
    words = block.hashes(starts, ends)
    rolled = words.copy()
    for step in range(1, width):
        if len(words) > step:
            rolled[:-step] = mix(rolled[:-step] * np.uint64(1_000_003) + words[step:])
    sets = []
    for i in range(block.rows):
        low, high = bounds[i], bounds[i + 1]
        if high - low >= width:
            sets.append(np.unique(rolled[low : high - width + 1]))
        else:
            value = words[low : min(low + 1, high)].copy()
            for word in words[low + 1 : high]:
                value = mix(value * np.uint64(1_000_003) + word)
            sets.append(mix(value + np.uint64(high - low)))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set: leading zeros of the smallest hash in
    the upper bits, the bits after its first one below them."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (_MULTIPLIERS[:, None] * short[at : at + 1024]).min(axis=1), out=least)
    fraction, exponent = np.frexp(least.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA)).clip(0).astype(np.uint16)
    return ((32 - exponent).astype(np.uint16) << MANTISSA) | mantissa


def estimate(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Jaccard estimates of signature pairs (one a row).  Two registers with
    different minima still agree now and then; their expected share, which
    depends on the mantissa's width and the ratio of the sizes, is taken off."""
    ratio = left_size / right_size
    chance = 0.1699 * 2.0**-MANTISSA * 4 * ratio / (1 + ratio) ** 2
    return ((left == right).mean(axis=1) - chance) / (1 - chance)


def document_signatures(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``doc_id, n_shingles, text_key, set_key, signature, bands`` for each
    row of ``docs``; the last three are NULL where a text has no words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = shingle_sets(block, width)
                full = [s for s in sets if len(s)]
                keys = iter([np.array([s.sum(), mix(s).sum() + np.uint64(len(s))]).tobytes() for s in full])
                found = np.array([signature(s) for s in full]).reshape(-1, REGISTERS)
                bands = np.zeros((len(found), REGISTERS // BAND), np.uint64) + np.arange(REGISTERS // BAND, dtype=np.uint64)
                for step in range(BAND):
                    bands = mix(bands * np.uint64(1_000_003) + found[:, step::BAND])
                registers, bands = iter(found), iter(bands.view(np.int64))
                some = [len(s) > 0 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.rows),
                        pa.array([len(s) for s in sets], pa.int64()),
                        batch.column(2).slice(block.first, block.rows),
                        pa.array([next(keys) if x else None for x in some], pa.binary()),
                        pa.array([next(registers).tobytes() if x else None for x in some], pa.binary()),
                        pa.array([next(bands) if x else None for x in some], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "text_key", "set_key", "signature", "bands"],
                )

    schema = "doc_id long, n_shingles long, text_key string, set_key binary, signature binary, bands array<long>"
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text, F.md5(text).alias("text_key")).mapInArrow(work, schema)


def _likely(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs that the estimate doesn't rule out."""
    floor = threshold - SLACK * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (2, 3)]
            sizes = [batch.column(c).to_numpy() for c in (4, 5)]
            keep = estimate(*both, *sizes) >= floor
            yield batch.select([0, 1]).filter(pa.array(keep))

    side = lambda name: nodes.select(F.col("set_key").alias(name), F.col("signature").alias(f"{name}_signature"), F.col("n_shingles").alias(f"{name}_n"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", "a_signature", "b_signature", "a_n", "b_n")
        .mapInArrow(work, "a binary, b binary")
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    percent = round(100 * threshold)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: OrderedDict[bytes, np.ndarray] = OrderedDict()

        def sets(keys: list[bytes], column: pa.Array) -> None:
            fresh = {k: i for i, k in enumerate(keys) if k not in held}
            for block in blocks(column.take(pa.array(list(fresh.values()), pa.int64()))):
                for key, shingles in zip(list(fresh)[block.first :], shingle_sets(block, width), strict=False):
                    held[key] = shingles

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                left, right = part.column(0).to_pylist(), part.column(1).to_pylist()
                sets(left, part.column(2))
                sets(right, part.column(3))
                keep = []
                for a, b in zip(left, right, strict=True):
                    shared = len(np.intersect1d(held[a], held[b], assume_unique=True))
                    keep.append(100 * shared >= percent * (len(held[a]) + len(held[b]) - shared))
                yield part.select([0, 1]).filter(pa.array(keep))
                while len(held) > 64:
                    held.popitem(last=False)

    side = lambda name: texts.select(F.col("set_key").alias(name), F.col("text").alias(f"{name}_text"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", "a_text", "b_text")
        .mapInArrow(work, "a binary, b binary")
    )


def _with_component(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the bands in which several components still meet."""
    now = members.join(groups.withColumnRenamed("node", "set_key"), "set_key")
    mixed = now.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return now.join(mixed.where("low < high").select("band"), "band")


def _pivot_pairs(members: DataFrame, order: Column) -> DataFrame:
    """Each member of a band with the band's first and last one by ``order``:
    two pairs a member at most, however many share the band."""
    entry = F.struct("component", "set_key")
    ends = members.groupBy("band").agg(F.min_by(entry, order).alias("first"), F.max_by(entry, order).alias("last"))
    return (
        members.join(ends, "band")
        .select("set_key", "component", F.explode(F.array("first", "last")).alias("other"))
        .where("component != other.component")
        .select(F.least("set_key", "other.set_key").alias("a"), F.greatest("set_key", "other.set_key").alias("b"))
        .distinct()
    )


@dataclass
class _Members:
    """Documents of a block: ``keys``, numbers of their ``components``, and ``sets``."""

    keys: list[bytes]
    components: np.ndarray
    sets: list[np.ndarray]

    @classmethod
    def read(cls, rows: list[dict], width: int, numbers: dict[bytes, int]) -> _Members:
        texts = pa.array([r["text"] for r in rows], pa.string())
        sets = [s for block in blocks(texts) for s in shingle_sets(block, width)]
        return cls([r["set_key"] for r in rows], np.array([numbers.setdefault(r["component"], len(numbers)) for r in rows]), sets)


def _block_links(left: _Members, right: _Members, percent: int) -> list[tuple[bytes, bytes]]:
    """Links between documents of two blocks, one for each two components that have any.

    The shingles of ``right`` are listed with the documents that have them, so only
    documents that share some are counted."""
    sizes = np.array([len(s) for s in right.sets])
    every = np.concatenate(right.sets)
    order = np.argsort(every)
    known, heads = np.unique(every[order], return_index=True)
    holders, heads = np.repeat(np.arange(len(sizes)), sizes)[order], np.append(heads, len(every))
    links: dict[tuple[int, int], tuple[bytes, bytes]] = {}
    for key, component, shingles in zip(left.keys, left.components.tolist(), left.sets, strict=True):
        at = np.searchsorted(known, shingles).clip(max=len(known) - 1)
        at = at[known[at] == shingles]
        counts = heads[at + 1] - heads[at]
        places = np.repeat(heads[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(holders[places], minlength=len(sizes))
        linked = (100 * shared >= percent * (len(shingles) + sizes - shared)) & (right.components != component)
        for other in np.flatnonzero(linked).tolist():
            links.setdefault((component, int(right.components[other])), (key, right.keys[other]))
    return list(links.values())


def _links_left(apart: DataFrame, near: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links that join all linked documents among those that still share a band with
    another component.

    Documents tied by shared bands are dealt into blocks of about ``PAIR_BYTES`` of
    text, so few blocks hold even a large family, and every two blocks are compared
    in a task of their own.  Only links leave it."""
    first = apart.groupBy("band").agg(F.min("set_key").alias("first"))
    tied = connected_components(apart.join(first, "band"), "set_key", "first").toDF("set_key", "cluster")
    sized = tied.join(near.select("set_key", F.octet_length("text").alias("size")), "set_key")
    blocks_of = sized.groupBy("cluster").agg(F.ceil(F.sum("size") / PAIR_BYTES).cast("int").alias("blocks"))
    blocked = materialize(
        tied.join(blocks_of, "cluster")
        .join(apart.select("set_key", "component").distinct(), "set_key")
        .join(near.select("set_key", "text"), "set_key")
        .groupBy("cluster", "blocks", F.pmod(F.xxhash64("set_key"), "blocks").cast("int").alias("block"))
        .agg(F.collect_list(F.struct("set_key", "component", "text")).alias("members"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for row in range(batch.num_rows):
                numbers: dict[bytes, int] = {}
                left, right = (_Members.read(batch.column(c)[row].as_py(), width, numbers) for c in (0, 1))
                links += _block_links(left, right, round(100 * threshold))
            columns = zip(*links, strict=True) if links else [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["a", "b"])

    # Each pair of blocks has a key of its own: the lower block's number, then the higher one's.
    low = blocked.select("cluster", F.col("block").alias("x"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("y"), F.col("members").alias("left"))
    high = blocked.select("cluster", F.explode(F.sequence(F.lit(0), "block")).alias("x"), F.col("block").alias("y"), F.col("members").alias("right"))
    return low.join(high, ["cluster", "x", "y"]).select("left", "right").mapInArrow(compare, "a binary, b binary")


def _merged(groups: DataFrame, found: DataFrame) -> DataFrame:
    """``groups`` with the components joined that ``found`` links."""
    links = groups.toDF("a", "b").union(found.select("a", "b"))
    joined = connected_components(links, "a", "b")
    return materialize(
        groups.join(joined.withColumnRenamed("component", "joined"), "node", "left").select(
            "node", F.coalesce("joined", "component").alias("component")
        )
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``threshold`` (in whole hundredths).  ``component_id`` is the
    smallest id reachable over links, ``kept`` marks the document with that id.

    Texts that are NULL, empty or only white space have no shingles and no
    links.  Rows with a NULL id take part in links but can't name a component;
    they are kept only where they have no other document to stand for them.
    Rows that repeat an id are kept or not together.
    """
    signed = materialize(document_signatures(docs, id_col, text_col, width))
    nodes = (
        signed.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), *(F.min(c).alias(c) for c in ("n_shingles", "text_key", "signature", "bands")))
    )
    banded = nodes.select("set_key", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("band")
    members = materialize(banded.join(shared, "band"))
    near = members.select("set_key").distinct().join(nodes.select("set_key", "n_shingles", "text_key", "signature"), "set_key")
    near = materialize(
        near.join(docs.select(F.md5(F.col(text_col).cast("string")).alias("text_key"), F.col(text_col).cast("string").alias("text")), "text_key")
        .dropDuplicates(["set_key"])
        .drop("text_key")
    )

    groups = near.select(F.col("set_key").alias("node"), F.col("set_key").alias("component"))
    for number in range(PIVOT_ROUNDS + 1):
        apart = _with_component(members, groups)
        # Later rounds choose other members in every band, to meet those still apart with as many as possible.
        order = F.xxhash64("set_key", F.lit(number), *(["band"] if number > 1 else []))
        if number < PIVOT_ROUNDS:
            found = _confirmed(_likely(_pivot_pairs(apart, order), near, threshold), near, width, threshold)
        else:
            found = _links_left(apart, near, width, threshold)
        groups = _merged(groups, found)

    named = nodes.select("set_key", F.col("doc_id").alias("least")).join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("component", F.coalesce("component", "set_key"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("set_key", "component_id")
    linked = signed.where("set_key is not null").join(named, "set_key").select("doc_id", "n_shingles", "component_id")
    alone = signed.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return linked.union(alone).withColumn("kept", kept)
