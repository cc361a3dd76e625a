"""Ranked lexical search: the best documents for each of many queries.

Documents are first reduced to how often each has the queries' terms.  A task then
takes some thousand of them at a time and makes a posting list for every term.  The
list is cut into blocks of documents that resemble each other, and each block stores
a summary: the highest share that any of its documents reaches, term by term.  A
query's terms weighed by a summary bound the score of every document in the block
from above, so a block is passed over only if none of them can be among the best.
All others are scored in full.

The bound to beat comes from a first search of each query's rarest terms, whose
scores are those of real documents.  Lists whose documents can't reach it without
another of the query's terms are not opened.  All numbers are whole, so neither
test is a matter of rounding, and results are the same as from scoring everything.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from martforge.llm.textarrays import Block, blocks, mix, owners
from martforge.session import materialize

# Pairs of a query and a term searched at once; more queries are searched in several rounds.
ROUND_TERMS = 2_000_000
# Postings that a task holds at a time, documents of a block, and length of the sketches that tell which documents are alike.
SEGMENT_POSTINGS = 1 << 19
BLOCK_DOCS = 24
SKETCH = 16
# The first search opens a query's rarest lists until they have so many documents for each result wanted.
FIRST_DOCS = 20

# Letters and digits of ASCII, and all bytes of other characters.
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a block's texts, A to Z in lower case, and their bounds by text."""
    low = block.lowered()
    starts, ends, bounds = low.spans(_IN_TERM[low.data])
    return low.hashes(starts, ends), bounds


def _places(starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all members of ``groups``, where group ``g`` has those from
    ``starts[g]`` to ``starts[g + 1]``, and where each group begins in the result."""
    counts = starts[groups + 1] - starts[groups]
    begins = np.cumsum(counts) - counts
    return np.repeat(starts[groups] - begins, counts) + np.arange(counts.sum()), begins


@dataclass
class Queries:
    """Query ``q`` has the terms ``terms[starts[q]:starts[q + 1]]``, numbers in the
    sorted ``vocabulary`` of hashes, each once."""

    vocabulary: np.ndarray
    terms: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        found = [np.zeros(0, np.uint64)]
        for block in blocks(pa.array(texts, pa.string())):
            words, bounds = _terms(block)
            found += [np.unique(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        vocabulary, terms = np.unique(np.concatenate(found), return_inverse=True)
        return cls(vocabulary, terms, np.cumsum([len(f) for f in found]))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def __getitem__(self, query: int) -> np.ndarray:
        return self.terms[self.starts[query] : self.starts[query + 1]]

    @cached_property
    def _holders(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.terms, kind="stable")
        return owners(self.starts)[order], np.searchsorted(self.terms[order], np.arange(len(self.vocabulary) + 1))

    def beside(self, term: int) -> np.ndarray:
        """All terms of the queries that have ``term``."""
        holders, bounds = self._holders
        return self.terms[_places(self.starts, holders[bounds[term] : bounds[term + 1]])[0]]


@dataclass
class Blocks:
    """A posting list in blocks: block ``b`` has the documents ``docs[starts[b]:starts[b + 1]]``
    and from ``summary_starts[b]`` on the highest ``shares`` of ``terms``."""

    docs: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    shares: np.ndarray
    summary_starts: np.ndarray


class Segment:
    """Some documents as posting lists for ``queries``.  ``shares`` says what part of a
    term's weight a document earns, in millionths."""

    def __init__(self, ids: pa.Array, bounds: np.ndarray, terms: np.ndarray, shares: np.ndarray, queries: Queries):
        self.ids, self.bounds, self.terms, self.shares, self.queries = ids, bounds, terms, shares, queries
        order = np.argsort(terms, kind="stable")
        self.known, heads = np.unique(terms[order], return_index=True)
        self._list_docs = owners(bounds)[order]
        self._list_bounds = np.append(heads, len(terms))
        self.most = np.maximum.reduceat(shares[order], heads) if len(heads) else shares
        self._blocks: dict[int, Blocks] = {}

    @cached_property
    def _sketches(self) -> np.ndarray:
        """A short vector for each document; similar documents have similar ones."""
        signs = mix(np.arange(1, len(self.queries.vocabulary) + 1, dtype=np.uint64))
        signs = ((signs[:, None] >> np.arange(SKETCH, dtype=np.uint64)) & np.uint64(1)).astype(np.float32) * 2 - 1
        rarity = 1 / np.sqrt(np.diff(self._list_bounds)).astype(np.float32)
        value = rarity[np.searchsorted(self.known, self.terms)] * self.shares.astype(np.float32)
        sketches = np.add.reduceat(signs[self.terms] * value[:, None], self.bounds[:-1])
        return sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)

    def blocks(self, term: int) -> Blocks:
        """The posting list of the ``term``-th known term, its documents gathered around
        some of them, each with the one that it resembles most.  Summaries have the terms
        of all queries that may open the list."""
        if term not in self._blocks:
            docs = self._list_docs[self._list_bounds[term] : self._list_bounds[term + 1]]
            centres = docs[:: BLOCK_DOCS]
            nearest = np.argmax(self._sketches[docs] @ self._sketches[centres].T, axis=1)
            docs = docs[np.argsort(nearest, kind="stable")]
            sizes = np.bincount(nearest)
            sizes = sizes[sizes > 0]
            at, _ = _places(self.bounds, docs)
            width = len(self.queries.vocabulary)
            useful = np.zeros(width, bool)
            useful[self.queries.beside(int(self.known[term]))] = True
            useful = useful[self.terms[at]]
            block = np.repeat(np.repeat(np.arange(len(sizes)), sizes), np.diff(self.bounds)[docs])
            at, key = at[useful], block[useful] * width + self.terms[at[useful]]
            order = np.argsort(key)
            heads = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
            key = key[order][heads]
            self._blocks[term] = Blocks(
                docs,
                np.r_[0, np.cumsum(sizes)],
                key % width,
                np.maximum.reduceat(self.shares[at][order], heads),
                np.searchsorted(key // width, np.arange(len(sizes))),
            )
        return self._blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, lists: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more for ``terms``, and their scores.
        ``weights`` has the query's weight of every term, 0 for those not in it.  With
        ``lists`` only documents on these terms' lists are searched."""
        at = np.searchsorted(self.known, terms).clip(max=len(self.known) - 1)
        at = at[self.known[at] == terms]
        reach = weights[self.known[at]] * self.most[at]
        order = np.argsort(reach, kind="stable")
        # A document on none of the lists left open has less than ``least``.
        opened = at[order][np.cumsum(reach[order]) >= least][::-1]
        if lists is not None:
            opened = opened[np.isin(self.known[opened], lists)]
        docs = [np.zeros(0, np.int64)]
        for term in opened:
            held = self.blocks(term)
            bounds = np.add.reduceat(weights[held.terms] * held.shares, held.summary_starts)
            hopeful = np.flatnonzero(bounds >= least)
            docs.append(held.docs[_places(held.starts, hopeful)[0]])
        found = np.unique(np.concatenate(docs))
        if not len(found):
            return found, found
        at, begins = _places(self.bounds, found)
        scores = np.add.reduceat(weights[self.terms[at]] * self.shares[at], begins)
        return found[scores >= least], scores[scores >= least]


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, length, terms, counts`` of the texts that have a term: all their terms
    with repeats, and how often they have those of ``vocabulary``."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                words, bounds = _terms(block)
                at = np.searchsorted(known, words).clip(max=max(len(known) - 1, 0))
                hits = np.flatnonzero(known[at] == words) if len(known) else at[:0]
                pairs, counts = np.unique(owners(bounds)[hits] * max(len(known), 1) + at[hits], return_counts=True)
                rows = np.flatnonzero(np.diff(bounds))
                cuts = pa.array(np.searchsorted(pairs, np.append(rows, block.rows) * max(len(known), 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(block.first + rows)),
                        pa.array(np.diff(bounds)[rows], pa.int64()),
                        pa.ListArray.from_arrays(cuts, pa.array(pairs % max(len(known), 1), pa.int32())),
                        pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int32())),
                    ],
                    ["doc_id", "length", "terms", "counts"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(work, f"doc_id {kind}, length long, terms array<int>, counts array<int>")


def _best(rows: list[tuple[int, object]], k: int) -> list[tuple[int, object]]:
    return sorted(rows, key=lambda row: (-row[0], row[1] is not None, row[1]))[:k]


def _search(
    counted: DataFrame, queries: Queries, weights: np.ndarray, docs: int, length: int, k: int, least: np.ndarray, lists: list[np.ndarray] | None
) -> DataFrame:
    """``query, doc_id, score``: each task's ``k`` best documents for every query,
    among those that score ``least`` or more."""
    sent = counted.sparkSession.sparkContext.broadcast((queries, weights, least, lists))
    id_type = to_arrow_type(counted.schema["doc_id"].dataType)

    def segments(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[Segment]:
        held, size = [], 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            ends = np.cumsum(np.diff(batch.column(2).offsets.to_numpy()))
            at = 0
            while at < batch.num_rows:
                room = SEGMENT_POSTINGS - size + (ends[at - 1] if at else 0)
                end = max(int(np.searchsorted(ends, room, "right")), at + 1)
                held.append(table.slice(at, end - at))
                size += int(ends[end - 1] - (ends[at - 1] if at else 0))
                at = end
                if size >= SEGMENT_POSTINGS or at < batch.num_rows:
                    yield segment(pa.concat_tables(held), queries)
                    held, size = [], 0
        if held:
            yield segment(pa.concat_tables(held), queries)

    def segment(table: pa.Table, queries: Queries) -> Segment:
        rows = table.combine_chunks()
        ids, lengths, terms, counts = (c.chunk(0) if c.num_chunks else c.combine_chunks() for c in rows.columns)
        # In Python's own numbers, which don't overflow however long a text is.
        norms = np.array([10 + 90 * n * docs // length for n in lengths.to_pylist()], np.int64)
        sizes = np.diff(terms.offsets.to_numpy()).astype(np.int64)
        often = counts.flatten().to_numpy().astype(np.int64)
        shares = 1_000_000_000 * often // (1000 * often + 8 * np.repeat(norms, sizes))
        return Segment(ids, np.r_[0, np.cumsum(sizes)], terms.flatten().to_numpy().astype(np.int64), shares, queries)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, least, lists = sent.value
        least = np.maximum(least, 1)
        best: list[list[tuple[int, object]]] = [[] for _ in range(len(queries))]
        own = np.zeros(len(weights), np.int64)
        for part in segments(batches, queries):
            for query in range(len(queries)):
                terms = queries[query]
                own[terms] = weights[terms]
                found, scores = part.search(terms, own, int(least[query]), None if lists is None else lists[query])
                own[terms] = 0
                if len(found):
                    ids = part.ids.take(pa.array(found)).to_pylist()
                    best[query] = _best(best[query] + list(zip(scores.tolist(), ids, strict=True)), k)
                    if len(best[query]) == k:
                        least[query] = max(least[query], best[query][-1][0])
        rows = [(query, doc, score) for query, found in enumerate(best) for score, doc in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], id_type), pa.array([r[2] for r in rows], pa.int64())],
            ["query", "doc_id", "score"],
        )

    kind = counted.schema["doc_id"].dataType.simpleString()
    # Only documents with a term of some query can have a score.
    return counted.where(F.size("terms") > 0).mapInArrow(work, f"query long, doc_id {kind}, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents of ``docs`` (``doc_id,
    text``) that score highest for each row of ``queries`` (``item_id, text``), rank 1
    the best, equal scores by ``doc_id``.

    Terms are runs of letters, digits and characters beyond ASCII.  A document's score
    for a term grows with how often it has the term, less so in long texts, and with
    the term's rarity.  Texts without terms (NULL, empty, only signs) neither count
    nor match; documents that score 0 are left out.  Rows that repeat an id are
    documents or queries of their own; a query that repeats in full is ranked once.
    """
    spark = docs.sparkSession
    asked = queries.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    asked = materialize(asked.withColumn("key", F.xxhash64("item_id", "text")))
    # A term has a byte at least, and a sign stands between two.
    rounds = max(1, -(-int(asked.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0) // ROUND_TERMS))
    item_type = queries.schema["item_id"].dataType.simpleString()
    results = []
    for part in range(rounds):
        rows = asked.where(F.pmod("key", F.lit(rounds)) == part).collect()
        known = Queries.of([r["text"] for r in rows])
        counted = materialize(term_counts(docs, known.vocabulary))
        total, length = counted.agg(F.count("length"), F.sum("length")).first()
        holding = np.zeros(len(known.vocabulary), np.int64)
        for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
        rarest = []
        for query in range(len(known)):
            terms = known[query][np.argsort(holding[known[query]], kind="stable")]
            terms = terms[holding[terms] > 0]
            rarest.append(terms[: 1 + int(np.searchsorted(np.cumsum(holding[terms]), FIRST_DOCS * k))])
        least = np.zeros(len(known), np.int64)
        first = _ranked(_search(counted, known, weights, total, length, k, least, rarest), k)
        for r in first.where(F.col("rank") == k).collect():
            least[r["query"]] = r["score"]
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query long, item_id {item_type}")
        found = _ranked(_search(counted, known, weights, total, length, k, least, None), k)
        results.append(found.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    result = results[0]
    for more in results[1:]:
        result = result.union(more)
    return result
