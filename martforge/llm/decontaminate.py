"""Find benchmark items in training documents with a BM25 index of the items.

Every passage of every document is a query.  The index stores each term's weight
in each item as a share of the item's best possible score, so one threshold fits
all items, and the highest weight of each term in every block of items.  A
passage whose terms can't reach the threshold in any item, or in any block, is
passed over, which loses no item above the threshold.  Items retrieved so are confirmed when the passage repeats enough of
their word sequences, in the question and in the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from martforge.llm.textarrays import Block, blocks, mix, owners
from martforge.session import materialize

# Pairs of a term and an item in one index; a larger benchmark is searched in several rounds.
INDEX_POSTINGS = 2_000_000
ITEM_BLOCK = 8
_TABLE_CELLS = 1 << 21
SEQUENCE = 3
K1, B = 1.2, 0.75

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    low = block.lowered()
    starts, ends, bounds = low.spans(_IN_WORD[low.data])
    return low.hashes(starts, ends), bounds


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of each run of ``length`` words; none if there are fewer."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    value = words[: len(words) - length + 1].copy()
    for step in range(1, length):
        value = mix(value * np.uint64(1_000_003) + words[step : len(words) - length + 1 + step])
    return value


def _members(starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all members of some groups, where group ``g`` has the places from
    ``starts[g]`` to ``starts[g + 1]``, and how many each has."""
    counts = starts[groups + 1] - starts[groups]
    return np.repeat(starts[groups] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()), counts


@dataclass
class Statistics:
    """Of all items of a benchmark, whichever index they are in: how many have a
    word, their mean and greatest length, and how many have each of ``terms``."""

    items: int
    mean: float
    longest: int
    terms: np.ndarray
    found_in: np.ndarray


@dataclass
class ItemIndex:
    """``terms`` are sorted word hashes.  Term ``i`` has the items and weights from
    ``starts[i]`` to ``starts[i + 1]``, and from ``block_starts[i]`` on the blocks of
    items with its highest weight in each; ``most`` is its highest of all."""

    ids: list
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_most: np.ndarray
    most: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    runs: list[int]
    longest: int

    @classmethod
    def build(cls, ids: list, texts: list[str], known: Statistics) -> ItemIndex:
        """Index items that have a word.  The last third of an item's words counts
        as its answer, the rest as its question; either has three words at least, so
        those of a short item overlap, and an item of one or two words is both."""
        kept, items = [], []
        for block in blocks(pa.array(texts, pa.string())):
            words, bounds = _words(block)
            for i in np.flatnonzero(np.diff(bounds)):
                kept.append(ids[block.first + i])
                items.append(words[bounds[i] : bounds[i + 1]])
        size = np.array([len(w) for w in items], np.int64)
        terms, term = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]), return_inverse=True)
        pairs, count = np.unique(term * max(1, len(items)) + np.repeat(np.arange(len(items)), size), return_counts=True)
        term, item = pairs // max(1, len(items)), pairs % max(1, len(items))
        order = np.argsort(known.terms)
        found_in = known.found_in[order][np.searchsorted(known.terms[order], terms)]
        rarity = np.log(1 + (known.items - found_in + 0.5) / (found_in + 0.5))
        weights = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * size[item] / max(known.mean, 1)))
        weights /= np.maximum(np.bincount(item, weights, len(items)), 1e-9)[item]
        starts = np.searchsorted(term, np.arange(len(terms) + 1))
        heads = np.flatnonzero(np.r_[True, (np.diff(term) != 0) | (np.diff(item // ITEM_BLOCK) != 0)][: len(term)])
        runs = [min(SEQUENCE, len(w)) for w in items]
        cut = [len(w) - len(w) // 3 for w in items]
        return cls(
            kept,
            terms,
            starts,
            item,
            weights,
            np.searchsorted(term[heads], np.arange(len(terms) + 1)),
            item[heads] // ITEM_BLOCK,
            np.maximum.reduceat(weights, heads) if len(heads) else weights,
            np.maximum.reduceat(weights, starts[:-1]) if len(terms) else weights,
            [np.unique(_sequences(w[: max(c, n)], n)) for w, c, n in zip(items, cut, runs, strict=True)],
            [np.unique(_sequences(w[min(c, len(w) - n) :], n)) for w, c, n in zip(items, cut, runs, strict=True)],
            runs,
            known.longest,
        )

    def search(self, block: Block, threshold: float, overlap: float) -> dict[tuple[int, int], tuple[float, float, float]]:
        """For each (text, item) found, the best passage's score and the share of
        question and answer in it."""
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        words, bounds = _words(block)
        if not len(words) or not self.ids:
            return best
        at = np.searchsorted(self.terms, words).clip(max=len(self.terms) - 1)
        known = self.terms[at] == words
        # A passage is two neighbouring stretches, each as long as the longest item, so one passage holds any item whole.
        owner = owners(bounds)
        place = np.arange(len(words)) - bounds[:-1][owner]
        starts = np.flatnonzero(place % self.longest == 0)
        ends = np.minimum(starts + 2 * self.longest, bounds[owner[starts] + 1])
        stretch = np.cumsum(place % self.longest == 0) - 1
        pairs = np.unique(stretch[known] * len(self.terms) + at[known])
        stretch, term = pairs // len(self.terms), pairs % len(self.terms)
        cuts = np.searchsorted(stretch, np.arange(len(starts) + 2))
        bound = np.bincount(stretch, self.most[term], len(starts) + 1)
        two = ends - starts > self.longest
        hopeful = np.flatnonzero(bound[:-1] + np.where(two, bound[1:], 0) >= threshold)
        # Block bounds of all passages left, some at a time so that their table stays small.
        width = -(-len(self.ids) // ITEM_BLOCK)
        reads = np.bincount(stretch, np.diff(self.block_starts)[term], len(starts) + 1) + width
        groups = np.cumsum(reads[hopeful] + reads[hopeful + 1]) // _TABLE_CELLS
        for some in np.split(hopeful, np.flatnonzero(np.diff(groups)) + 1) if len(hopeful) else ():
            needed = np.union1d(some, some + 1)
            pairs, _ = _members(cuts, needed)
            at_block, counts = _members(self.block_starts, term[pairs])
            row = np.repeat(np.searchsorted(needed, stretch[pairs]), counts)
            sums = np.bincount(row * width + self.blocks[at_block], self.block_most[at_block], len(needed) * width).reshape(-1, width)
            at_some = np.searchsorted(needed, some)
            reach = sums[at_some] + sums[at_some + 1] * two[some][:, None] >= threshold - 1e-9
            for p in some[reach.any(1)]:
                terms = np.unique(term[cuts[p] : cuts[p + 1 + two[p]]])
                self._score(best, int(owner[starts[p]]), words[starts[p] : ends[p]], terms, threshold, overlap)
        return best

    def _score(
        self, best: dict, text: int, words: np.ndarray, terms: np.ndarray, threshold: float, overlap: float
    ) -> None:
        """Score one passage against the items that share a term with it and note in
        ``best`` those that it repeats."""
        at, _ = _members(self.starts, terms)
        scores = np.bincount(self.items[at], self.weights[at], len(self.ids))
        passed = np.flatnonzero(scores >= threshold)
        if not len(passed):
            return
        sequences = {n: _sequences(words, n) for n in {self.runs[k] for k in passed}}
        for k in passed:
            item = int(k)
            shares = [float(np.isin(part, sequences[self.runs[item]]).mean()) for part in (self.questions[item], self.answers[item])]
            value = (float(scores[k]), *shares)
            if min(shares) >= overlap and value > best.get((text, item), (0.0,)):
                best[text, item] = value


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for every
    document of ``docs`` (``doc_id, text``) and item of ``benchmark``
    (``item_id, text``) that it contains.

    ``threshold`` is the share of an item's best BM25 score that a passage must
    reach, ``overlap`` the share of three-word sequences of the question, and of
    the answer, that it must repeat; one of up to four words must be there whole.  NULL and empty texts on either side are in
    no row.  Rows that repeat an id are searched each; items that repeat are
    found each.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("string").alias("text"))
    items = items.withColumn("key", F.xxhash64("item_id", "text"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words, bounds = _words(block)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), lists], ["key", "words"])

    spelled = items.select("key", "text").mapInArrow(spell, "key long, words array<long>").where("size(words) > 0")
    length = F.size("words")
    total = spelled.agg(F.count("key"), F.avg(length), F.max(length), F.sum(F.size(F.array_distinct("words")))).first()
    terms = spelled.select("key", F.explode(F.array_distinct("words")).alias("term"))
    frequency = materialize(terms.groupBy("term").agg(F.count("key").alias("found_in")))
    rounds = max(1, -(-(total[3] or 0) // INDEX_POSTINGS))
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    texts = docs.select("doc_id", F.col("text").cast("string"))
    found = []
    for part in range(rounds):
        here = F.pmod("key", F.lit(rounds)) == part
        rows = items.where(here).collect()
        own = frequency.join(terms.where(here).select("term").distinct(), "term").select("term", "found_in").toArrow()
        known = Statistics(total[0], total[1] or 0, total[2] or 0, own["term"].to_numpy().view(np.uint64), own["found_in"].to_numpy())
        index = spark.sparkContext.broadcast(ItemIndex.build([r["item_id"] for r in rows], [r["text"] for r in rows], known))

        def work(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch.column(1)):
                    hits = index.value.search(block, threshold, overlap)
                    rows = pa.array([block.first + text for text, _ in hits], pa.int64())
                    found_ids = pa.array([index.value.ids[i] for _, i in hits], item_type)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), found_ids]
                        + [pa.array([v[k] for v in hits.values()], pa.float64()) for k in range(3)],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                    )

        found.append(texts.mapInArrow(work, schema))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
