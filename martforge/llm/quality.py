"""Document quality by gradient-boosted trees over text statistics.

Statistics of each whole text (character classes, repetition, word and line
shapes) are cut into histogram bins; boosted trees are fitted on a bounded
labelled sample and stored as flat arrays, which a task walks for all its
documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.labelled import labelled_sample
from martforge.llm.textarrays import Block, blocks, owners

STATISTICS = (
    "log_bytes", "upper", "lower", "digit", "space", "comma_stop", "other_mark", "beyond_ascii",
    "words_per_byte", "distinct_words", "repeats_next", "marked_words", "bare_marks", "shouted_words",
    "long_words", "distinct_lines", "words_per_line", "stops_per_word",
)

_UPPER, _LOWER, _DIGIT, _SPACE, _STOP, _MARK, _WIDE = range(7)
_CLASS = np.full(256, _MARK, np.uint8)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = _UPPER, _LOWER, _DIGIT, _WIDE
_CLASS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_CLASS[[ord(c) for c in ",."]] = _STOP


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many different values each text has among its hashes."""
    keys = (owners(bounds).astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))
    return np.bincount((np.unique(keys) >> np.uint64(40)).astype(np.int64), minlength=len(bounds) - 1)


def statistics(block: Block) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; all zero for an empty one."""
    kinds = _CLASS[block.data]
    size = np.maximum(np.diff(block.bounds), 1)

    def share(inside: np.ndarray) -> np.ndarray:
        counts = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
        return np.diff(counts[block.bounds]) / size

    starts, ends, bounds = block.words()
    count = np.diff(bounds)
    words = np.maximum(count, 1)
    owner = owners(bounds)
    hashes = block.hashes(starts, ends)
    per_word = lambda inside: np.bincount(owner[inside], minlength=block.rows) / words
    last, first = kinds[ends - 1], kinds[starts]
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    low, high, lines = block.spans(block.data != 10)
    line_count = np.maximum(np.diff(lines), 1)
    columns = [
        np.log1p(np.diff(block.bounds)),
        *(share(kinds == k) for k in range(7)),
        count / size,
        _distinct(hashes, bounds) / words,
        per_word(again),
        per_word(last == _MARK),
        per_word((first == _MARK) & (ends - starts == 1)),
        per_word((first == _UPPER) & (kinds[np.minimum(starts + 1, ends - 1)] == _UPPER) & (ends - starts > 1)),
        per_word(ends - starts > 14),
        _distinct(block.hashes(low, high), lines) / line_count,
        count / line_count,
        per_word(last == _STOP),
    ]
    return np.column_stack(columns).astype(np.float32)


@dataclass
class Trees:
    """Boosted trees of one depth.  Node ``i`` of a tree has children ``2i + 1``
    and ``2i + 2``; a row goes to the second where its value exceeds the cut."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of ``values``."""
        total = np.full(len(values), self.start)
        rows, inner = np.arange(len(values)), self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(values), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (values[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 2.0
) -> Trees:
    """Fit by second-order boosting of the log loss, choosing cuts from
    per-node histograms.  Without rows, or with one label only, every score is
    the smoothed share of label 1."""
    inner, columns = 2**depth - 1, values.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    edges = [np.unique(np.quantile(values[:, c], np.linspace(0, 1, bins + 1)[1:-1])) for c in range(columns)]
    binned = np.column_stack([np.searchsorted(edges[c], values[:, c], "left") for c in range(columns)])
    total = np.full(len(labels), model.start)
    grown = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for c in range(columns):
                at = (node - first) * bins + binned[:, c]
                g, h = (np.bincount(at, w, width * bins).reshape(width, bins) for w in (slope, weight))
                left_g, left_h = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = left_g**2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) - all_g**2 / (all_h + ridge)
                gain = gain[:, : len(edges[c])]
                if not gain.size:
                    continue
                where = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), where] > best)
                best[better] = gain[better, where[better]]
                feature[first + better], cut[first + better] = c, edges[c][where[better]]
            node = 2 * node + 1 + (values[np.arange(len(labels)), feature[node]] > cut[node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, weight))
        leaf = rate * g / (h + ridge)
        total += leaf[node - inner]
        grown.append((feature, cut, leaf))
    return Trees(*(np.array(x) for x in zip(*grown, strict=True)), model.start)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Trees:
    """Trees fitted on the statistics of at most ``sample_rows`` documents of
    ``labels`` (``doc_id, quality``).  Only statistics and labels reach the
    driver, never texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(statistics(block)), pa.list_(pa.float32())), batch.column(1).slice(block.first, block.rows)], ["stats", "label"]
                )

    sample = labelled_sample(docs, labels, "quality", sample_rows).select("text", F.col("label").cast("double"))
    rows = sample.mapInArrow(work, "stats array<float>, label double").toPandas()
    values = np.array(rows["stats"].tolist(), np.float32).reshape(-1, len(STATISTICS))
    return fit_trees(values, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``: the chance, from 0 to 1, that
    its whole text is good.  NULL and empty texts are scored like any other, by
    statistics that are all zero."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                scores = pa.array(model.score(statistics(block)), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), scores], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
