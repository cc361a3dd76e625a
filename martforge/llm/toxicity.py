"""Toxicity by a factorization machine over hashed terms.

The terms of a text are its distinct words and word beginnings, hashed to
buckets.  Each term has a weight and a short vector; the products of the
vectors let the model learn that two terms together mean something that neither
means alone, such as an insult beside the name of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from martforge.llm.labelled import labelled_sample
from martforge.llm.textarrays import Block, blocks, owners

BUCKETS = 1 << 20
# Lengths in bytes of the word beginnings that are terms beside the whole word.
STEMS = (5, 7)
FACTORS = 4

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def terms(block: Block, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, term) pairs of a block as two arrays.  With
    ``slots``, terms are renamed by that table and those at -1 left out."""
    block = block.lowered()
    starts, ends, bounds = block.spans(_IN_WORD[block.data])
    owner = owners(bounds)
    rows, found = [], []
    for length in (None, *STEMS):
        longer = slice(None) if length is None else ends - starts > length
        stop = ends if length is None else np.minimum(starts + length, ends)
        hashed = (block.hashes(starts[longer], stop[longer]) >> np.uint64(12)).astype(np.int64)
        hashed = (hashed + (length or 0) * 7919) % BUCKETS
        which = owner[longer]
        if slots is not None:
            hashed = slots[hashed]
            which, hashed = which[hashed >= 0], hashed[hashed >= 0]
        rows.append(which)
        found.append(hashed)
    keys = np.unique(np.concatenate(rows) * BUCKETS + np.concatenate(found))
    return keys // BUCKETS, keys % BUCKETS


@dataclass
class FactorizationMachine:
    """``slots`` gives each bucket its row in ``weights`` and ``factors``, or -1."""

    slots: np.ndarray
    start: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        out = self.start + np.bincount(row, self.weights[term], rows)
        for column in self.factors.T:
            values = column[term]
            out += 0.5 * (np.bincount(row, values, rows) ** 2 - np.bincount(row, values**2, rows))
        return out

    def score(self, block: Block) -> np.ndarray:
        """Chance of label 1 for each text of the block."""
        margins = self.margins(*terms(block, self.slots), block.rows)
        return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))


def telling_terms(row: np.ndarray, bucket: np.ndarray, labels: np.ndarray, least_surprise: float, least_in_pair: float, partners: int) -> np.ndarray:
    """Buckets that say something about the label, those that say most first.

    Surprise is a chi-square statistic, damped for rare terms.  A term counts by its
    surprise among all texts, or among the texts of one of the ``partners`` strongest
    terms: a word can be harmless alone and change what its neighbour means.  So many
    pairs are tried that these need the higher ``least_in_pair``.
    """

    def surprise(seen: np.ndarray, seen_1: np.ndarray, share: float) -> np.ndarray:
        return (seen_1 - seen * share) ** 2 / (seen * share * (1 - share) + 1)

    names, term = np.unique(bucket, return_inverse=True)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    alone = surprise(np.bincount(term, minlength=len(names)), np.bincount(term, labels[row], len(names)), share)
    strong = np.argsort(-alone, kind="stable")[: min(partners, int((alone >= least_surprise).sum()))]
    bounds = np.searchsorted(row, np.arange(len(labels) + 1))
    by_term = row[np.argsort(term, kind="stable")]
    heads = np.append(0, np.cumsum(np.bincount(term, minlength=len(names))))
    beside = np.zeros(len(names))
    for partner in strong:
        texts = by_term[heads[partner] : heads[partner + 1]]
        count = bounds[texts + 1] - bounds[texts]
        found = term[np.repeat(bounds[texts] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        seen, seen_1 = np.bincount(found, minlength=len(names)), np.bincount(found, np.repeat(labels[texts], count), len(names))
        np.maximum(beside, surprise(seen, seen_1, (labels[texts].sum() + 0.5) / (len(texts) + 1)), out=beside)
    told = np.flatnonzero((alone >= least_surprise) | (beside >= least_in_pair))
    return names[told[np.argsort(-np.maximum(alone, beside)[told], kind="stable")]]


def fit_machine(
    row: np.ndarray,
    bucket: np.ndarray,
    labels: np.ndarray,
    most_terms: int = 8192,
    least_surprise: float = 10.0,
    least_in_pair: float = 30.0,
    partners: int = 512,
    steps: int = 150,
    ridge: float = 0.01,
) -> FactorizationMachine:
    """Fit to texts given as distinct (row, bucket) pairs in order of rows.

    The model keeps the ``most_terms`` buckets that say most about the label, alone or
    beside another term; full gradient steps with per-weight rates then minimise the
    log loss.
    """
    size = len(labels)
    share = (labels.sum() + 0.5) / (size + 1)
    start = float(np.log(share / (1 - share)))
    picked = telling_terms(row, bucket, labels, least_surprise, least_in_pair, partners)[:most_terms]
    slots = np.full(BUCKETS, -1, np.int64)
    slots[picked] = np.arange(len(picked))
    term = slots[bucket]
    row, term = row[term >= 0], term[term >= 0]
    spread = np.random.default_rng(7).normal(0, 0.03, (len(picked), FACTORS))
    model = FactorizationMachine(slots, start, np.zeros(len(picked)), spread)
    if not len(picked):
        return model
    power_w, power_v, power_0 = np.full(len(picked), 1e-8), np.full(spread.shape, 1e-8), 1e-8
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(model.margins(row, term, size), -50, 50))) - labels
        at = error[row]
        slope = np.bincount(term, at, len(picked)) + ridge * size * 0.01 * model.weights
        power_w += slope**2
        slopes_v = np.empty_like(spread)
        for f in range(FACTORS):
            values = model.factors[term, f]
            total = np.bincount(row, values, size)
            slopes_v[:, f] = np.bincount(term, at * (total[row] - values), len(picked)) + ridge * size * 0.02 * model.factors[:, f]
        power_v += slopes_v**2
        power_0 += error.sum() ** 2
        model.weights -= 0.3 * slope / np.sqrt(power_w)
        model.factors -= 0.05 * slopes_v / np.sqrt(power_v)
        model.start -= 0.1 * error.sum() / np.sqrt(power_0)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> FactorizationMachine:
    """A machine fitted on the hashed terms of at most ``sample_rows`` documents
    of ``labels`` (``doc_id, toxic``).  Texts stay on the executors."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                row, term = terms(block)
                parts = np.split(term.astype(np.int32), np.searchsorted(row, np.arange(1, block.rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p.tobytes() for p in parts], pa.binary()), batch.column(1).slice(block.first, block.rows)], ["terms", "label"]
                )

    sample = labelled_sample(docs, labels, "toxic", sample_rows).select("text", F.col("label").cast("double"))
    found = sample.mapInArrow(work, "terms binary, label double").collect()
    parts = [np.frombuffer(r["terms"], np.int32) for r in found]
    row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    bucket = np.concatenate([*parts, np.zeros(0, np.int32)]).astype(np.int64)
    return fit_machine(row, bucket, np.array([r["label"] for r in found], float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with a column ``toxicity``: the chance, from 0 to 1, that the
    whole text is toxic.  NULL and empty texts get the chance of a text that has
    no known term.  A column of that name in ``docs`` is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            scores = [sent.value.score(block) for block in blocks(texts)]
            yield batch.append_column("toxicity", pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64()))

    docs = docs.drop("toxicity")
    return docs.mapInArrow(work, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
