"""Language of texts by a linear-chain conditional random field over words.

Each word has features: itself (the lexicon), its beginnings and endings, and
the three-byte sequences in it, hashed to rows of a weight table.  Learned
transitions tie neighbouring words together, so that a word both languages use
is labelled by its company.  Forward-backward gives each word the chance of each
language, also in text that switches between languages; a text's language is the
one with the largest share of its words.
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

BUCKETS = 1 << 16
AFFIXES = (1, 2, 3, 5)
# A text is labelled in stretches of this many words, each a chain of its own.
STRETCH = 48
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _words(block: Block) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    low = block.lowered()
    return low, *low.spans(_LETTER[low.data])


def _features(block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's lexicon entry and affixes (one row a word), and of
    the byte triple that starts at each byte."""
    spans = [(starts, ends)]
    for length in AFFIXES:
        spans += [(starts, np.minimum(starts + length, ends)), (np.maximum(ends - length, starts), ends)]
    whole = np.column_stack([(block.hashes(a, b) + np.uint64(i * 40_503)) % np.uint64(BUCKETS) for i, (a, b) in enumerate(spans)])
    data = np.concatenate([block.data, [0, 0]]).astype(np.uint32)
    triple = ((data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2_654_435_761)) >> np.uint32(16)
    return whole.astype(np.int32), triple.astype(np.int32)


def _triples_inside(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the byte triples of each word begin, word after word, and how many it has."""
    size = np.maximum(ends - starts - 2, 0)
    return np.repeat(starts - np.cumsum(size) + size, size) + np.arange(int(size.sum())), size


def _marginals(scores: np.ndarray, used: np.ndarray, moves: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal length.  ``scores``: place, chain,
    label; ``used``: which places hold a word, the others standing at the end;
    ``moves``: transition scores.  Returns the chance of each label at each place
    and, if asked for, the expected transitions summed over all chains."""
    places, _, labels = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    local[~used] = 1
    step = np.exp(moves).astype(scores.dtype)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0] / local[0].sum(1, keepdims=True)
    for t in range(1, places):
        value = (ahead[t - 1] @ step) * local[t]
        ahead[t] = value / value.sum(1, keepdims=True)
    both = np.zeros((labels, labels))
    for t in range(places - 2, -1, -1):
        right = local[t + 1] * behind[t + 1]
        value = right @ step.T
        value /= value.sum(1, keepdims=True)
        value[~used[t + 1]] = 1
        behind[t] = value
        if count_moves:
            pair = ahead[t, :, :, None] * step * right[:, None, :]
            both += (pair / pair.sum((1, 2), keepdims=True))[used[t + 1]].sum(0)
    chance = ahead * behind
    return chance / chance.sum(2, keepdims=True), both


@dataclass
class LanguageField:
    """``names`` are the labels; ``weights`` has a row for each feature bucket,
    ``triples`` one for each bucket of byte triples."""

    names: list[str]
    weights: np.ndarray
    triples: np.ndarray
    moves: np.ndarray

    def word_scores(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each word's score for each language, worked out once a distinct word."""
        _, first, again = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        starts, ends = starts[first], ends[first]
        whole, triple = _features(block, starts, ends)
        out = self.weights[whole].sum(1)
        inside, size = _triples_inside(starts, ends)
        long = size > 0
        if len(inside):
            out[long] += np.add.reduceat(self.triples[triple[inside]], (np.cumsum(size) - size)[long], axis=0)
        return out.astype(np.float32)[again]

    def word_chances(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each language for each word of a block, and the bounds
        that tell which words each text has."""
        low, starts, ends, bounds = _words(block)
        scores = self.word_scores(low, starts, ends)
        count = np.diff(bounds)
        stretches = -(-count // STRETCH)
        first = np.cumsum(stretches) - stretches
        owner = owners(bounds)
        place = np.arange(len(starts)) - bounds[:-1][owner]
        chain, place = first[owner] + place // STRETCH, place % STRETCH
        table = np.zeros((STRETCH, int(stretches.sum()), len(self.names)), np.float32)
        used = np.zeros(table.shape[:2], bool)
        table[place, chain], used[place, chain] = scores, True
        return _marginals(table, used, self.moves)[0][place, chain], bounds


def _chains(count: np.ndarray) -> np.ndarray:
    """Words of texts with ``count`` words each, dealt into chains of at most
    ``STRETCH``: one row a chain, -1 after its last word."""
    begins = np.cumsum(count) - count
    stretches = -(-count // STRETCH)
    text = np.repeat(np.arange(len(count)), stretches)
    first = STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    place = first[:, None] + np.arange(STRETCH)
    return np.where(place < count[text][:, None], begins[text][:, None] + place, -1)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Chains that begin with the first half of ``left`` and go on with that of ``right``."""
    half = STRETCH // 2
    both = np.hstack([left[:, :half], right[:, :half]])
    return np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)


def fit_field(texts: list[str], languages: list[str], passes: int = 6, chains_a_step: int = 256, seed: int = 11) -> LanguageField:
    """Fit to every word of texts of one known language each.  To learn how languages
    follow each other, one chain in eight is made of two halves of different texts."""
    names = sorted(set(languages))
    truth = np.array([names.index(x) for x in languages], np.int64)
    kinds = len(names)
    field = LanguageField(names, np.zeros((BUCKETS, kinds)), np.zeros((BUCKETS, kinds)), np.zeros((kinds, kinds)))
    # Features are listed once for each distinct word of a block; triples are numbered after the others.
    kind_of, labels, counts, listed, sizes = [], [], [], [], []
    for block in blocks(pa.array(texts, pa.string())):
        low, starts, ends, bounds = _words(block)
        _, first, again = np.unique(low.hashes(starts, ends), return_index=True, return_inverse=True)
        whole, triple = _features(low, starts[first], ends[first])
        inside, size = _triples_inside(starts[first], ends[first])
        each = np.repeat(np.arange(len(first)), size)
        order = np.argsort(np.concatenate([np.repeat(np.arange(len(first)), whole.shape[1]), each]), kind="stable")
        listed.append(np.concatenate([whole.ravel(), triple[inside] + BUCKETS])[order])
        kind_of.append(again + sum(map(len, sizes)))
        sizes.append(size + whole.shape[1])
        counts.append(np.diff(bounds))
        labels.append(truth[block.first + owners(bounds)])
    if kinds < 2 or not sum(map(len, labels)):
        return field
    kind_of, labels, counts, listed, sizes = (np.concatenate(x) for x in (kind_of, labels, counts, listed, sizes))
    heads, chains = np.cumsum(sizes) - sizes, _chains(counts)
    table = np.zeros((2 * BUCKETS, kinds))
    draw = np.random.default_rng(seed)
    power, power_moves = np.full(table.shape, 1e-6), np.full(field.moves.shape, 1e-6)
    for _ in range(passes):
        order = draw.permutation(len(chains))
        for at in range(0, len(chains), chains_a_step):
            words = chains[order[at : at + chains_a_step]]
            mixed = draw.random(len(words)) < 0.125
            words[mixed] = _mixed(words[mixed], chains[draw.integers(0, len(chains), int(mixed.sum()))])
            words = words.T
            used = words >= 0
            met, which = np.unique(kind_of[words[used]], return_inverse=True)
            size = sizes[met]
            begins = np.cumsum(size) - size
            features = listed[np.repeat(heads[met] - begins, size) + np.arange(size.sum())]
            scores = np.zeros((*words.shape, kinds))
            scores[used] = np.add.reduceat(table[features], begins, axis=0)[which]
            chance, both = _marginals(scores, used, field.moves, True)
            wanted = labels[words]
            error = chance[used]
            error[np.arange(len(error)), wanted[used]] -= 1
            seen = np.zeros((kinds, kinds))
            np.add.at(seen, (wanted[:-1][used[1:]], wanted[1:][used[1:]]), 1)
            by_word = [np.repeat(np.bincount(which, e, len(met)), size) for e in error.T]
            slope = np.column_stack([np.bincount(features, e, len(table)) for e in by_word]) / words.shape[1] + 1e-4 * table
            power += slope**2
            table -= 0.1 * slope / np.sqrt(power)
            slope = (both - seen) / words.shape[1] + 1e-4 * field.moves
            power_moves += slope**2
            field.moves -= 0.1 * slope / np.sqrt(power_moves)
    field.weights, field.triples = table[:BUCKETS], table[BUCKETS:]
    return field


def fit_language(docs: DataFrame, sample_rows: int = 1_000) -> LanguageField:
    """A field fitted on at most ``sample_rows`` documents that have a ``lang``;
    their whole texts are brought to the driver, which that number bounds.  The same
    documents give the same field however they are stored."""
    rows = sorted(labelled_sample(docs, docs, "lang", sample_rows).select("text", "label").collect())
    return fit_field([r["text"] for r in rows], [r["label"] for r in rows])


def predict_language(docs: DataFrame, field: LanguageField) -> DataFrame:
    """``doc_id, lang_pred, score, n_words, shares`` for each row of ``docs``.

    ``shares`` holds each language's share of the words, ``score`` that of
    ``lang_pred``.  A text that is NULL or has no letter gets ``und`` and 0, as
    does every text when nothing was learned."""
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = sent.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                if not field.names:
                    shares, count = np.zeros((block.rows, 1)), np.zeros(block.rows, np.int64)
                else:
                    chance, bounds = field.word_chances(block)
                    sums = np.zeros((len(chance) + 1, len(field.names)))
                    np.cumsum(chance, axis=0, out=sums[1:])
                    count = np.diff(bounds)
                    shares = np.diff(sums[bounds], axis=0) / np.maximum(count, 1)[:, None]
                # Bytes beyond ASCII may be marks only; such texts are rare and looked at in full.
                plain = np.concatenate([[0], np.cumsum(_LETTER[block.data] & (block.data < 128))])
                for i in np.flatnonzero((np.diff(plain[block.bounds]) == 0) & (count > 0)):
                    text = block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().decode()
                    count[i] *= any(c.isalpha() for c in text)
                shares[count == 0] = 0
                best = shares.argmax(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.rows),
                        pa.array([field.names[b] if n else UNKNOWN for b, n in zip(best, count, strict=True)], pa.string()),
                        pa.array(shares.max(1).clip(0, 1), pa.float64()),
                        pa.array(count, pa.int64()),
                        pa.array(list(shares), pa.list_(pa.float64())),
                    ],
                    ["doc_id", "lang_pred", "score", "n_words", "shares"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, n_words long, shares array<double>"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(work, schema)
