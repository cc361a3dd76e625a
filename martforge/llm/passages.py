"""Passages that documents repeat from others, found by collinear chaining.

Seeds are runs of five words, of which each document keeps the smallest hash in
every window of sixteen, so any repeat of twenty words has a seed.  A seed found
in several documents is matched with its first occurrence only, the one in the
document with the smallest id: a passage in thousands of documents gives as many
matches, not their square.  Parts of a passage may occur earlier in other documents
than the whole does, so where a document has nothing but common seeds for the length
of a passage, every run of that length is matched with its first occurrence too: an
exact repeat always finds a document that has all of it.

Matches of two documents that lie in the same order in both are chained, with costs for gaps, through a Fenwick tree.  Each chain is then
aligned word by word on both documents and divided where too much text of the
document's own stands between, which finds where each passage begins and ends and
how much of it agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.textarrays import Block, blocks, mix, owners
from martforge.session import materialize

SEED, WINDOW = 5, 16
# A gap of n words between two seeds costs this much for each of its words on either side.
GAP_COST = 0.08


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    low = block.lowered()
    starts, ends, bounds = low.words()
    return low.hashes(starts, ends), bounds, starts, ends


def seeds(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and word place of the seeds that the texts keep."""
    rolled = words.copy()
    for step in range(1, SEED):
        if len(words) > step:
            rolled[:-step] = mix(rolled[:-step] * np.uint64(1_000_003) + words[step:])
    owner = owners(bounds)
    place = np.arange(len(words)) - bounds[:-1][owner]
    usable = place + SEED <= np.diff(bounds)[owner]
    hashes, owner, place = rolled[usable], owner[usable], place[usable]
    if not len(hashes):
        return hashes, owner, place
    # The smallest of a window; windows that reach into the next text are cut there by a value above all.
    gap = np.r_[owner[1:] != owner[:-1], True]
    at = np.arange(len(hashes)) + WINDOW * (np.cumsum(gap) - gap)
    wide = np.full(at[-1] + 2 * WINDOW, np.iinfo(np.uint64).max)
    wide[at] = hashes
    views = np.lib.stride_tricks.sliding_window_view(wide, WINDOW)
    full = np.diff(np.searchsorted(owner, np.arange(len(bounds))))[owner]
    begins = np.arange(len(hashes)) - np.searchsorted(owner, owner)
    # A window begins at every place but the last fifteen; a short text is one window.
    heads = at[(begins + WINDOW <= full) | (begins == 0)]
    picked = np.unique(heads + views[heads].argmin(1))
    kept = np.searchsorted(at, picked)
    return hashes[kept], owner[kept], place[kept]


def chains(own: np.ndarray, other: np.ndarray) -> list[np.ndarray]:
    """Chains of matches, as arrays of their numbers: both places rise along a
    chain.  The matches are given by their places in two documents."""
    order = np.lexsort((-other, own))
    rank = np.unique(other, return_inverse=True)[1] + 1
    size = int(rank.max()) + 1
    tree: list[tuple[float, int]] = [(-1e18, -1)] * size
    score, parent = [0.0] * len(own), [-1] * len(own)
    for i in order.tolist():
        here = GAP_COST * float(own[i] + other[i])
        best, at = (-1e18, -1), int(rank[i]) - 1
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        if best[0] - here > 0:
            score[i], parent[i] = SEED + best[0] - here, best[1]
        else:
            score[i] = SEED
        entry, at = (score[i] + here, i), int(rank[i])
        while at < size:
            if tree[at] < entry:
                tree[at] = entry
            at += at & -at
    used, found = [False] * len(own), []
    for end in sorted(range(len(own)), key=lambda i: -score[i]):
        chain, at = [], end
        while at >= 0 and not used[at]:
            used[at] = True
            chain.append(at)
            at = parent[at]
        if chain:
            found.append(np.array(chain[::-1]))
    return found


def align(left: np.ndarray, right: np.ndarray, own: np.ndarray, other: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The stretch of ``left`` that a chain spans: its first word, whether each of
    its words agrees with ``right``, and the place in ``right`` it is held against.
    Beyond the outer seeds it goes on as long as agreeing words outweigh the
    others two to one."""

    def reach(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = a[: len(b)] == b[: len(a)]
        gain = np.cumsum(np.where(same, 1, -2))
        return same[: int(gain.argmax()) + 1 if len(gain) and gain.max() > 0 else 0]

    back = reach(left[: own[0]][::-1], right[: other[0]][::-1])[::-1]
    agree, places = [back], [np.arange(other[0] - len(back), other[0])]
    # Seeds between two that lie equally far apart in both documents add nothing.
    turns = np.flatnonzero(np.diff(own - other))
    ends = np.unique(np.r_[0, turns, turns + 1, len(own) - 1])
    for i, j in zip(ends, ends[1:], strict=False):
        a, b = left[own[i] : own[j]], right[other[i] : other[j]]
        both = min(len(a), len(b))
        head, tail = a[:both] == b[:both], a[len(a) - both :] == b[len(b) - both :]
        # Where the gaps differ, words before the cut follow the first seed, those after it lead to the second.
        cut = int((np.r_[0, np.cumsum(head)] - np.r_[0, np.cumsum(tail)]).argmax())
        more = len(a) - both
        agree += [head[:cut], np.zeros(more, bool), tail[cut:]]
        places += [other[i] + np.arange(cut), np.full(more, other[i] + cut), other[j] - both + np.arange(cut, both)]
    ahead = reach(left[own[-1] :], right[other[-1] :])
    return int(own[0]) - len(back), np.concatenate([*agree, ahead]), np.concatenate([*places, other[-1] + np.arange(len(ahead))])


def pieces(agree: np.ndarray, min_words: int, similarity: float, loss: float = 2.0) -> list[tuple[int, int]]:
    """The parts of an aligned stretch that are passages by themselves.

    Each is a stretch that no longer one outweighs, with a gain of 1 for a word
    that agrees and a ``loss`` for one that doesn't.  Where too few of its words
    agree, it is divided again with a higher loss."""
    edges = np.r_[0, np.flatnonzero(np.diff(agree)) + 1, len(agree)]
    found: list[tuple[float, float, int, int]] = []
    total = 0.0
    for start, end in zip(edges.tolist(), edges[1:].tolist(), strict=False):
        before, total = total, total + (end - start) * (1 if agree[start] else -loss)
        if total < before:
            continue
        # Join with the nearest earlier one that begins lower, if this one ends higher.
        low, high, at = before, total, len(found) - 1
        while at >= 0:
            if found[at][0] >= low:
                at -= 1
            elif found[at][1] < high:
                low, start = found[at][0], found[at][2]
                del found[at:]
                at -= 1
            else:
                break
        found.append((low, high, start, end))
    out = []
    for _, _, start, end in found:
        if end - start >= min_words:
            part = agree[start:end]
            if part.sum() >= similarity * len(part):
                out.append((start, end))
            else:
                out += [(start + a, start + b) for a, b in pieces(part, min_words, similarity, loss * 1.25)]
    return out


def common_runs(words: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of each run of ``length`` words that may occur in another
    document too, by the places of the seeds that do."""
    places = np.unique(places)
    groups = np.split(places, np.flatnonzero(np.diff(places) > WINDOW) + 1)
    hashes, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for group in groups:
        # A repeat has a seed in each of its windows, so at most fifteen words before the first and after the last.
        start, end = max(0, int(group[0]) - WINDOW + 1), min(len(words), int(group[-1]) + SEED + WINDOW - 1)
        if group[-1] - group[0] < length - SEED - 2 * (WINDOW - 1) or end - start < length:
            continue
        value = np.zeros(end - start - length + 1, np.uint64)
        for step in range(length):
            value = value * np.uint64(0x9E3779B97F4A7C15) + words[start + step : end - length + 1 + step]
        hashes.append(mix(value))
        at.append(np.arange(start, end - length + 1))
    return np.concatenate(hashes), np.concatenate(at)


def joined_runs(own: np.ndarray, other: np.ndarray, length: int) -> list[np.ndarray]:
    """Matched runs of ``length`` words as chains of two seeds: runs that overlap
    alike in both documents are one, and of the rest only those stay that are
    needed to reach every word, however often a text says the same."""
    order = np.lexsort((own, own - other))
    own, other = own[order], other[order]
    new = np.flatnonzero((np.diff(own - other) != 0) | (np.diff(own) > length)) + 1
    first, last = np.r_[0, new], np.r_[new - 1, len(own) - 1]
    order = np.argsort(own[first], kind="stable")
    first, last = first[order], last[order]
    starts, ends = own[first].tolist(), (own[last] + length).tolist()
    kept, done, i = [], -1, 0
    while i < len(starts):
        best = -1
        while i < len(starts) and starts[i] <= done:
            if ends[i] > max(done, ends[best] if best >= 0 else 0):
                best = i
            i += 1
        if best >= 0:
            kept.append(best)
            done = ends[best]
        elif i < len(starts):
            done = starts[i]
    tail = length - SEED
    return [np.array([[own[first[k]], other[first[k]]], [own[last[k]] + tail, other[last[k]] + tail]]) for k in kept]


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``doc_id, first_word, end_word, source_id, source_word, similarity`` for
    every passage of at least ``min_words`` words that a document of ``docs``
    (``doc_id, text``) repeats from one with a smaller id.

    Places count words between white space, from 0; ``similarity`` is the share of
    words that agree.  Letter case of A to Z is ignored.  Passages of one document
    that come from different ones may overlap.  Texts that are NULL, empty or
    shorter than a passage, and rows without an id, are in no row; a passage that
    only one document has, however often, is no repeat.

    Exact repeats are all found.  One with edited words may be missed if its seeds
    occur first in documents that have only parts of it.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words, bounds, _, _ = _words(block)
                hashes, owner, place = seeds(words, bounds)
                ids = batch.column(0).take(pa.array(owner + block.first))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids, pa.array(place, pa.int32())], ["seed", "doc_id", "place"])

    found = texts.mapInArrow(find, "seed long, doc_id long, place int")
    first = found.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"), F.min_by("place", "doc_id").alias("source_place"), F.max("doc_id").alias("last_id")
    )
    common = materialize(found.join(first.where("last_id > source_id").drop("last_id"), "seed").drop("seed"))
    matches = (
        common.where("doc_id > source_id")
        .groupBy("doc_id", "source_id")
        .agg(F.collect_list(F.struct("place", "source_place")).alias("matches"))
    )
    # What the seeds leave open of a passage: less than a window on either side.
    shortest = max(0, min_words - 2 * (WINDOW + SEED))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for pairs in batch.column(2):
                own, other = (pairs.values.field(k).to_numpy() for k in (0, 1))
                kept = [c for c in chains(own, other) if own[c[-1]] + SEED - own[c[0]] >= shortest]
                rows.append([np.column_stack([own[c], other[c]]).astype(np.int32).tobytes() for c in kept])
            batch = pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.list_(pa.binary()))], ["doc_id", "source_id", "chains"])
            yield batch.filter(pa.array([len(r) > 0 for r in rows], pa.bool_()))

    chained = materialize(matches.mapInArrow(chain, "doc_id long, source_id long, chains array<binary>"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words, bounds, _, _ = _words(block)
                short = (words >> np.uint64(32)).astype(np.uint32)
                rows = [short[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                ids, places = (batch.column(c).slice(block.first, block.rows) for c in (0, 2))
                yield pa.RecordBatch.from_arrays([ids, pa.array(rows, pa.binary()), places], ["doc_id", "words", "places"])

    length = max(min_words, SEED)
    # Documents with so many common seeds close together that a passage may lie there.
    near = common.groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("places"))

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for places in batch.column(1):
                places = places.values.to_numpy()
                cuts = np.r_[0, np.flatnonzero(np.diff(places) > WINDOW) + 1, len(places)]
                keep.append(bool((places[cuts[1:] - 1] - places[cuts[:-1]]).max() >= length - SEED - 2 * (WINDOW - 1)))
            yield batch.filter(pa.array(keep, pa.bool_()))

    near = near.mapInArrow(stretch, "doc_id long, places array<int>")
    involved = chained.select("doc_id").union(chained.select("source_id")).distinct().join(near, "doc_id", "full")
    spelled = materialize(texts.join(involved, "doc_id").mapInArrow(spell, "doc_id long, words binary, places array<int>"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                runs = [
                    common_runs(np.frombuffer(w.as_py(), np.uint32).astype(np.uint64), p.values.to_numpy(), length)
                    for w, p in zip(part.column(1), part.column(2), strict=True)
                ]
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(runs)), [len(h) for h, _ in runs])))
                hashes, places = (np.concatenate([r[k] for r in runs]) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids, pa.array(places, pa.int32())], ["run", "doc_id", "place"])

    # Read twice rather than saved: a row for each word takes more room than the texts.
    runs = spelled.where("places is not null").mapInArrow(spread, "run long, doc_id long, place int")
    first_run = runs.groupBy("run").agg(
        F.min("doc_id").alias("source_id"), F.min_by("place", "doc_id").alias("source_place"), F.max("doc_id").alias("last_id")
    )
    repeats = (
        runs.join(first_run.where("last_id > source_id").drop("last_id"), "run")
        .where("doc_id > source_id")
        .groupBy("doc_id", "source_id")
        .agg(F.collect_list(F.struct("place", "source_place")).alias("matches"))
    )

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for pairs in batch.column(2):
                own, other = (pairs.values.field(k).to_numpy() for k in (0, 1))
                rows.append([c.astype(np.int32).tobytes() for c in joined_runs(own, other, length)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.list_(pa.binary()))], ["doc_id", "source_id", "chains"])

    # Saved, so that the runs' shuffle files are gone before texts are dealt out for the alignment.
    exact = materialize(repeats.mapInArrow(join_runs, "doc_id long, source_id long, chains array<binary>"))
    chained = (
        chained.withColumn("exact", F.lit(False))
        .union(exact.withColumn("exact", F.lit(True)))
        .groupBy("doc_id", "source_id")
        .agg(F.flatten(F.sort_array(F.collect_list(F.struct("exact", "chains"))).getField("chains")).alias("chains"))
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "first_word", "end_word", "source_id", "source_word", "similarity"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        for batch in batches:
            out = []
            for doc, source, kept, left, right in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                left, right = np.frombuffer(left, np.uint32), np.frombuffer(right, np.uint32)
                known: list[tuple[int, int]] = []
                for raw in kept:
                    own, other = np.frombuffer(raw, np.int32).reshape(-1, 2).T
                    if own[-1] + SEED > len(left) or other[-1] + SEED > len(right):
                        continue  # another row with the same id
                    if any(start <= own[0] and own[-1] + SEED <= end for start, end in known):
                        continue
                    first, agree, places = align(left, right, own, other)
                    for start, end in pieces(agree, min_words, similarity):
                        known.append((first + start, first + end))
                        out.append((doc, first + start, first + end, source, int(places[start]), float(agree[start:end].mean())))
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return (
        chained.join(spelled.select("doc_id", "words"), "doc_id")
        .join(spelled.select(F.col("doc_id").alias("source_id"), F.col("words").alias("source_words")), "source_id")
        .select("doc_id", "source_id", "chains", "words", "source_words")
        .mapInArrow(confirm, "doc_id long, first_word long, end_word long, source_id long, source_word long, similarity double")
        .distinct()
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of their texts; all other bytes stay.
    A document left without any word is dropped, one that had none is kept.
    Rows that share an id are cut alike, so ids must tell different texts apart."""
    columns = docs.columns
    # A name that no column of the documents has.
    name = "cuts" + "_" * max(map(len, columns))
    cuts = materialize(passages).groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "end_word")).alias(name))
    whole = docs.join(cuts, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_at = batch.schema.get_field_index("text")
            texts = []
            for block in blocks(batch.column(text_at)):
                _, bounds, starts, _ = _words(block)
                for i in range(block.rows):
                    begin, end = block.bounds[i : i + 2]
                    own = np.append(starts[bounds[i] : bounds[i + 1]], end)
                    keep = np.ones(end - begin, bool)
                    for span in batch.column(batch.num_columns - 1)[block.first + i].as_py() or ():
                        keep[own[span["first_word"]] - begin : own[min(span["end_word"], len(own) - 1)] - begin] = False
                    texts.append(block.data[begin:end][keep].tobytes().decode())
            whole_texts, uncut = batch.column(text_at), batch.column(batch.num_columns - 1).is_null()
            texts = pc.if_else(uncut, whole_texts, pa.array(texts, whole_texts.type))
            out = pa.RecordBatch.from_arrays(
                [texts if k == text_at else c for k, c in enumerate(batch.columns[:-1])], batch.schema.names[:-1]
            )
            yield out.filter(pc.or_(uncut, pa.array([bool(t and t.strip()) for t in texts.to_pylist()], pa.bool_())))

    return whole.select(*(f"`{c}`" for c in columns), name).mapInArrow(cut, docs.schema)
