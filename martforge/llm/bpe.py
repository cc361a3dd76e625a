"""Byte-level BPE encoding and decoding by a file of ranked byte sequences.

A text is split by a pattern; in each piece the adjacent pair of parts with the
lowest rank is merged, the leftmost first, until no pair has a rank.  A segment
tree over the piece's byte positions holds the pair ranks: its root tells the
next merge, and a merge changes three leaves, so a piece of n bytes takes
O(n log n) steps however long it is.  Short pieces are merged side by side, their
trees being rows of one array; a long piece has a tree of its own.

Texts repeat most of their words, so each block of texts encodes its distinct
words once and copies their ids into place.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from martforge.llm.textarrays import IS_SPACE, Block, blocks

#: The split pattern that goes with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = 1 << 62
# Pieces of up to this many bytes are merged side by side.
_SHORT = 64
# A worker forgets its words when it remembers more than this.
_REMEMBERED = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with a base64 byte sequence and its rank a line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(sequence): int(rank) for sequence, rank in pairs}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    count = len(piece)
    leaves = 1 << (count - 1).bit_length()
    # A leaf is the rank of the pair that starts there, with the position below it.
    tree = [_NONE] * (2 * leaves)
    end = list(range(1, count + 1))
    before = list(range(-1, count - 1))
    for i in range(count - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank << 32 | i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(position: int, value: int) -> None:
        node = leaves + position
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    def pair(position: int) -> int:
        middle = end[position]
        rank = ranks.get(piece[position : end[middle]]) if middle < count else None
        return _NONE if rank is None else rank << 32 | position

    while tree[1] < _NONE:
        at = tree[1] & 0xFFFFFFFF
        gone = end[at]
        end[at] = end[gone]
        if end[at] < count:
            before[end[at]] = at
        update(gone, _NONE)
        update(at, pair(at))
        if before[at] >= 0:
            update(before[at], pair(before[at]))
    ids, at = [], 0
    while at < count:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class PairRanks:
    """Ranks of pairs of adjacent tokens, for arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for sequence, rank in ranks.items():
            for cut in range(1, len(sequence)):
                left, right = ranks.get(sequence[:cut]), ranks.get(sequence[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Tree leaves of pairs that start at ``position``; a token of -1 stands
        for the end of a piece."""
        if not len(self.keys):
            return np.full(len(left), _NONE)
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        known = (self.keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at] << 32 | position, _NONE)


def merge_pieces(pieces: list[bytes], ranks: dict[bytes, int], pairs: PairRanks) -> list[bytes]:
    """Ids of short pieces of two bytes or more, each as the bytes of an int32
    array.  All pieces do their next merge in the same step."""
    size = np.array([len(p) for p in pieces])
    room = 1 << int(size.max() - 1).bit_length()
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
    used = np.arange(room) < size[:, None]
    # A column more than the leaves: -1 as "before the first" and ``room`` as "behind the last" meet there.
    tokens = np.full((len(pieces), room + 1), -1, np.int64)
    tokens[:, :-1][used] = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    behind = np.where(np.arange(1, room + 2) < size[:, None], np.arange(1, room + 2), room)
    before = np.tile(np.arange(-1, room), (len(pieces), 1))
    tree = np.full((len(pieces), 2 * room), _NONE)
    spot = np.tile(np.arange(room), len(pieces))
    tree[:, room:] = pairs.leaves(tokens[:, :-1].ravel(), tokens[:, 1:].ravel(), spot).reshape(-1, room)
    for node in range(room - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    rows = np.arange(len(pieces))
    while len(rows := rows[tree[rows, 1] < _NONE]):
        best = tree[rows, 1]
        at = best & 0xFFFFFFFF
        gone = behind[rows, at]
        after, ahead = behind[rows, gone], before[rows, at]
        tokens[rows, at], tokens[rows, gone] = best >> 32, -1
        behind[rows, at], before[rows, after] = after, at
        here = tokens[rows, at]
        tree[rows, room + gone] = _NONE
        tree[rows, room + at] = pairs.leaves(here, tokens[rows, after], at)
        inner = ahead >= 0
        tree[rows[inner], room + ahead[inner]] = pairs.leaves(tokens[rows, ahead], here, ahead)[inner]
        nodes = np.stack([room + gone, room + at, room + np.where(inner, ahead, at)])
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
    left = tokens >= 0
    flat, cuts = tokens[left].astype(np.int32).tobytes(), np.cumsum(4 * left.sum(1)).tolist()
    return [flat[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]


class Encoder:
    """Encodes and decodes blocks of texts with one set of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._split = regex.compile(pattern).findall
        self._pairs = PairRanks(ranks)
        self._words: dict[bytes, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        size = max(ranks.values(), default=-1) + 1
        sequences = [b""] * size
        for sequence, rank in ranks.items():
            sequences[rank] = sequence
        self._bytes = np.frombuffer(b"".join(sequences), np.uint8)
        self._bounds = np.concatenate([[0], np.cumsum([len(s) for s in sequences], dtype=np.int64)])

    def __reduce__(self):
        return Encoder, (self.ranks, self.pattern)

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words."""
        split = [self._split(word.decode()) for word in words]
        groups: dict[int, list[str]] = {}
        for piece in {p for pieces in split for p in pieces if p not in self._pieces}:
            raw = piece.encode()
            if raw in self.ranks or len(raw) > _SHORT:
                self._pieces[piece] = np.array(merge_piece(raw, self.ranks), np.int32).tobytes()
            else:
                groups.setdefault((len(raw) - 1).bit_length(), []).append(piece)
        for group in groups.values():
            self._pieces.update(zip(group, merge_pieces([p.encode() for p in group], self.ranks, self._pairs), strict=True))
        for word, pieces in zip(words, split, strict=True):
            self._words[word] = b"".join([self._pieces[p] for p in pieces])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's."""
        data = block.data
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(block.rows + 1, np.int64)
        # The pattern never joins a space to what stands before it, unless that is white space too.
        padded = np.concatenate([[32, 32, 32], data])
        third, second, last = padded[:-3], padded[1:-2], padded[2:-1]
        wide_space = (last >= 128) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
        cut = (data == 32) & ~IS_SPACE[last] & ~((last >= 28) & (last < 32)) & ~wide_space
        cut[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, first, again = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        new = [w for w in words if w not in self._words]
        if len(self._words) > _REMEMBERED:
            self._words.clear()
            self._pieces.clear()
            new = words
        if new:
            self._learn(new)
        found = [self._words[w] for w in words]
        size = np.array([len(f) for f in found]) // 4
        flat, at = np.frombuffer(b"".join(found), np.int32), np.cumsum(size) - size
        ids, sizes = _gather(flat, at[again], size[again])
        return ids, sizes[np.searchsorted(starts, block.bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes that each run of ids stands for."""
        flat, sizes = _gather(self._bytes, self._bounds[ids], self._bounds[ids + 1] - self._bounds[ids])
        raw, cuts = flat.tobytes(), sizes[bounds].tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def _gather(flat: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``flat[a:a + n]`` for each ``a, n``, end to end, and their bounds."""
    bounds = np.concatenate([[0], np.cumsum(size)])
    return flat[np.repeat(at - bounds[:-1], size) + np.arange(bounds[-1])], bounds


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with a column ``ids``: the token ids of the whole text.  NULL and
    empty texts have none.  A column of that name in ``docs`` is replaced."""
    docs = docs.drop("ids")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(batch.schema.get_field_index("text"))):
                ids, bounds = encoder.value.encode(block)
                column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield batch.slice(block.first, block.rows).append_column("ids", column)

    return docs.mapInArrow(work, StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType()))]))


def decode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with a column ``decoded``: the bytes that ``ids`` stand for, none
    where it is NULL.  A column of that name in ``docs`` is replaced."""
    docs = docs.drop("decoded")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = part.column(part.schema.get_field_index("ids"))
                sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                values = ids.flatten().to_numpy(zero_copy_only=False)
                found = encoder.value.decode(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))
                yield part.append_column("decoded", pa.array(found, pa.binary()))

    return docs.mapInArrow(work, StructType([*docs.schema.fields, StructField("decoded", BinaryType())]))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for each row of ``docs``:
    how many tokens its text has, and hashes of the ids (decimal, joined by
    commas) and of the bytes they decode to, to compare runs and tokenizers."""
    encoded = decode_documents(encode_documents(docs.select("doc_id", F.col("text").cast("string").alias("text")), ranks).drop("text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
