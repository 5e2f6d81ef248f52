"""Byte-level BPE encoding and decoding with numpy matrices.

A text is split into pieces by a pattern. Pieces not met before in the task are encoded together:
pieces of similar length fill the rows of a matrix of token ids, and in every round each row merges
its leftmost pair of lowest rank. All rows lose one token a round, so the matrix stays rectangular;
rows without a pair left to merge leave it. A hash table gives the rank of a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm.batches import append_columns

#: Where texts are split. Character classes are those of the installed `regex` library; encoders that
#: follow an older Unicode version treat the newest letters and digits as symbols.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.iinfo(np.int32).max
PADDING = -1
#: Longer pieces are encoded alone, merging many pairs a round.
LONG_PIECE = 256
MATRIX_CELLS = 4_000_000
#: Pieces (and their bytes) whose ids a task remembers.
REMEMBERED_PIECES, REMEMBERED_BYTES = 400_000, 16 << 20


class PairRanks:
    """A hash table from pairs of token ids to the rank, which is also the id, of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, dtype=np.int32)
        keys, values = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        slots = self.slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            _, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), dtype=bool)
            rest[placed] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NO_PAIR; pairs with padding have none."""
        keys = left.astype(np.int64) << 32 | right
        slots = self.slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.ranks[slots], NO_PAIR)
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            held = self.keys[slots[open_]]
            same = held == keys[open_]
            found[open_[same]] = self.ranks[slots[open_[same]]]
            open_ = open_[~same & (held != -1)]
        return np.where((left == PADDING) | (right == PADDING), NO_PAIR, found)


def merge_rows(ids: np.ndarray, pairs: PairRanks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge every row of a padded matrix to the end; yields (row numbers, their final ids) as rows finish."""
    rows = np.arange(len(ids))
    ranks = np.full(ids.shape, NO_PAIR, dtype=np.int32)
    ranks[:, :-1] = pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
    while len(ids):
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(ids)), at]
        done = best == NO_PAIR
        if done.any():
            yield rows[done], ids[done]
            rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
            if not len(ids):
                return
        row = np.arange(len(ids))
        ids[row, at] = best
        left = np.ones(ids.shape, dtype=bool)
        left[row, at + 1] = False
        width = ids.shape[1] - 1
        ids, ranks = ids[left].reshape(-1, width), ranks[left].reshape(-1, width)
        ranks[:, -1] = NO_PAIR
        follows = at + 1 < width
        ranks[row[follows], at[follows]] = pairs.find(best[follows], ids[row[follows], at[follows] + 1])
        leads = at > 0
        ranks[row[leads], at[leads] - 1] = pairs.find(ids[row[leads], at[leads] - 1], best[leads])


def merge_long(ids: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """Merge one long piece with the result of merging one leftmost lowest pair at a time.

    All places of the lowest pair are merged in one round, up to the first merge that makes a pair
    of the same or a lower rank, since that one would be next.
    """
    ranks = np.append(pairs.find(ids[:-1], ids[1:]), NO_PAIR)
    while (best := ranks.min()) != NO_PAIR:
        at = np.flatnonzero(ranks == best)
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # in a run of overlapping pairs, every other one merges
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        padded = np.concatenate([[PADDING], ids, [PADDING, PADDING]])
        before = np.where(np.diff(at, prepend=-2) == 2, best, padded[at])
        merged = np.full(len(at), best)
        lower = np.minimum(pairs.find(before, merged), pairs.find(merged, padded[at + 3])) <= best
        if lower.any():
            at = at[: lower.argmax() + 1]
        ids[at] = best
        left = np.ones(len(ids), dtype=bool)
        left[at + 1] = False
        at = (np.cumsum(left) - 1)[at]
        ids, ranks = ids[left], ranks[left]
        changed = np.concatenate([at, at[at > 0] - 1])
        ranks[changed] = pairs.find(ids[changed], np.append(ids, PADDING)[changed + 1])
    return ids


def encode_pieces(pieces: list[bytes], ranks: dict[bytes, int], pairs: PairRanks) -> list[bytes]:
    """The ids of each piece, packed as little-endian 32-bit integers."""
    packed: list[bytes] = [b""] * len(pieces)
    byte_ids = np.array([ranks.get(bytes([b]), PADDING) for b in range(256)], dtype=np.int32)
    lengths = np.array([0 if p in ranks else len(p) for p in pieces], dtype=np.int64)
    for i in np.flatnonzero(lengths == 0):
        packed[i] = ranks[pieces[i]].to_bytes(4, "little")
    for i in np.flatnonzero(lengths > LONG_PIECE):
        packed[i] = merge_long(byte_ids[np.frombuffer(pieces[i], dtype=np.uint8)], pairs).astype("<u4").tobytes()
    order = np.argsort(lengths, kind="stable")
    order = order[(lengths[order] > 0) & (lengths[order] <= LONG_PIECE)]
    start = 0
    while start < len(order):
        shortest = lengths[order[start]]
        width = shortest + shortest // 8  # rows of one matrix differ in length by an eighth at most
        stop = min(int(np.searchsorted(lengths[order], width, "right")), start + max(1, MATRIX_CELLS // width))
        bucket = order[start:stop]
        sizes = lengths[bucket]
        ids = np.full((len(bucket), int(sizes.max())), PADDING, dtype=np.int32)
        ids[np.arange(ids.shape[1]) < sizes[:, None]] = byte_ids[np.frombuffer(b"".join([pieces[i] for i in bucket]), dtype=np.uint8)]
        for rows, final in merge_rows(ids, pairs):
            counts = 4 * (final != PADDING).sum(axis=1)
            width_bytes, data = 4 * final.shape[1], final.astype("<u4").tobytes()
            for k, (i, count) in enumerate(zip(bucket[rows].tolist(), counts.tolist())):
                packed[i] = data[k * width_bytes : k * width_bytes + count]
        start = stop
    return packed


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep: list[str] | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add n_tokens and token_ids, the ids of `text` packed as little-endian 32-bit integers.

    `numpy.frombuffer(token_ids, "<u4")` reads them. Strings of special tokens are ordinary text.
    Null and empty texts have no tokens. Texts are encoded whole, however long, and rows with equal
    texts get equal ids.
    """
    pairs = PairRanks(ranks)

    def make() -> Callable[[pa.Array], list]:
        import regex

        split = regex.compile(pattern).findall
        remembered: dict[str, bytes] = {}

        def encode(texts: pa.Array) -> list:
            found = [split(text or "") for text in texts.to_pylist()]
            fresh = list(set().union(*found).difference(remembered))
            if len(remembered) > REMEMBERED_PIECES or sum(map(len, remembered)) > REMEMBERED_BYTES:
                remembered.clear()
                fresh = list(set().union(*found))
            remembered.update(zip(fresh, encode_pieces([p.encode() for p in fresh], ranks, pairs)))
            ids = [b"".join(map(remembered.__getitem__, pieces)) for pieces in found]
            return [[len(x) // 4 for x in ids], ids]

        return encode

    return append_columns(docs, ["text"], "n_tokens long, token_ids binary", make, keep)


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int], keep: list[str] | None = None) -> DataFrame:
    """Add decoded, the bytes that the packed ids in token_ids stand for; null ids give null.

    An id outside the vocabulary is an error.
    """

    def make() -> Callable[[pa.Array], list]:
        known = sorted(ranks, key=ranks.get)
        sizes = np.zeros(max(ranks.values(), default=0) + 1, dtype=np.int64)
        sizes[[ranks[t] for t in known]] = [len(t) for t in known]
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(known), dtype=np.uint8)

        def decode(packed: pa.Array) -> list:
            rows = packed.to_pylist()
            ids = np.frombuffer(b"".join([x or b"" for x in rows]), dtype="<u4").astype(np.int64)
            if len(ids) and (ids.max() >= len(sizes) or not sizes[ids].all()):
                raise ValueError("token ids that the vocabulary doesn't have")
            ends = np.concatenate([[0], np.cumsum(sizes[ids])])
            text = data[np.arange(ends[-1]) + np.repeat(starts[ids] - ends[:-1], sizes[ids])].tobytes()
            stops = ends[np.cumsum([0, *[len(x or b"") // 4 for x in rows]])].tolist()
            return [[None if x is None else text[a:b] for x, a, b in zip(rows, stops, stops[1:])]]

        return decode

    return append_columns(tokens, ["token_ids"], "decoded binary", make, keep)
