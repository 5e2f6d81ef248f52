"""Benchmark decontamination by Wu-Manber search over words.

The searched patterns are windows of consecutive benchmark words. For each pattern length a shift
table says, for the pair of words under the search position, how far the search may jump before
any pattern could end; pairs that end a pattern open the bucket of patterns with that ending, and
a direct comparison of the words confirms each occurrence. Many stretches of text advance side by
side, one array step at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import LETTERS_AND_DIGITS, append_columns, byte_keys, find_words, hash_words, text_slices

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW_WORDS = 13
MAX_BENCHMARK_BYTES = 256 << 20
TABLE_BITS = 18
STRETCH = 64


@dataclass
class PatternGroup:
    """Patterns of one length: word ids, shift table, and buckets by the last pair of words."""

    words: np.ndarray  # one row of word ids per pattern, ordered by ending
    texts: list[tuple[bytes, ...]]
    items: list[list[str]]
    shifts: np.ndarray
    endings: np.ndarray


def split_words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def item_windows(words: list[bytes], size: int = WINDOW_WORDS) -> list[tuple[bytes, ...]]:
    """All windows of `size` words; a shorter item that has words is one window."""
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def word_hashes(words: list[bytes], keys: np.ndarray) -> np.ndarray:
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
    return hash_words(data, np.cumsum(lengths) - lengths, keys)


def build_patterns(items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS) -> tuple[np.ndarray, list[PatternGroup]]:
    """The sorted hashes of all benchmark words, and one pattern group per window length."""
    owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        for window in item_windows(split_words(text), size):
            owners[window] |= {item_id} - {None}
    known = sorted({w for window in owners for w in window})
    if not known:
        return np.zeros(0, dtype=np.uint64), []
    hashes = word_hashes(known, byte_keys(LETTERS_AND_DIGITS, fold_case=True))
    order = np.argsort(hashes)
    ids = {known[i]: rank + 1 for rank, i in enumerate(order)}  # 0 stands for any other word
    groups = []
    for length in sorted({len(w) for w in owners}):
        texts = [w for w in owners if len(w) == length]
        words = np.array([[ids[x] for x in w] for w in texts], dtype=np.int64)
        endings = pair_slots(words[:, -2] if length > 1 else words[:, -1], words[:, -1])
        by_ending = np.argsort(endings, kind="stable")
        shifts = np.full(1 << TABLE_BITS, max(1, length - 1), dtype=np.int64)
        for end in range(1, length):
            np.minimum.at(shifts, pair_slots(words[:, end - 1], words[:, end]), length - 1 - end)
        if length == 1:
            shifts[endings] = 0
        groups.append(PatternGroup(words[by_ending], [texts[i] for i in by_ending], [sorted(owners[texts[i]]) for i in by_ending], shifts, endings[by_ending]))
    return hashes[order], groups


def candidate_ends(slots: np.ndarray, shifts: np.ndarray, length: int) -> np.ndarray:
    """Word positions where some pattern of this length may end, found by jumping along `slots`."""
    found = []
    at = np.arange(0, len(slots), STRETCH)
    stop = np.minimum(at + STRETCH, len(slots))
    at[0] = min(length - 1, len(slots))
    while True:
        active = at < stop
        at, stop = at[active], stop[active]
        if not len(at):
            return np.sort(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
        jump = shifts[slots[at]]
        found.append(at[jump == 0])
        at = at + np.maximum(jump, 1)


def occurrences(words: np.ndarray, group: PatternGroup) -> tuple[np.ndarray, np.ndarray]:
    """(last word position, pattern) of each place where a pattern's word ids stand in `words`."""
    length = group.words.shape[1]
    before = np.concatenate([words[:1], words[:-1]]) if length > 1 else words
    slots = pair_slots(before, words)
    ends = candidate_ends(slots, group.shifts, length)
    ends = ends[ends >= length - 1]
    low, high = (np.searchsorted(group.endings, slots[ends], side) for side in ("left", "right"))
    sizes = high - low
    ends = np.repeat(ends, sizes)
    patterns = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
    for back in range(length):
        same = words[ends - back] == group.words[patterns, length - 1 - back]
        ends, patterns = ends[same], patterns[same]
    return ends, patterns


def make_search(vocabulary: np.ndarray, groups: list[PatternGroup]):
    keys = byte_keys(LETTERS_AND_DIGITS, fold_case=True)

    def search(texts: pa.Array) -> list:
        n_words, n_hit, items = [], [], []
        for _, offsets, data in text_slices(texts):
            starts, ends, first = find_words(data, offsets, LETTERS_AND_DIGITS)
            hashed = hash_words(data, starts, keys)
            place = np.minimum(np.searchsorted(vocabulary, hashed), max(0, len(vocabulary) - 1))
            words = np.where(vocabulary[place] == hashed, place + 1, 0) if len(vocabulary) else np.zeros(len(hashed), np.int64)
            rows = len(offsets) - 1
            row_of = np.repeat(np.arange(rows), np.diff(first))
            depth = np.zeros(len(words) + 1, dtype=np.int64)
            found: list[set[str]] = [set() for _ in range(rows)]
            for group in groups if len(words) else []:
                length = group.words.shape[1]
                for end, pattern in zip(*(x.tolist() for x in occurrences(words, group))):
                    start = end - length + 1
                    if row_of[start] == row_of[end] and tuple(WORD.findall(data[starts[start] : ends[end]].tobytes().lower())) == group.texts[pattern]:
                        depth[start] += 1
                        depth[end + 1] -= 1
                        found[row_of[end]].update(group.items[pattern])
            hits = np.concatenate([[0], np.cumsum(np.cumsum(depth[:-1]) > 0)])
            n_words += np.diff(first).tolist()
            n_hit += np.diff(hits[first]).tolist()
            items += [sorted(x) for x in found]
        return [n_words, n_hit, items]

    return search


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window_words: int = WINDOW_WORDS, max_benchmark_bytes: int = MAX_BENCHMARK_BYTES
) -> DataFrame:
    """Add n_words, n_hit (words inside an occurrence of a benchmark window) and item_ids (sorted).

    Reads `text` of the documents and `item_id`, `text` of the benchmark. Null and empty texts have
    no words. Items without words match nothing; an item without an id marks words but isn't
    listed. The benchmark goes to every task, so its size is checked first.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark holds {size} bytes, more than {max_benchmark_bytes}; search it in parts")
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct().collect()
    vocabulary, groups = build_patterns([tuple(r) for r in items], window_words)
    return append_columns(docs, ["text"], "n_words long, n_hit long, item_ids array<string>", lambda: make_search(vocabulary, groups), keep)


def is_contaminated(n_words: Column, n_hit: Column, least_percent: int = 5) -> Column:
    """Whether benchmark passages make up at least this share of a document's words."""
    return (n_hit > 0) & (100 * n_hit >= least_percent * n_words)
