"""Phrases whose words go together more often than chance, mined from FM-indexes over word ids.

Each task indexes its texts in shards. A shard's index holds the order of all word positions by the
words that follow and by the words that precede, and, for each place in that order, the word on the
other side (the Burrows-Wheeler transform). A phrase is an interval in both orders. Growing it by a
word on either side gives the intervals and counts of all its extensions at once. Spark adds up the
shards' counts. Some passes go before: they add up ever longer phrases by a hash of limited range, so
that the index only follows phrases that can be frequent in the whole corpus.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.batches import byte_keys, byte_set, find_words, hash_words, row_runs, text_slices
from reviewlens.session import work_folder

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_BYTES = byte_set(b" \t" + PIECE_ENDS, inverted=True)
PIECE_END_BYTES = byte_set(PIECE_ENDS)
UNKNOWN_LANGUAGE = "und"
#: Words per index: about 200 MB of arrays at their peak.
SHARD_WORDS = 1_000_000
#: Range of the hashes that phrases are counted by, as powers of two; it follows the corpus size.
#: The filters sent to every task have a bit for each: 64 MB at most.
LEAST_RANGE_BITS, MOST_RANGE_BITS, TEXT_BYTES_PER_HASH = 16, 29, 128
HELD_HASHES = 4_000_000
HELD_PHRASES = 1_000_000
#: Hashes are sent in parts of this range, as two-byte numbers.
PART_RANGE = 1 << 16
BROADCAST_LANGUAGES = 100_000
#: Text per task at most, so that tasks don't grow with the corpus.
TASK_BYTES = 256 << 20


@dataclass
class Words:
    """Consecutive words of some texts, with the bytes they were read from."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray  # a hash of the word and its text's language
    linked: np.ndarray  # whether the next word follows in the same piece of text
    langs: np.ndarray  # place in the list of languages

    def __len__(self) -> int:
        return len(self.keys)


def read_words(texts: pa.Array, langs: pa.Array, known: list[str]) -> Iterator[Words]:
    """Words of the texts in runs of about a megabyte; `known` collects the languages met."""
    keys = byte_keys(WORD_BYTES, fold_case=True)
    names = [x or UNKNOWN_LANGUAGE for x in langs.to_pylist()]
    known += sorted(set(names) - set(known))
    place = {name: i for i, name in enumerate(known)}
    codes = np.array([place[x] for x in names], dtype=np.int64)
    marks = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in known], dtype=np.uint64)
    for row, offsets, data in text_slices(texts):
        starts, ends, first = find_words(data, offsets, WORD_BYTES)
        if not len(starts):
            continue
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        pieces = np.cumsum(PIECE_END_BYTES[data], dtype=np.int64)[starts]
        linked = np.zeros(len(starts), dtype=bool)
        linked[:-1] = (rows[1:] == rows[:-1]) & (pieces[1:] == pieces[:-1])
        lang = codes[row + rows]
        yield Words(data, starts, ends, hash_words(data, starts, keys) ^ marks[lang], linked, lang)


def joined_words(parts: list[Words]) -> Words:
    shift = np.cumsum([0, *[len(p.data) for p in parts[:-1]]])
    return Words(
        np.concatenate([p.data for p in parts]),
        np.concatenate([p.starts + s for p, s in zip(parts, shift)]),
        np.concatenate([p.ends + s for p, s in zip(parts, shift)]),
        *[np.concatenate([getattr(p, name) for p in parts]) for name in ("keys", "linked", "langs")],
    )


def word_strings(words: Words, at: np.ndarray) -> pa.Array:
    """The words at these places as strings, with A-Z in lower case."""
    sizes = words.ends[at] - words.starts[at]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = words.data[np.arange(offsets[-1]) + np.repeat(words.starts[at] - offsets[:-1], sizes)]
    data = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def longer_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of phrases from those of all their words but the last, and those of the last."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; true for all keys that are."""
    place = keys & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Order:
    """One direction of a shard's index: word positions ordered by their next `depth` words.

    `symbols` starts and ends with 0, which also stands between runs of words. Places whose words
    reach a 0 come before all that go on.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        size = len(symbols)
        stops = np.flatnonzero(symbols == 0)
        room = stops[np.searchsorted(stops, np.arange(size))] - np.arange(size)
        rank, span = symbols.astype(np.int64), 1
        while span < depth:
            ahead = np.zeros(size, dtype=np.int64)
            ahead[:-span] = rank[span:]
            ahead[room <= span] = 0
            rank = np.unique(rank * (int(rank.max()) + 1) + ahead, return_inverse=True)[1]
            span *= 2
        positions = np.argsort(rank, kind="stable")
        place = np.empty(size, dtype=np.int64)
        place[positions] = np.arange(size)
        self.before = symbols[positions - 1]
        self.place_before = place[positions - 1]


@dataclass
class Phrases:
    """Distinct phrases of one length: their words and their intervals in both directions."""

    words: np.ndarray
    sizes: np.ndarray
    starts: tuple[np.ndarray, np.ndarray]  # in the order by following words and by preceding words

    def where(self, chosen: np.ndarray) -> Phrases:
        return Phrases(self.words[chosen], self.sizes[chosen], (self.starts[0][chosen], self.starts[1][chosen]))


class PhraseIndex:
    """A bidirectional FM-index over the word ids 1, 2, ... with 0 between runs of words."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.orders = Order(symbols, depth), Order(symbols[::-1], depth)
        self.counts = np.bincount(symbols)

    def single_words(self) -> Phrases:
        starts = np.cumsum(self.counts)[:-1]
        return Phrases(np.arange(1, len(self.counts))[:, None], self.counts[1:], (starts, starts))

    def extensions(self, phrases: Phrases, left: bool) -> Phrases:
        """Every phrase that is one of these with one more word on the left (or right)."""
        order = self.orders[0 if left else 1]
        near, far = phrases.starts if left else phrases.starts[::-1]
        begins = np.cumsum(phrases.sizes) - phrases.sizes
        parent = np.repeat(np.arange(len(phrases.sizes)), phrases.sizes)
        cells = np.arange(len(parent)) + (near - begins)[parent]
        group = parent * len(self.counts) + order.before[cells]
        by_group = np.argsort(group, kind="stable")
        group = group[by_group]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(first, append=len(group))
        parent, word = np.divmod(group[first], len(self.counts))
        near = np.minimum.reduceat(order.place_before[cells[by_group]], first) if len(first) else first
        # In the other direction the parent's interval is split in the order of the added word.
        far = far[parent] + first - begins[parent]
        real = word > 0
        columns = [word[:, None], phrases.words[parent]]
        words = np.concatenate(columns if left else columns[::-1], axis=1)[real]
        return Phrases(words, sizes[real], (near[real], far[real]) if left else (far[real], near[real]))


def indexed_runs(ids: np.ndarray, linked: np.ndarray, least: int) -> np.ndarray:
    """The ids of linked runs of at least this many words, with a 0 before, between and after them."""
    run = np.concatenate([[0], np.cumsum(~linked[:-1])]) if len(ids) else np.zeros(0, dtype=np.int64)
    long_enough = np.bincount(run) >= least if len(run) else np.zeros(0, dtype=bool)
    kept = long_enough[run] if len(run) else np.zeros(0, dtype=bool)
    number = np.cumsum(long_enough)[run[kept]] if len(run) else np.zeros(0, dtype=np.int64)
    symbols = np.zeros(int(kept.sum()) + int(long_enough.sum()) + 1, dtype=np.int64)
    symbols[np.arange(int(kept.sum())) + number] = ids[kept]
    return symbols


def phrase_places(words: Words, longest: int, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, keys) of the phrases of 1, 2, ... words that pass the filters of their length, as all their parts do."""
    at, keys = np.arange(len(words)), words.keys
    for length in range(1, longest + 1):
        if length > 1:
            whole = np.flatnonzero((np.diff(at) == 1) & words.linked[at[:-1]])
            at, keys = at[whole], longer_keys(keys[whole], words.keys[at[whole] + length - 1])
        if length in filters:
            passed = may_hold(filters[length], keys)
            at, keys = at[passed], keys[passed]
        yield at, keys


def counted_hashes(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.diff(hashes, prepend=-1))
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


def frequent_hashes(docs: DataFrame, least_count: int, bits: int, lengths: Sequence[int], filters: dict[int, np.ndarray]) -> np.ndarray:
    """A filter of the phrases of these lengths that can have this count.

    Keys that share a hash are counted together, so none is missed. While the corpus has up to some
    tens of words per hash, few others pass; beyond that the next pass has more to count, with the
    same result.
    """
    count_type = np.min_scalar_type(least_count)  # a task's larger counts are sent as least_count, which is enough

    def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, counts = counted_hashes(parts)
        counts = np.minimum(counts, least_count).astype(count_type)
        part, first = np.unique(hashes // PART_RANGE, return_index=True)
        ranges = list(zip(first, [*first[1:], len(hashes)]))
        low = (hashes % PART_RANGE).astype(np.uint16)
        return pa.record_batch([pa.array(part, pa.int32()), *[pa.array([x[a:b].tobytes() for a, b in ranges], pa.binary()) for x in (low, counts)]], ["part", "hashes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for rows in row_runs(batch):
                for words in read_words(rows.column(0), rows.column(1), []):
                    found = [keys for _, keys in phrase_places(words, lengths[-1], filters)][lengths[0] - 1 :]
                    hashes = np.sort((np.concatenate(found) & np.uint64((1 << bits) - 1)).astype(np.int32))
                    first = np.flatnonzero(np.diff(hashes, prepend=-1))
                    parts.append((hashes[first], np.diff(first, append=len(hashes))))
                    held += len(first)
                    if held >= HELD_HASHES:
                        parts = [counted_hashes(parts)]
                        held = len(parts[0][0])
                        if held >= HELD_HASHES // 2:
                            yield packed(parts)
                            parts, held = [], 0
        if parts:
            yield packed(parts)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bitmap() -> pa.RecordBatch:
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(total >= least_count, bitorder="little").tobytes()])], ["part", "bits"])

        part, total = None, np.zeros(PART_RANGE, dtype=np.int64)
        for batch in batches:
            for row_part, hashes, counts in zip(*[c.to_pylist() for c in batch.columns]):
                if row_part != part:
                    if part is not None:
                        yield bitmap()
                    part, total = row_part, np.zeros(PART_RANGE, dtype=np.int64)
                total[np.frombuffer(hashes, dtype=np.uint16)] += np.frombuffer(counts, dtype=count_type)
        if part is not None:
            yield bitmap()

    counted = docs.mapInArrow(count, "part int, hashes binary, counts binary")
    frequent = counted.repartition("part").sortWithinPartitions("part").mapInArrow(add_up, "part int, bits binary")
    held = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for row in frequent.toLocalIterator():
        held[row["part"] * PART_RANGE // 8 :][: PART_RANGE // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return held


@dataclass
class Counted:
    """Distinct phrases with their keys, places in the list of languages, and counts."""

    keys: np.ndarray
    langs: np.ndarray
    phrases: pa.Array
    counts: np.ndarray


def added_up(parts: list[Counted]) -> Counted:
    keys, langs, counts = (np.concatenate([getattr(p, name) for p in parts]) for name in ("keys", "langs", "counts"))
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), dtype=bool), np.diff(keys[order]) != 0]))
    chosen = order[first]
    phrases = pa.concat_arrays([p.phrases for p in parts]).take(pa.array(chosen))
    return Counted(keys[chosen], langs[chosen], phrases, np.add.reduceat(counts[order], first) if len(first) else counts)


def shard_phrases(words: Words, longest: int, filters: dict[int, np.ndarray]) -> Iterator[Counted]:
    """A shard's phrases that pass the filters, one length at a time."""
    (at, keys), *pairs = phrase_places(words, min(2, longest), filters)
    if not len(at):
        return
    keys, first, ids = np.unique(keys, return_index=True, return_inverse=True)
    strings, langs = word_strings(words, at[first]), words.langs[at[first]]
    yield Counted(keys, langs, strings, np.bincount(ids))
    if longest > 1:
        linked = np.zeros(len(words), dtype=bool)
        linked[pairs[0][0]] = True
        # Linked words are neighbours, so leaving out the others moves none of them apart.
        index = PhraseIndex(indexed_runs(ids + 1, linked[at], 2), longest)
        phrases = index.single_words()
        for length in range(2, longest + 1):
            phrases = index.extensions(phrases, left=length % 2 == 0)
            found = functools.reduce(longer_keys, [keys[c] for c in phrases.words.T - 1])
            passed = may_hold(filters[length], found)
            phrases = phrases.where(passed)
            columns = phrases.words.T - 1
            text = pa.compute.binary_join_element_wise(*[strings.take(pa.array(c)) for c in columns], " ")
            yield Counted(found[passed], langs[columns[0]], text, phrases.sizes)


def count_phrases(docs: DataFrame, longest: int, filters: dict[int, np.ndarray], shard_words: int) -> DataFrame:
    """(lang, phrase, n) per task and phrase, and each language's number of words with a null phrase."""
    names = ["lang", "phrase", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[Words] = []
        known: list[str] = []
        counted: list[Counted] = []

        def index_shard() -> None:
            words = joined_words(parts)
            totals = np.bincount(words.langs, minlength=len(known))
            nothing = np.arange(len(known))  # no phrase's key, since they are spread over all 64-bit numbers
            counted.append(Counted(nothing.astype(np.uint64), nothing, pa.nulls(len(known), pa.string()), totals))
            counted.extend(shard_phrases(words, longest, filters))
            counted[:] = [added_up(counted)]
            parts.clear()

        def emit() -> Iterator[pa.RecordBatch]:
            for total in counted:
                whole = pa.record_batch([pa.array(known, pa.string()).take(pa.array(total.langs)), total.phrases, pa.array(total.counts)], names)
                for start in range(0, len(total.keys), 100_000):
                    yield whole.slice(start, 100_000)
            counted.clear()

        for batch in batches:
            for rows in row_runs(batch):
                for words in read_words(rows.column(0), rows.column(1), known):
                    parts.append(words)
                    if sum(map(len, parts)) >= shard_words:
                        index_shard()
                        if len(counted[0].keys) >= HELD_PHRASES:
                            yield from emit()
        if parts:
            index_shard()
        yield from emit()

    return docs.mapInArrow(run, "lang string, phrase string, n long")


def in_large_tasks(docs: DataFrame, size: int) -> DataFrame:
    """The documents in as many tasks as run at once, or more if each would get over TASK_BYTES of text.

    Every task sends each frequent phrase it holds once, so the rows grow with the number of tasks.
    """
    return docs.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES)))


def phrase_frequencies(docs: DataFrame, least_count: int = 100, longest: int = 5, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to `longest` words with at least this count in their language.

    A null phrase gives the language's number of words. The counts are exact.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("text"), F.col("lang").cast("string").alias("lang"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_RANGE_BITS, max(LEAST_RANGE_BITS, (size // TEXT_BYTES_PER_HASH).bit_length()))
    docs = in_large_tasks(docs, size)
    filters: dict[int, np.ndarray] = {}
    for lengths in [(1,), *[tuple(range(k, min(k + 2, longest + 1))) for k in range(2, longest + 1, 2)]]:
        filters |= dict.fromkeys(lengths, frequent_hashes(docs, least_count, bits, lengths, filters))
    counted = count_phrases(docs, longest, filters, shard_words).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    path = f"{work_folder(spark, 'phrases')}/frequencies.parquet"
    counted.where(F.col("phrase").isNull() | (F.col("n") >= least_count)).write.parquet(path)
    return spark.read.parquet(path)


def part_of(words: str, first: F.Column | int, size: F.Column | int) -> F.Column:
    return F.array_join(F.slice(words, first, size), " ")


def phrase_scores(frequencies: DataFrame) -> DataFrame:
    """Score the phrases of two or more words: 1000 times the observed over the expected count.

    A phrase is as strong as its weakest cut in two: `l` and `r` are the counts of the parts there.
    """
    exact = "decimal(18,0)"
    counts = frequencies.where("phrase is not null")
    totals = frequencies.where("phrase is null").select("lang", F.col("n").alias("total"))
    phrases = counts.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part_of("words", 1, F.col("k")).alias("head"), part_of("words", F.col("k") + 1, F.size("words")).alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    totals = F.broadcast(totals) if totals.count() <= BROADCAST_LANGUAGES else totals
    parts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    score = F.expr(f"(cast(1000 * a as {exact}) * cast(total as {exact})) div (cast(l as {exact}) * cast(r as {exact}))")
    weakest = parts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def absorbed_phrases(frequencies: DataFrame, percent: int) -> DataFrame:
    """(lang, phrase) of phrases inside a longer one that has at least this percentage of their count."""
    words = frequencies.where("phrase is not null").withColumn("words", F.split("phrase", " "))
    sizes = words.where("size(words) > 2").select("lang", "n", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size"))
    spans = sizes.select("lang", "n", "words", "size", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("first"))
    inner = spans.groupBy("lang", part_of("words", F.col("first"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer"))
    return inner.join(frequencies, ["lang", "phrase"]).where(F.lit(100) * F.col("longer") >= F.lit(percent) * F.col("n")).select("lang", "phrase")


def top_phrases(docs: DataFrame, top: int = 2000, least_count: int = 100, longest: int = 5, absorbed_percent: int = 100, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The highest-scoring phrases of every language, from the columns `text` and `lang`.

    Returns lang, rank, phrase, a (its count), l and r (counts of its parts), n (words of the
    language) and score. Phrases lie within a piece of text between punctuation marks or line ends,
    ignoring the case of A-Z. Equal scores go by count, then by phrase. Null texts are empty, a null
    language is `und`, repeated rows count each time, and an empty table gives no rows. Phrases are told
    apart by 64-bit hashes within a task and by their letters across tasks.
    """
    frequencies = phrase_frequencies(docs, least_count, longest, shard_words)
    scored = phrase_scores(frequencies).join(absorbed_phrases(frequencies, absorbed_percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
