"""Language identification with interpolated Kneser-Ney character models.

Each language has its own model, and a table holds all languages' log probabilities of the most
frequent four-character sequences. A text's language is the one with the lowest cross-entropy per character; a text that its best
language still explains much worse than that language's training text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import append_columns

ORDER = 4
CHAR_BITS = 16
DISCOUNT = 0.75
MAX_TEXT_BYTES = 512 << 20  # of labelled text per language
TABLE_CELLS = 1 << 24
UNKNOWN = "und"
EVIDENCE_CHARS = 50  # characters after which more text no longer sharpens the score


def letter_table() -> np.ndarray:
    """The code of each letter of the basic plane (its own code point), zero for all else."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(1 << CHAR_BITS)], dtype=np.uint64)


def char_sequences(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed four-character sequences of all texts, and each text's first (then the total).

    Letters are small; anything between two words is one space. Each sequence ends in one character
    of the text and starts with the three before it, spaces standing in front of the first word.
    Letters outside the basic plane share one code.
    """
    small = [(t or "").lower() for t in texts]
    codes = np.frombuffer("   ".join(["", *small]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(t) + ORDER - 1 for t in small], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    chars = letters[np.minimum(codes, len(letters) - 1)]
    beyond = np.flatnonzero(codes >= len(letters))
    if len(beyond):
        found, where = np.unique(codes[beyond], return_inverse=True)
        chars[beyond] = np.array([0xFFFF if chr(c).isalpha() else 0 for c in found], dtype=np.uint64)[where]
    before = np.zeros(len(chars), dtype=bool)
    before[1:] = chars[:-1] > 0
    counted = (chars > 0) | before
    lead = (bounds[:-1, None] + np.arange(ORDER - 1)).ravel()
    counted[lead] = False
    kept = counted.copy()
    kept[lead] = True
    chars = chars[kept]
    packed = chars.copy()
    for back in range(1, ORDER):
        packed[back:] |= chars[:-back] << np.uint64(CHAR_BITS * back)
    return packed[counted[kept]], np.concatenate([[0], np.cumsum(counted)])[bounds]


def make_counter():
    letters = letter_table()

    def count(labels: pa.Array, texts: pa.Array) -> list:
        names, rows = np.array(labels.to_pylist(), dtype=object), texts.to_pylist()
        found = []
        for name in sorted(set(names)):
            packed, _ = char_sequences([rows[i] for i in np.flatnonzero(names == name)], letters)
            keys, counts = np.unique(packed, return_counts=True)
            found.append({"lang": name, "keys": keys.view(np.int64), "counts": counts})
        return [[found] + [[]] * (len(rows) - 1)]

    return count


def sequence_counts(labelled: DataFrame) -> DataFrame:
    """How often each character sequence occurs per language: (lang, key, n)."""
    partial = append_columns(
        labelled.where("lang is not null and text is not null"), ["lang", "text"], "found array<struct<lang:string,keys:array<long>,counts:array<long>>>", make_counter, keep=[]
    )
    per_run = partial.select(F.inline("found"))
    return per_run.select("lang", F.inline(F.arrays_zip("keys", "counts")).alias("key", "n")).groupBy("lang", "key").agg(F.sum("n").alias("n"))


@dataclass
class CharModel:
    """One language: sorted sequence keys per order with their share and their context's backoff."""

    keys: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    characters: int


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def fit_language(keys: np.ndarray, counts: np.ndarray, characters: int) -> CharModel:
    """Discounted shares and backoff weights per order; shorter orders count distinct extensions."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(np.float64)
    model = CharModel([], [], [], [], characters)
    for length in range(ORDER, 0, -1):
        contexts, owner = np.unique(keys >> np.uint64(CHAR_BITS), return_inverse=True)
        totals = np.bincount(owner, weights=counts)
        model.keys.insert(0, keys)
        model.shares.insert(0, np.maximum(counts - DISCOUNT, 0) / totals[owner])
        model.contexts.insert(0, contexts)
        model.backoffs.insert(0, np.bincount(owner, weights=np.minimum(counts, DISCOUNT)) / totals)
        shorter = keys & np.uint64((1 << CHAR_BITS * (length - 1)) - 1)
        keys, counts = np.unique(shorter, return_counts=True)
        counts = counts.astype(np.float64)
    return model


def log_probabilities(model: CharModel, wanted: np.ndarray) -> np.ndarray:
    """Log probability of each sequence's last character after the characters before it."""
    chance = np.full(len(wanted), 1.0 / model.characters)
    for length in range(1, ORDER + 1):
        key = wanted & np.uint64((1 << CHAR_BITS * length) - 1)
        place, known = lookup(model.contexts[length - 1], key >> np.uint64(CHAR_BITS))
        backoff = np.where(known, model.backoffs[length - 1][place], 1.0)
        place, known = lookup(model.keys[length - 1], key)
        chance = np.where(known, model.shares[length - 1][place], 0.0) + backoff * chance
    return np.log(chance)


@dataclass
class LanguageModel:
    """All languages, with each one's usual cross-entropy, and a table of the most frequent sequences."""

    names: list[str]
    models: list[CharModel]
    keys: np.ndarray
    logs: np.ndarray
    usual: np.ndarray
    spread: np.ndarray


def bounded_texts(labelled: DataFrame, max_text_bytes: int) -> DataFrame:
    """The rows, with those of every language that has more text than this thinned out to about this much."""
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).where(F.col("size") > max_text_bytes)
    wanted = F.lit(1.0)
    for row in sizes.collect():
        wanted = F.when(F.col("lang") == row["lang"], max_text_bytes / row["size"]).otherwise(wanted)
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < wanted * (1 << 30))


def fit_languages(labelled: DataFrame, max_text_bytes: int = MAX_TEXT_BYTES, table_cells: int = TABLE_CELLS) -> LanguageModel:
    """Fit one model per value of `lang` from the whole texts of rows that have both.

    A language with more than `max_text_bytes` of text is learnt from a sample of about that size,
    drawn by a hash of the text; every sequence of the rows in it counts. Memory grows with the
    number of languages. `table_cells` bounds the table
    of ready log probabilities; those of other sequences are computed when a text has them, with the
    same result. Without any labelled text there is nothing to choose from, and every text gets the
    unknown language.
    """
    counts = sequence_counts(bounded_texts(labelled, max_text_bytes)).toPandas()
    names = sorted(counts["lang"].unique())
    keys = counts["key"].to_numpy(np.int64).view(np.uint64)
    sizes = counts["n"].to_numpy(np.int64)
    characters = len(np.unique(keys & np.uint64(0xFFFF))) + 1
    models, usual, spread = [], [], []
    union, place = np.unique(keys, return_inverse=True)
    rows = max(1, table_cells // max(1, len(names)))
    if len(union) > rows:
        union = np.sort(union[np.argsort(-np.bincount(place, weights=sizes), kind="stable")[:rows]])
    logs = np.zeros((len(union), len(names)), dtype=np.float32)
    for i, name in enumerate(names):
        own = (counts["lang"] == name).to_numpy()
        model = fit_language(keys[own], sizes[own], characters)
        logs[:, i] = log_probabilities(model, union)
        loss = -log_probabilities(model, keys[own])
        mean = np.average(loss, weights=sizes[own])
        models.append(model)
        usual.append(mean)
        spread.append(np.sqrt(np.average((loss - mean) ** 2, weights=sizes[own])))
    return LanguageModel(names, models, union, logs, np.array(usual), np.array(spread))


def make_identifier(model: LanguageModel, slack: float):
    letters = letter_table()

    def identify(texts: pa.Array) -> list:
        packed, bounds = char_sequences(texts.to_pylist(), letters)
        sizes = np.diff(bounds)
        if not model.names:
            return [[UNKNOWN] * len(sizes), np.zeros(len(sizes)), [None] * len(sizes), np.zeros(len(sizes), bool)]
        place, known = lookup(model.keys, packed)
        logs = model.logs[place]
        if not known.all():
            rare, where = np.unique(packed[~known], return_inverse=True)
            logs[~known] = np.stack([log_probabilities(m, rare) for m in model.models], axis=1)[where]
        filled = np.flatnonzero(sizes)
        entropy = np.full((len(sizes), len(model.names)), np.inf)
        if len(filled):
            entropy[filled] = -np.add.reduceat(logs, bounds[:-1][filled], axis=0, dtype=np.float64) / sizes[filled, None]
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(sizes)), best]
        score = np.zeros(len(sizes))
        ahead = (entropy[filled] - lowest[filled, None]) * np.minimum(sizes[filled], EVIDENCE_CHARS)[:, None]
        score[filled] = 1 / np.exp(-ahead).sum(axis=1)
        limit = model.usual[best] * (1 + slack) + 6 * model.spread[best] / np.sqrt(np.maximum(sizes, 1))
        names = [model.names[b] if n else UNKNOWN for b, n in zip(best.tolist(), sizes.tolist())]
        return [names, score, [x if n else None for x, n in zip(lowest.tolist(), sizes.tolist())], (sizes > 0) & (lowest <= limit)]

    return identify


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, slack: float = 0.5) -> DataFrame:
    """Add lang_pred, lang_score (0 to 1), cross_entropy and lang_accepted from `text` alone.

    A null text or one without letters has the unknown language, score 0 and isn't accepted. A text
    is accepted while its cross-entropy stays below its language's usual value by `slack`, plus
    what chance allows for its length. Equal languages go to the first name in order.
    """
    return append_columns(
        docs, ["text"], "lang_pred string, lang_score double, cross_entropy double, lang_accepted boolean", lambda: make_identifier(model, slack), keep
    )
