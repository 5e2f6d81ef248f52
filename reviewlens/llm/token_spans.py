"""Token counts per section: whole documents are encoded once and token spans joined to sections."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm.batches import append_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a byte-level vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


def line_ends(data: np.ndarray) -> np.ndarray:
    """Byte positions where lines end, each line with its line feed."""
    ends = np.flatnonzero(data == 0x0A) + 1
    return ends if len(ends) and ends[-1] == len(data) or not len(data) else np.append(ends, len(data))


def byte_positions(data: np.ndarray, characters: list[int]) -> np.ndarray:
    """Byte positions of character positions; those past the end stand at the end."""
    begins = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return begins[np.clip(np.asarray(characters, dtype=np.int64), 0, len(begins) - 1)]


def attribute_tokens(lengths: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, from token byte lengths and ascending section ends.

    A token that crosses a boundary counts for the section of its first byte ("first") or of its
    last byte ("last"). Tokens past the last section's end count for no section.
    """
    stops = np.cumsum(lengths)
    section = np.searchsorted(ends, stops - lengths if rule == "first" else stops - 1, "right")
    return np.bincount(section, minlength=len(ends) + 1)[: len(ends)]


def count_section_tokens(
    docs: DataFrame, ranks: dict[bytes, int], keep: list[str] | None = None, sections: str | None = None, rule: str = "first", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add n_tokens of `text`, and section_tokens with one count per section.

    Sections are lines, or end at the ascending character positions in the array column named by
    `sections`. Sections without a token count zero. A null text has zero tokens and no sections;
    null positions mean no sections.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule is 'first' or 'last', not {rule!r}")

    def make():
        import tiktoken

        encoding = tiktoken.Encoding("sections", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        sizes[list(ranks.values())] = [len(t) for t in ranks]

        def count(texts: pa.Array, places: pa.Array | None = None) -> list:
            totals, found, stops = [], [], places.to_pylist() if places is not None else [None] * len(texts)
            for text, stop in zip(texts.to_pylist(), stops):
                ids = encoding.encode_to_numpy(text or "", disallowed_special=())
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                ends = line_ends(data) if places is None else byte_positions(data, stop or [])
                totals.append(len(ids))
                found.append(attribute_tokens(sizes[ids], ends, rule) if text is not None else np.zeros(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            return [totals, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found).astype(np.int32)))]

        return count

    return append_columns(docs, ["text"] + [sections] * bool(sections), "n_tokens int, section_tokens array<int>", make, keep)
