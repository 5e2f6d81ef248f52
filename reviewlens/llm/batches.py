"""Arrow batches of texts: appending computed columns, finding words and hashing them in bulk."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20


def byte_set(members: bytes, inverted: bool = False) -> np.ndarray:
    """A table of 256 flags, set for the given bytes (or for all others)."""
    table = np.full(256, inverted)
    table[list(members)] = not inverted
    return table


NOT_WHITE = byte_set(WHITE_SPACE, inverted=True)
LETTERS_AND_DIGITS = byte_set(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def append_columns(
    df: DataFrame,
    inputs: Sequence[str],
    outputs: str,
    make: Callable[[], Callable[..., list]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute columns from batches of the input columns and put them behind the kept ones.

    `make` runs once per task and returns a function from Arrow arrays (one per input) to one
    list or array per output column. Rows go in runs of about a megabyte of text, so long texts
    don't add up in memory. An output column replaces a kept column of the same name.
    """
    added = StructType.fromDDL(outputs)
    taken = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    prefix = "_" * (1 + max(map(len, kept), default=0))  # longer than every kept name, so no input's name clashes
    source = df.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"`{c}`").alias(f"{prefix}{i}") for i, c in enumerate(inputs)])
    schema = StructType([*source.schema.fields[: len(kept)], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        compute = make()
        for batch in batches:
            for rows in row_runs(batch):
                columns = [rows.column(i) for i in range(len(kept))]
                computed = compute(*[rows.column(i) for i in range(len(kept), rows.num_columns)])
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, type=f.type, from_pandas=False) for c, f in zip([*columns, *computed], target)]
                yield pa.RecordBatch.from_arrays(arrays, names=target.names)

    return source.mapInArrow(run, schema)


def row_runs(batch: pa.RecordBatch, max_bytes: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose longest string or binary column holds about `max_bytes`."""
    ends = np.zeros(batch.num_rows, dtype=np.int64)
    for column in batch.columns:
        if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
            ends = np.maximum(ends, np.cumsum(sizes, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row offsets, UTF-8 bytes) for runs of rows; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of member bytes inside rows: their starts, their ends, and each row's first word."""
    here = np.zeros(len(data) + 1, dtype=bool)
    here[:-1] = members[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = here[:-1]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(here & (~before | edge))
    ends = np.flatnonzero(before & (~here | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def byte_keys(members: np.ndarray, fold_case: bool) -> np.ndarray:
    """A random 64-bit key per member byte and zero elsewhere; capitals may share small letters' keys."""
    keys = np.random.default_rng(20240601).integers(1, 1 << 63, size=256, dtype=np.uint64)
    if fold_case:
        keys[0x41:0x5B] = keys[0x61:0x7B]
    return np.where(members, keys, np.uint64(0))


def hash_words(data: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word: its bytes' keys weighted by powers of an odd number, then mixed."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    spans = np.diff(np.append(starts, len(data)))
    powers = np.full(int(spans.max()), 0x9E3779B97F4A7C15, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    hashed = np.add.reduceat(keys[data[starts[0] :]] * powers[place], starts - starts[0])
    hashed ^= hashed >> np.uint64(31)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    return hashed ^ (hashed >> np.uint64(29))
