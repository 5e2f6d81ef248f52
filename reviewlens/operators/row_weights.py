"""TF-IDF weights and model margins, computed inside each row in Arrow batches.

Nothing is exploded, joined or shuffled: the vocabulary travels to the tasks and each row's words
are looked up there. A row's sums run over its terms in column order, so equal texts get
bit-identical results wherever they are computed.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY_SCHEMA = "array<struct<term_index:int,term:string,tfidf:double>>"
CELL_SCHEMA = "array<struct<term_index:int,tfidf:double>>"


def weigh(words: pa.Array, terms: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term position, L2-normalised (1 + ln tf) * idf) of every known term, by row and position."""
    sizes = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
    place = pc.fill_null(pc.index_in(words.flatten(), value_set=terms), -1).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)[place >= 0]
    cells, counts = np.unique(row * len(terms) + place[place >= 0], return_counts=True)
    row, place = cells // max(len(terms), 1), cells % max(len(terms), 1)
    raw = (1.0 + np.log(counts)) * idf[place]
    return row, place, raw / np.sqrt(np.bincount(row, raw * raw, len(sizes)))[row]


def margins(words: Column, terms: list[str], idf: list[float], coefficients: list[list[float]]) -> Column:
    """Per coefficient row: the sum of coefficient times weight over the row's known terms."""
    idf_values, weights = np.array(idf, dtype=float), np.array(coefficients, dtype=float)

    def compute(batch: pa.Array) -> pa.Array:
        row, place, weight = weigh(batch, pa.array(terms, pa.string()), idf_values)
        sums = np.column_stack([np.bincount(row, weight * w[place], len(batch)) for w in weights])
        return pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * len(weights), pa.array(sums.ravel()))

    return F.arrow_udf(compute, "array<double>")(words)


def entries(words: Column, terms: list[str], indexes: list[int], idf: list[float], named: bool = True) -> Column:
    """The row's known terms (if `named`) with their column index and weight, in order of the given terms."""
    idf_values = np.array(idf, dtype=float)

    def compute(batch: pa.Array) -> pa.Array:
        known = pa.array(terms, pa.string())
        row, place, weight = weigh(batch, known, idf_values)
        columns = [pa.array(indexes, pa.int32()).take(pa.array(place)), *([known.take(pa.array(place))] if named else []), pa.array(weight)]
        offsets = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
        names = ["term_index", "term", "tfidf"] if named else ["term_index", "tfidf"]
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names=names))

    return F.arrow_udf(compute, ENTRY_SCHEMA if named else CELL_SCHEMA)(words)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
