"""Ranked lexical search over bit-sliced Bloom signatures.

The signature index holds, for blocks of documents, one bitmap per signature bit with a bit for each
document. A term is in a document's signature once for each count level that it reaches, so the
bitmaps never understate how often it occurs. Weighted sums over the bitmaps of a query's terms
give upper bounds of all scores. Documents that could still be among the best are scored
exactly from their texts; all others are proven not to be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from reviewlens.llm.batches import LETTERS_AND_DIGITS, byte_keys, find_words, hash_words, row_runs, text_slices
from reviewlens.llm.contamination import split_words, word_hashes
from reviewlens.session import work_folder

#: Term counts from which a further level is set: 1, 2, 3, 4, 6, 8, 12, 16, ...
COUNT_LEVELS = np.array([1, *[x << i for i in range(40) for x in (2, 3)]], dtype=np.int64)
BITS_PER_TERM, HASHES = 12, 4
SLICE_BYTES = 4 << 20
#: Queries go to every task; larger sets of them are searched in parts of about this size.
QUERY_BYTES = 4 << 20
#: Documents with the highest bounds that are scored first, to find what score the best ones need.
FIRST_SCORED = 20
BROADCAST_KEYS = 2_000_000


@dataclass
class Queries:
    """Query items by their distinct terms, with what scoring needs to know of the corpus."""

    item_ids: list
    terms: np.ndarray  # hashes, ascending
    items: list[np.ndarray]  # places of each item's terms
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0

    def values(self, term: np.ndarray, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What terms that occur so often add to the scores of documents of this size."""
        damping = 10 + 90 * size * self.documents // self.words
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Scores per item and document from values per term and document."""
        return np.stack([values[places].sum(axis=0) for places in self.items])


def read_queries(rows: list[Row]) -> Queries | None:
    found = [(r[0], sorted(set(split_words(r[1])))) for r in rows]
    found = [(item, words) for item, words in found if words]
    if not found:
        return None
    words = sorted({w for _, item_words in found for w in item_words})
    hashes = word_hashes(words, byte_keys(LETTERS_AND_DIGITS, fold_case=True))
    order = np.argsort(hashes)
    place = {words[i]: rank for rank, i in enumerate(order)}
    return Queries([item for item, _ in found], hashes[order], [np.array([place[w] for w in ws]) for _, ws in found])


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, words per row, word hashes) for runs of rows."""
    keys = byte_keys(LETTERS_AND_DIGITS, fold_case=True)
    for row, offsets, data in text_slices(texts, SLICE_BYTES):
        starts, _, first = find_words(data, offsets, LETTERS_AND_DIGITS)
        yield row, np.diff(first), hash_words(data, starts, keys)


def term_counts(sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word, occurrences) of each row's distinct words."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    mixed = words + rows.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(mixed)
    mixed = mixed[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(mixed)), dtype=bool), mixed[1:] != mixed[:-1]]))
    return rows[order[first]], words[order[first]], np.diff(first, append=len(mixed))


def signature_bits(words: np.ndarray, level: np.ndarray | int, width: np.ndarray | int) -> np.ndarray:
    """The bits that stand for a word at a count level in signatures of this width, a power of two."""
    mixed = (words + np.asarray(level, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    step = mixed >> np.uint64(33) | np.uint64(1)
    bits = mixed[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]
    return (bits & (np.broadcast_to(np.asarray(width, dtype=np.uint64), len(words))[:, None] - np.uint64(1))).astype(np.int64)


def signature_blocks(sizes: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, int, bytes]]:
    """(rows, width, bitmaps) for rows that share a signature width; rows without words are left out."""
    row, word, count = term_counts(sizes, words)
    levels = np.searchsorted(COUNT_LEVELS, count, "right")
    entry = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
    entries = np.bincount(row[entry], minlength=len(sizes))
    widths = 1 << np.ceil(np.log2(np.maximum(64, BITS_PER_TERM * entries))).astype(np.int64)
    bits = signature_bits(word[entry], level, widths[row[entry]])
    for width in np.unique(widths[sizes > 0]).tolist():
        rows = np.flatnonzero((widths == width) & (sizes > 0))
        column = np.zeros(len(sizes), dtype=np.int64)
        column[rows] = np.arange(len(rows))
        here = (widths == width)[row[entry]]
        table = np.zeros((width, len(rows)), dtype=bool)
        table[bits[here], column[row[entry][here]][:, None]] = True
        yield rows, width, np.packbits(table, axis=1).tobytes()


def build_signatures(docs: DataFrame) -> DataFrame:
    """The signature index of a table of documents: a row per block, with document ids, sizes in words and bitmaps."""
    doc_type = docs.schema["doc_id"].dataType
    schema = StructType([StructField("doc_ids", ArrayType(doc_type)), *StructType.fromDDL("sizes array<long>, width int, bitmaps binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in batches:
            for part in row_runs(batch):
                for start, sizes, words in hashed_words(part.column(1)):
                    for rows, width, bitmaps in signature_blocks(sizes, words):
                        ids = part.column(0).take(pa.array(rows + start))
                        offsets = pa.array([0, len(rows)], pa.int32())
                        columns = [pa.ListArray.from_arrays(offsets, ids), pa.ListArray.from_arrays(offsets, pa.array(sizes[rows])), [width], [bitmaps]]
                        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def known_terms(terms: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place of the term, occurrences) of the query terms in each row."""
    place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    known = terms[place] == words
    rows = np.repeat(np.arange(len(sizes)), sizes)[known]
    cells, counts = np.unique(rows * len(terms) + place[known], return_counts=True)
    return cells // len(terms), cells % len(terms), counts


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for part in row_runs(batch):
                for _, sizes, words in hashed_words(part.column(0)):
                    found += np.bincount(known_terms(terms, sizes, words)[1], minlength=len(terms))
        held = np.flatnonzero(found)
        yield pa.record_batch([pa.array(held), pa.array(found[held])], ["term", "n"])

    counted = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    result = np.zeros(len(terms), dtype=np.int64)
    for row in counted.collect():  # at most one row per query term
        result[row["term"]] = row["n"]
    return result


def score_bounds(queries: Queries, sizes: np.ndarray, width: int, bitmaps: bytes) -> np.ndarray:
    """Upper bounds of the scores, per item and document of a block."""
    table = np.frombuffer(bitmaps, dtype=np.uint8).reshape(width, -1)
    present = np.bitwise_and.reduce(table[signature_bits(queries.terms, 0, width)], axis=1)
    term, doc = np.nonzero(np.unpackbits(present, axis=1, count=len(sizes)))
    level = np.zeros(len(term), dtype=np.int64)
    left = np.arange(len(term))
    while len(left):
        reached = level[left[0]] + 1
        left = left[sizes[doc[left]] >= COUNT_LEVELS[reached]]
        bits = signature_bits(queries.terms, reached, width)[term[left]]
        byte, shift = doc[left] >> 3, (7 - (doc[left] & 7)).astype(np.uint8)
        left = left[(table[bits, byte[:, None]] >> shift[:, None] & 1).all(axis=1)]
        level[left] = reached
    most = np.minimum(COUNT_LEVELS[level + 1] - 1, sizes[doc])
    values = np.zeros((len(queries.terms), len(sizes)), dtype=np.int64)
    values[term, doc] = queries.values(term, most, sizes[doc])
    return queries.sums(values)


def highest_bounds(index: DataFrame, queries: Queries, n: int) -> DataFrame:
    """(item, doc_id, bound) with at least the n highest bounds of every item."""
    doc_type = index.schema["doc_ids"].dataType.elementType
    schema = StructType([StructField("item", LongType()), StructField("doc_id", doc_type), StructField("bound", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        best = np.zeros((len(queries.items), n), dtype=np.int64)  # ascending per item
        for ids, sizes, width, bitmaps in blocks(batches):
            bounds = score_bounds(queries, sizes, width, bitmaps)
            item, doc = np.nonzero(bounds > best[:, :1])
            best = np.sort(np.concatenate([best, bounds], axis=1), axis=1)[:, -n:]
            item, doc = (x[bounds[item, doc] >= best[item, 0]] for x in (item, doc))
            yield pa.RecordBatch.from_arrays([pa.array(item), ids.take(pa.array(doc)), pa.array(bounds[item, doc])], schema=target)

    order = Window.partitionBy("item").orderBy(F.desc("bound"))
    return index.mapInArrow(run, schema).withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, int, bytes]]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, sizes, width, bitmaps = (c[i] for c in batch.columns)
            yield ids.values, sizes.values.to_numpy(), width.as_py(), bitmaps.as_py()


def possible_documents(index: DataFrame, queries: Queries, needed: np.ndarray) -> DataFrame:
    """Ids of the documents whose bound reaches the needed score of some item."""
    schema = StructType([StructField("doc_id", index.schema["doc_ids"].dataType.elementType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        for ids, sizes, width, bitmaps in blocks(batches):
            possible = (score_bounds(queries, sizes, width, bitmaps) >= needed[:, None]).any(axis=0)
            yield pa.RecordBatch.from_arrays([ids.filter(pa.array(possible))], schema=to_arrow_schema(schema))

    return index.mapInArrow(run, schema).distinct()


def exact_scores(docs: DataFrame, ids: DataFrame, n_ids: int, queries: Queries, needed: np.ndarray, top: int) -> DataFrame:
    """(item, doc_id, score) of the best documents among these ids, with the needed score at least."""
    schema = StructType([StructField("item", LongType()), docs.schema["doc_id"], StructField("score", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        for batch in batches:
            for part in row_runs(batch):
                for start, sizes, words in hashed_words(part.column(1)):
                    row, term, count = known_terms(queries.terms, sizes, words)
                    values = np.zeros((len(queries.terms), len(sizes)), dtype=np.int64)
                    values[term, row] = queries.values(term, count, sizes[row])
                    scores = queries.sums(values)
                    least = np.maximum(needed, np.sort(scores, axis=1)[:, -top:][:, 0])
                    item, doc = np.nonzero(scores >= least[:, None])
                    yield pa.RecordBatch.from_arrays([pa.array(item), part.column(0).take(pa.array(doc + start)), pa.array(scores[item, doc])], schema=to_arrow_schema(schema))

    keys = ids.select(F.col("doc_id").alias("wanted"))
    keys = F.broadcast(keys) if n_ids <= BROADCAST_KEYS else keys
    chosen = docs.select("doc_id", "text").join(keys, F.expr("doc_id <=> wanted"), "left_semi")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return chosen.mapInArrow(run, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_part(docs: DataFrame, index: DataFrame, queries: Queries, top: int) -> DataFrame:
    spark = docs.sparkSession
    totals = index.select(F.explode("sizes").alias("size")).agg(F.count("*"), F.sum("size")).first()
    queries.documents, queries.words = totals[0], totals[1] or 1
    frequencies = document_frequencies(docs, queries.terms).tolist()
    queries.weights = np.array([math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * n + 1))) for n in frequencies], dtype=np.int64)

    needed = np.ones(len(queries.items), dtype=np.int64)
    first = highest_bounds(index, queries, FIRST_SCORED + top).select("doc_id").distinct()
    lowest = exact_scores(docs, first, len(queries.items) * (FIRST_SCORED + top), queries, needed, top).where(F.col("rank") == top)
    for row in lowest.collect():  # at most one row per item
        needed[row["item"]] = row["score"]

    path = f"{work_folder(spark, 'search')}/possible.parquet"
    possible_documents(index, queries, needed).write.parquet(path)
    possible = spark.read.parquet(path)
    return exact_scores(docs, possible, possible.count(), queries, needed, top)


def search(docs: DataFrame, queries: DataFrame, top: int = 10, index: DataFrame | None = None, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The highest-scoring documents for every query: item_id, rank, doc_id, score.

    Reads doc_id and text of the documents and item_id and text of the queries. Terms are runs of
    letters and digits, ignoring the case of A-Z; they weigh more the rarer they are, and less in
    long documents. Only scores above 0 count, equal ones go by doc_id (null first). Null and
    empty texts have no terms: such documents are never found and such queries find nothing. A
    repeated query row is answered once, repeated document rows are found each. `index` may be a
    stored result of `build_signatures` for the same documents.
    """
    spark = docs.sparkSession
    if index is None:
        path = f"{work_folder(spark, 'search')}/signatures.parquet"
        build_signatures(docs).write.parquet(path)
        index = spark.read.parquet(path)
    wanted = queries.select("item_id", "text").distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / query_bytes)
    item_type = queries.schema["item_id"]
    found = spark.createDataFrame([], StructType([item_type, StructField("rank", IntegerType()), docs.schema["doc_id"], StructField("score", LongType())]))
    for part in range(parts):
        batch = read_queries(wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect())
        if batch is not None:
            names = spark.createDataFrame(list(enumerate(batch.item_ids)), StructType([StructField("item", LongType()), item_type]))
            best = search_part(docs, index, batch, top).join(F.broadcast(names), "item")
            found = found.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return found
