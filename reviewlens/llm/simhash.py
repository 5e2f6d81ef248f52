"""SimHash near-duplicates: 64-bit fingerprints linked at a small Hamming distance.

Linking works on distinct fingerprints through a Gray-order hierarchical index. Its upper nodes
are masked bit patterns: of `max_bits` + 1 blocks of bits, two linked fingerprints share at least
one, so each fingerprint enters one node per block. Masks widen with the number of fingerprints,
and a crowded node is divided by the same rule over its remaining bits. Inside a node the fingerprints are sorted by Gray rank and cut into runs;
the bits a run's members share form its pattern, and two runs whose patterns already differ in
more than `max_bits` bits are skipped whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.batches import NOT_WHITE, append_columns, find_words, text_slices
from reviewlens.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
NODE_SIZE = 8_000
USUAL_NODE = 512
RUN = 32
LEVELS = 3


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per group of hashes (bounds: first index of each, then the end), the bits set in over half."""
    sizes = np.diff(bounds)
    result = np.zeros(len(sizes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    # Eight one-byte counters fit in a word, so at most 255 hashes are added before unpacking.
    parts = -(-sizes[full] // 255)
    first_part = np.cumsum(parts) - parts
    cuts = np.repeat(bounds[full], parts) + 255 * (np.arange(parts.sum()) - np.repeat(first_part, parts))
    counts = np.empty((len(full), BITS), dtype=np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        counts[:, bit::8] = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8), first_part, axis=0, dtype=np.int64)
    ones = 2 * counts > sizes[full, None]
    result[full] = np.packbits(ones, axis=1, bitorder="little").view("<u8")[:, 0]
    return result


def make_fingerprints(shingle_words: int):
    from xxhash import xxh64_intdigest

    capitals = np.arange(256, dtype=np.uint8)
    capitals[0x41:0x5B] += 32

    def fingerprints(texts: pa.Array) -> list:
        found = []
        for _, offsets, data in text_slices(texts):
            starts, ends, first = find_words(data, offsets, NOT_WHITE)
            counts = np.diff(first)
            # Words joined by single spaces: shingles are then slices of one byte string.
            inside = NOT_WHITE[data]
            keep = inside.copy()
            gaps = ends[ends < len(data)]
            lower = capitals[data]
            keep[gaps] = True
            lower[gaps[~inside[gaps]]] = 0x20
            joined = lower[keep].tobytes()
            place = np.cumsum(keep) - 1
            word_start, word_end = place[starts], place[ends - 1] + 1
            shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
            bounds = np.concatenate([[0], np.cumsum(shingles)])
            begin = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first[:-1], shingles)
            last = np.minimum(begin + shingle_words, np.repeat(first[1:], shingles)) - 1
            hashes = np.fromiter(
                (xxh64_intdigest(joined[a:b], SEED) for a, b in zip(word_start[begin].tolist(), word_end[last].tolist())), dtype=np.uint64, count=len(begin)
            )
            found.append(majority_bits(hashes, bounds))
        return [np.concatenate(found).view(np.int64) if found else []]

    return fingerprints


def with_fingerprints(docs: DataFrame, keep: list[str] | None = None, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `fingerprint` (64 bits as a long) of the lower-cased text's word shingles.

    A text of fewer words than a shingle counts as one shingle; a text without words, or null, has
    fingerprint zero.
    """
    return append_columns(docs, ["text"], "fingerprint long", lambda: make_fingerprints(shingle_words), keep)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def node_links(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a node reachable within it, one per joined fingerprint.

    Each links a fingerprint to the smallest of its group.
    """
    values = fingerprints[np.argsort(gray_rank(fingerprints))]
    first = np.arange(0, len(values), RUN)
    shared = ~(np.bitwise_or.reduceat(values, first) ^ np.bitwise_and.reduceat(values, first))
    pattern = values[first]
    root = np.arange(len(values))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for run, start in enumerate(first):
        apart = np.bitwise_count((pattern[run:] ^ pattern[run]) & shared[run:] & shared[run])
        near = first[run:][apart <= max_bits]
        others = (near[:, None] + np.arange(RUN)).ravel()
        others = others[others < len(values)]
        own = np.arange(start, min(start + RUN, len(values)))
        a, b = np.nonzero(np.bitwise_count(values[own][:, None] ^ values[others]) <= max_bits)
        a, b = own[a], others[b]
        pending = (a < b) & (root[a] != root[b])
        for x, y in zip(a[pending].tolist(), b[pending].tolist()):
            x, y = top(x), top(y)
            if x != y:
                root[max(x, y)] = min(x, y)
    while (root != root[root]).any():
        root = root[root]
    signed = values.view(np.int64)
    joined = np.flatnonzero(np.bincount(root, minlength=len(root))[root] > 1)
    order = joined[np.lexsort((signed[joined], root[joined]))]
    heads = np.concatenate([[True], root[order][1:] != root[order][:-1]]) if len(order) else np.zeros(0, bool)
    smallest = signed[order][heads][np.cumsum(heads) - 1] if len(order) else np.zeros(0, np.int64)
    return signed[order][~heads], smallest[~heads]


def masks_below(mask: int, parts: int, width: int) -> list[int]:
    """The mask widened by up to `width` bits of each of `parts` blocks of its unused bits."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in block[:width]) for block in np.array_split(free, parts)]


def mask_width(members: int) -> int:
    """Bits that divide this many evenly spread fingerprints into nodes of the usual size."""
    return max(1, (members // USUAL_NODE).bit_length())


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def enter_nodes(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """Each (fingerprint, mask) enters one node per widened mask."""
    below = F.create_map(*[F.lit(x) for m, wider in masks.items() for x in (signed(m), [signed(w) for w in wider])]) if len(masks) > 1 else None
    wider = below[F.col("mask")] if below is not None else F.array(*[F.lit(signed(w)) for w in next(iter(masks.values()))])
    return rows.select("fingerprint", F.explode(wider).alias("mask")).withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, node_size: int = NODE_SIZE) -> DataFrame:
    """Links (fingerprint, smaller) that connect every pair of fingerprints within `max_bits` bits.

    Each node lists only as many links as join its members, so no group of copies is written out
    pair by pair. Nodes above `node_size` are divided further, down to the last level.
    """
    level = {0: masks_below(0, max_bits + 1, mask_width(distinct.count()))}
    rows = enter_nodes(distinct.select("fingerprint"), level)
    links = None
    for depth in range(LEVELS):
        counted = rows.groupBy("mask", "pattern").agg(F.count("*").alias("members")).where("members > 1")
        small = counted if depth == LEVELS - 1 else counted.where(F.col("members") <= node_size)
        found = rows.join(small.select("mask", "pattern"), ["mask", "pattern"]).groupBy("mask", "pattern").applyInArrow(make_node_search(max_bits), "fingerprint long, smaller long")
        links = found if links is None else links.unionByName(found)
        if depth == LEVELS - 1:
            break
        crowded = counted.where(F.col("members") > node_size).checkpoint()
        largest = crowded.agg(F.max("members")).first()[0]
        if largest is None:
            break
        # Near copies are not evenly spread: a few bits more keep their nodes small.
        level = {m: masks_below(m, max_bits + 1, mask_width(largest) + 4) for wider in level.values() for m in wider}
        rows = enter_nodes(rows.join(crowded.select("mask", "pattern"), ["mask", "pattern"]).select("fingerprint", "mask"), level)
    return links.distinct()


def make_node_search(max_bits: int):
    def search(group: pa.Table) -> pa.Table:
        values = group.column("fingerprint").to_numpy().view(np.uint64)
        one, smaller = node_links(values, max_bits)
        return pa.table({"fingerprint": one, "smaller": smaller})

    return search


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for all nodes of `links` (a, b): the smallest node connected to each.

    Every pass hangs nodes under the smallest neighbour of their neighbourhood and doubles the
    reach of earlier passes; lineage is cut in each by a checkpoint.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct().checkpoint()
    while True:
        # Larger neighbours of each node, and the node itself, move to its smallest neighbour.
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        # Each node keeps its smallest neighbour; its other smaller neighbours move there too.
        lowest = large.groupBy("node").agg(F.min("root").alias("least"))
        moved = large.join(lowest, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        after = moved.unionByName(lowest.withColumnRenamed("least", "root")).distinct().checkpoint()
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            return after
        edges = after


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, `fingerprint` and `component_id`.

    The component id is the smallest document id reachable over links of at most `max_bits`
    differing bits. Documents with equal fingerprints, empty and null texts among them, are linked.
    Repeated rows stay repeated; null ids never name a component unless all its ids are null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs, [id_column], shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id"))
    links = near_links(distinct, max_bits)
    roots = smallest_reachable(links.select(F.col("fingerprint").alias("a"), F.col("smaller").alias("b")))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    component = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(component, "root").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(id_column, "fingerprint", "component_id")
