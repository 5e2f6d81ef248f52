"""TF-IDF features as long tables.

Documents are rows with a term array.  Term frequencies are counted inside
each row (``term_counts``), so fitting a vocabulary shuffles only per-term
partial counts, and weighting shuffles only (document, term) weights that
survive the broadcast join with a vocabulary of bounded size.

Rows that share a key are identical copies (landed files may be loaded
twice).  Each copy is a separate document: it counts in N and in document
frequencies, and it gets its own output rows.  Per-document weights are
computed once per key from one copy's entries and then repeated per copy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import with_term_counts
from reviewlens.operators import row_weights

# A table with at most this many rows may be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000

VOCABULARY_SCHEMA = "term_index int, term string, doc_freq bigint, term_freq bigint, idf double"
# Hashes that occurrences are first counted by when terms are too many to count each.
TERM_HASHES = 1 << 20
# Above this many terms, ordering the vocabulary is spread over range partitions.
SINGLE_TASK_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, row_bound: int) -> DataFrame:
    """Broadcast ``df`` only when its proven row bound is small enough."""
    return F.broadcast(df) if row_bound <= BROADCAST_ROW_LIMIT else df


@dataclass
class Vocabulary:
    """A fitted vectorizer: terms with their column index, counts and IDF weights."""

    table: DataFrame
    n_docs: int
    size: int
    settings: dict = field(default_factory=dict)


def idf_column(doc_freq: F.Column | str, n_docs: int) -> F.Column:
    """Smoothed inverse document frequency: ln((1 + N) / (1 + df)) + 1."""
    dfreq = F.col(doc_freq) if isinstance(doc_freq, str) else doc_freq
    return F.log(F.lit(float(1 + n_docs)) / (dfreq + 1).cast("double")) + F.lit(1.0)


def term_statistics(docs: DataFrame, terms_col: str = "tokens") -> DataFrame:
    """Per term: rows holding it (doc_freq) and total occurrences (term_freq).

    Partial aggregation on each task collapses frequent terms before the
    shuffle, so a term found in every document is not a hot key.
    """
    return _term_totals(_counted_terms(docs, terms_col))


def _term_totals(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").cast("bigint").alias("term_freq")
    )


def _counted_terms(docs: DataFrame, terms_col: str) -> DataFrame:
    """(term, tf) rows of every document.

    The outer generator is deliberate: a plain one makes the optimizer add a
    non-empty-array filter below the projection, which would compute the
    term counts twice.
    """
    counted = with_term_counts(docs.select(terms_col), terms_col, "_tc")
    return counted.select(F.inline_outer("_tc")).filter(F.col("term").isNotNull())


def most_frequent_terms(
    docs: DataFrame, terms_col: str, low: float, high: float, n_terms: int, hashes: int = TERM_HASHES
) -> list[Row]:
    """The ``n_terms`` terms with the most occurrences, of those found in ``low`` to ``high`` rows; ties by term.

    A first pass counts occurrences by a hash of the term, so a hash's total
    bounds the count of each of its terms.  Then only terms of the largest
    totals are counted and shuffled.  Once enough of them occur at least as often
    as the smallest of these totals, no other term can be among the result;
    otherwise more totals are taken in.
    """

    def hash_of(term: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(term), F.lit(hashes)).cast("int")

    totals = docs.select(F.explode(F.transform(terms_col, hash_of)).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("total")).persist()
    taken, found = 2 * n_terms, totals.count()
    try:
        while True:
            least = totals.orderBy(F.col("total").desc()).limit(taken).agg(F.min("total")).first()[0]
            # At most one row per hash, so the broadcast is bounded.
            large = F.broadcast(totals.where(F.col("total") >= least).select("hash"))
            counted = _counted_terms(docs, terms_col).withColumn("hash", hash_of(F.col("term"))).join(large, "hash", "left_semi")
            stats = _term_totals(counted).filter((F.col("doc_freq") >= low) & (F.col("doc_freq") <= high))
            rows = stats.orderBy(F.col("term_freq").desc(), F.col("term").asc()).limit(n_terms).collect()
            if taken >= found or len(rows) == n_terms and rows[-1]["term_freq"] >= least:
                return rows
            taken *= 8
    finally:
        totals.unpersist()


def _df_bound(value: float | int, n_docs: int) -> float:
    return float(value) if isinstance(value, int) and not isinstance(value, bool) else float(value) * n_docs


def fit_vocabulary(
    docs: DataFrame,
    terms_col: str = "tokens",
    min_df: float | int = 2,
    max_df: float | int = 0.95,
    max_features: int | None = 5000,
    n_docs: int | None = None,
    many_terms: bool = False,
) -> Vocabulary:
    """Prune terms by document frequency, keep the most frequent, index them alphabetically.

    An int bound is a row count, a float a share of N.  Of the surviving terms
    the ``max_features`` with the highest total count are kept, ties by term.
    ``many_terms`` saves shuffling most terms, at the price of another pass: for
    n-grams, of which there are far more than words.
    Fails when ``max_df`` is below ``min_df`` or when nothing is kept.
    """
    spark = docs.sparkSession
    n = docs.count() if n_docs is None else n_docs
    low, high = _df_bound(min_df, n), _df_bound(max_df, n)
    if high < low:
        raise ValueError("max_df corresponds to fewer documents than min_df")
    kept = term_statistics(docs, terms_col).filter((F.col("doc_freq") >= low) & (F.col("doc_freq") <= high))
    if max_features is not None:
        # At most max_features rows reach the driver; they come back as a small local table.
        if many_terms:
            rows = most_frequent_terms(docs, terms_col, low, high, max_features)
        else:
            rows = kept.orderBy(F.col("term_freq").desc(), F.col("term").asc()).limit(max_features).collect()
        if not rows:
            raise ValueError("after pruning, no terms remain; try a lower min_df or a higher max_df")
        rows = sorted(rows, key=lambda r: r["term"])
        table = spark.createDataFrame(
            [(i, r["term"], int(r["doc_freq"]), int(r["term_freq"]), _idf(r["doc_freq"], n))
             for i, r in enumerate(rows)],
            VOCABULARY_SCHEMA,
        )
        size = len(rows)
    else:
        ordered = kept.withColumn("idf", idf_column("doc_freq", n))
        size = ordered.count()
        if size == 0:
            raise ValueError("after pruning, no terms remain; try a lower min_df or a higher max_df")
        table = _alphabetical_index(ordered, size).checkpoint()
    settings = {"min_df": float(min_df), "max_df": float(max_df), "max_features": max_features}
    return Vocabulary(table=table, n_docs=n, size=size, settings=settings)


def _idf(doc_freq: int, n_docs: int) -> float:
    return math.log((1 + n_docs) / (1 + doc_freq)) + 1.0


def _alphabetical_index(terms: DataFrame, size: int) -> DataFrame:
    """0-based alphabetical position of every term, without a single-task window."""
    parts = max(1, size // 1_000_000 + 1)
    ranged = terms.repartitionByRange(parts, "term").withColumn("_p", F.spark_partition_id())
    counts = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_p", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    within = Window.partitionBy("_p").orderBy("term")
    return (
        ranged.join(F.broadcast(offsets), "_p")
        .select(
            (F.col("_off") + F.row_number().over(within) - 1).cast("int").alias("term_index"),
            "term", "doc_freq", "term_freq", "idf",
        )
    )


def vocabulary_from_table(table: DataFrame, n_docs: int | None = None, settings: dict | None = None) -> Vocabulary:
    """Wrap a stored vocabulary table; fails when it is missing terms altogether."""
    size = table.count()
    if size == 0:
        raise ValueError("the vocabulary is empty; fit or load a vectorizer first")
    return Vocabulary(table=table, n_docs=n_docs or 0, size=size, settings=settings or {})


def feature_names(vocab: Vocabulary) -> DataFrame:
    """Terms in feature column order (ascending code points), with their 0-based position."""
    if vocab is None or vocab.size == 0:
        raise ValueError("the vectorizer is not fitted")
    if vocab.size > SINGLE_TASK_ROWS:
        ranked = _alphabetical_index(vocab.table.select("term", "doc_freq", "term_freq", "idf"), vocab.size)
        return ranked.select(F.col("term_index").alias("position"), "term")
    # A capped vocabulary is small, so one ordered window suffices.
    pos = F.row_number().over(Window.orderBy("term")) - 1
    return vocab.table.select(pos.cast("int").alias("position"), "term")


def row_entries(words: F.Column, vocab: Vocabulary, named: bool = True) -> F.Column:
    """Array of (term_index, term if ``named``, tfidf) with the L2-normalised (1 + ln tf) * idf weights of a row."""
    terms = vocab.table.select("term_index", "term", "idf").orderBy("term_index").collect()
    return row_weights.entries(words, [r["term"] for r in terms], [r["term_index"] for r in terms], [r["idf"] for r in terms], named)


def tfidf_long(
    docs: DataFrame,
    vocab: Vocabulary,
    key_col: str = "id",
    terms_col: str = "tokens",
    every_copy: bool = True,
) -> DataFrame:
    """L2-normalised (1 + ln tf) * idf weights: one row per (row, vocabulary term), copies included.

    Without ``every_copy``, each key's weights appear once however many copies it has.  Rows
    without vocabulary terms produce nothing.  Weights are computed inside the row.
    """
    weighted = docs.select(key_col, row_entries(F.col(terms_col), vocab).alias("_entries"))
    if not every_copy:
        weighted = weighted.dropDuplicates([key_col])
    return weighted.select(key_col, F.inline("_entries"))


def matrix_stats(docs: DataFrame, vocab: Vocabulary, terms_col: str = "tokens") -> DataFrame:
    """Documents, vocabulary size, non-zero cells and sparsity (percent) of the weight matrix."""
    lookup = vocab.table.select("term")
    pairs = _counted_terms(docs, terms_col)
    nonzeros = pairs.join(bounded_broadcast(lookup, vocab.size), "term").agg(F.count(F.lit(1)).alias("nonzeros"))
    cells = float(vocab.n_docs) * float(vocab.size)
    return nonzeros.select(
        F.lit(vocab.n_docs).cast("bigint").alias("documents"),
        F.lit(vocab.size).cast("int").alias("terms"),
        F.col("nonzeros").cast("bigint").alias("nonzeros"),
        (F.lit(100.0) * (F.lit(1.0) - F.col("nonzeros") / F.lit(cells))).alias("sparsity"),
    )


def top_tfidf_terms(weights: DataFrame, n_docs: int, top_n: int = 20) -> DataFrame:
    """Terms with the highest mean weight over all N rows (rows lacking a term count as zero)."""
    if top_n <= 0:
        return weights.sparkSession.createDataFrame([], "rank int, term string, mean_tfidf double")
    order = F.round("mean_tfidf", 12).desc()  # sums that differ only by rounding tie and go by term
    means = weights.groupBy("term").agg((F.sum("tfidf") / F.lit(float(n_docs))).alias("mean_tfidf"))
    top = means.orderBy(order, F.col("term").asc()).limit(top_n)
    rank = F.row_number().over(Window.orderBy(order, F.col("term").asc()))
    return top.select(rank.cast("int").alias("rank"), "term", "mean_tfidf")


def document_frequencies(texts: DataFrame, vocab: Vocabulary, words_col: str) -> DataFrame:
    """(term_index, term, doc_freq): rows whose word array holds each vocabulary term, copies included.

    Each row contributes its distinct words once; a broadcast semi-join keeps
    vocabulary terms only, so the shuffle carries per-task partial counts of
    at most V keys.
    """
    words = texts.select(F.explode_outer(F.array_distinct(F.col(words_col))).alias("term")).filter(
        F.col("term").isNotNull()
    )
    known = words.join(bounded_broadcast(vocab.table.select("term"), vocab.size), "term", "left_semi")
    counts = known.groupBy("term").agg(F.count(F.lit(1)).alias("_n"))
    return vocab.table.select("term_index", "term").join(counts, "term", "left").select(
        "term_index", "term", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("doc_freq")
    )


def drift(saved: DataFrame, current: DataFrame, n_saved: int, n_current: int) -> DataFrame:
    """Per term: share of documents holding it when saved and now, and the smoothed log ratio.

    ``saved`` and ``current`` hold (term_index, term, doc_freq).  Shares use
    add-half smoothing, so terms absent on one side still get a finite ratio.
    Rank 1 is the term whose share moved most.
    """
    joined = saved.select("term_index", "term", F.col("doc_freq").alias("saved_df")).join(
        current.select("term_index", F.col("doc_freq").alias("current_df")), "term_index", "left"
    ).fillna(0, ["current_df"])
    saved_share = (F.col("saved_df") + 0.5) / float(n_saved + 1)
    current_share = (F.col("current_df") + 0.5) / float(n_current + 1)
    out = joined.select(
        "term_index", "term",
        (F.col("saved_df") / float(max(n_saved, 1))).alias("saved_share"),
        (F.col("current_df") / float(max(n_current, 1))).alias("current_share"),
        F.log(current_share / saved_share).alias("log_ratio"),
    )
    # One row per vocabulary term: a bounded table, so one ordered window is fine.
    # Rounded before ranking so ratios equal up to floating-point noise tie and fall back to the term.
    rank = F.row_number().over(Window.orderBy(F.round(F.abs("log_ratio"), 12).desc(), F.col("term").asc()))
    return out.withColumn("rank", rank.cast("int"))
