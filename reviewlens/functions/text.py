"""Column expressions for review text.

Every function takes and returns a ``Column`` so that cleaning runs inside
Spark's generated code on the executors.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space: Python's str.isspace() set, which the
# cleaning rules were defined with.  Java's \s would miss most of them.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"

# A tag: '<', one or more characters other than '>' (newlines included), '>'.
TAG_PATTERN = "<[^>]+>"

# A vectorizer term: a run of two or more word characters (letters, digits, '_').
TERM_PATTERN = "[\\p{L}\\p{N}_]{2,}"

# A label that reads as a decimal number once white space is trimmed.
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_stop_words() -> list[str]:
    """Spark's built-in English stop-word list (181 words, 'not' included)."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def _stop_list(stop_words: Iterable[str] | None) -> list[str]:
    words = default_stop_words() if stop_words is None else list(stop_words)
    return sorted({w.lower() for w in words})


def strip_html(c: Column | str) -> Column:
    """Delete everything shaped like a tag; entities and text between tags stay."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def letters_only(c: Column | str, keep_spaces: bool = True) -> Column:
    """Turn each character that is not an ASCII letter (or white space) into one space."""
    pattern = f"[^a-zA-Z{WHITESPACE_CLASS}]" if keep_spaces else "[^a-zA-Z]"
    return F.regexp_replace(_col(c), pattern, " ")


def normalize_whitespace(c: Column | str) -> Column:
    """Collapse runs of white space into one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def split_words(c: Column | str) -> Column:
    """Words of a text split at runs of white space, without empty words."""
    return F.filter(F.split(normalize_whitespace(c), " "), lambda w: w != "")


def remove_stopwords(c: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """Drop stop words (ignoring case) and keep the other words' order, case and repeats."""
    stop = _stop_list(stop_words)
    kept = F.filter(split_words(c), lambda w: ~F.lower(w).isin(stop))
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(kept, " "))


def clean_text(
    c: Column | str,
    lowercase: bool = True,
    remove_stop_words: bool = False,
    stop_words: Iterable[str] | None = None,
) -> Column:
    """The classifier's text normalisation; null becomes ''.

    Tags are removed, the text is optionally lower-cased, every run of
    characters other than ASCII letters becomes one space and the ends are
    trimmed.  Replacing letters-only and whitespace collapsing by one
    ``[^a-zA-Z]+`` pass gives the same result in a single regex scan.
    """
    text = strip_html(_col(c))
    if lowercase:
        text = F.lower(text)
    fused = F.trim(F.regexp_replace(text, "[^a-zA-Z]+", " "))
    if remove_stop_words:
        stop = _stop_list(stop_words)
        fused = F.array_join(F.filter(F.split(fused, " "), lambda w: ~F.lower(w).isin(stop)), " ")
    return F.coalesce(fused, F.lit(""))


@cache
def _accent_free() -> dict[str, str]:
    """Every character that decomposition changes, with its parts other than combining marks."""
    found = {}
    for ch in map(chr, range(sys.maxunicode + 1)):
        parts = "".join(p for p in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(p))
        if parts != ch:
            found[ch] = parts
    return found


def strip_accents(c: Column | str) -> Column:
    """NFKD-decompose and drop every character with a non-zero combining class.

    Dropping the marks makes their order irrelevant, so each character can be replaced by itself:
    most by one character or none, and the few that become several by looking up their code point.
    """
    table = _accent_free()
    several = {ch: parts for ch, parts in table.items() if len(parts) > 1}
    # Characters without a counterpart in the second string are removed, so they come last.
    single = sorted((ch for ch in table if ch not in several), key=lambda ch: (not table[ch], ch))
    text = _col(c)
    narrow = F.translate(text, "".join(single), "".join(table[ch] for ch in single))
    by_code = "\n".join(several.get(chr(code), "") for code in range(ord(max(several)) + 1))
    parts = F.split(F.lit(by_code), "\n")
    spread = F.transform(
        F.regexp_extract_all(narrow, F.lit("(?s)."), 0),
        lambda ch: F.coalesce(F.nullif(F.get(parts, F.ascii(ch)), F.lit("")), ch),
    )
    is_ascii = F.octet_length(text) == F.length(text)
    # Removing them tells whether there are any, faster than a pattern of hundreds of ranges.
    has_several = F.length(F.translate(text, "".join(several), "")) < F.length(text)
    return F.when(is_ascii, text).when(has_several, F.array_join(spread, "")).otherwise(narrow)


def tokenize(
    c: Column | str,
    stop_words: Iterable[str] | None = None,
    ascii_input: bool = False,
) -> Column:
    """The vectorizer's terms: lower-cased, accent-free runs of 2+ word characters, no stop words.

    ``ascii_input`` declares that the column holds cleaned text (ASCII letters
    and single spaces); accent stripping is then a no-op and is skipped, which
    keeps the whole expression on the JVM.
    """
    stop = _stop_list(stop_words)
    if ascii_input:
        words = F.filter(F.split(F.lower(_col(c)), " "), lambda w: F.length(w) >= 2)
    else:
        text = strip_accents(F.lower(_col(c)))
        words = F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)
    tokens = F.filter(words, lambda w: ~w.isin(stop))
    return F.coalesce(tokens, F.array().cast("array<string>"))


def _joined(n: int):
    """Lambda for ``transform``: join the n fields of a zipped struct with one space."""
    return lambda z: F.array_join(F.array(*[z[str(j)] for j in range(n)]), " ")


def word_ngrams(tokens: Column | str, lo: int = 1, hi: int = 2) -> Column:
    """For each n from lo to hi, every run of n consecutive tokens joined by one space.

    The n-grams of size n zip n shifted slices of the token array, so the
    lambda only sees its own argument and each row costs O(k * n).
    """
    if lo < 1 or hi < lo:
        raise ValueError(f"invalid n-gram range ({lo}, {hi})")
    toks = _col(tokens)
    k = F.size(toks)
    parts = []
    for n in range(lo, hi + 1):
        if n == 1:
            parts.append(toks)
            continue
        length = F.greatest(k - n + 1, F.lit(0))
        shifted = F.arrays_zip(*[F.slice(toks, j + 1, length) for j in range(n)])
        grams = F.transform(shifted, _joined(n))
        parts.append(F.when(k >= n, grams).otherwise(F.array().cast("array<string>")))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def _run_ends(sorted_terms: Column) -> Column:
    """(term, idx) where each run of equal terms in a sorted array ends."""
    n = F.size(sorted_terms)
    flagged = F.zip_with(
        sorted_terms, F.slice(sorted_terms, 2, F.greatest(n - 1, F.lit(0))),
        lambda cur, nxt: F.struct(cur.alias("term"), (nxt.isNull() | (cur != nxt)).alias("is_end")),
    )
    ends = F.filter(
        F.transform(flagged, lambda x, i: F.struct(x["term"].alias("term"), i.alias("idx"), x["is_end"].alias("is_end"))),
        lambda x: x["is_end"],
    )
    return F.transform(ends, lambda e: F.struct(e["term"].alias("term"), e["idx"].alias("idx")))


def _run_lengths(ends: Column) -> Column:
    """(term, tf) from run ends: each run's length is its end minus the previous end."""
    previous = F.concat(F.array(F.lit(-1)), F.slice(F.transform(ends, lambda e: e["idx"]), 1, F.size(ends) - 1))
    pairs = F.zip_with(ends, previous, lambda e, p: F.struct(e["term"].alias("term"), (e["idx"] - p).cast("int").alias("tf")))
    empty = F.array().cast("array<struct<term:string,tf:int>>")
    return F.when(F.size(ends) > 0, pairs).otherwise(empty)


def term_counts(terms: Column | str) -> Column:
    """Per-row (term, tf) pairs of a term array, in term order, computed inside the row.

    The terms are sorted and run-length counted with array functions, so term
    frequencies never need a shuffle keyed by document.  Lambda bodies only
    touch their own arguments: an outer array referenced inside a lambda would
    be re-evaluated for every element.  ``with_term_counts`` computes the same
    column with each intermediate array evaluated once.
    """
    return _run_lengths(_run_ends(F.sort_array(_col(terms))))


def with_term_counts(df, terms_col: str, out_col: str = "term_counts"):
    """``df`` plus ``out_col`` = term_counts(terms_col), one projection per intermediate array."""
    staged = df.withColumn("_sorted_terms", F.sort_array(F.col(terms_col)))
    staged = staged.withColumn("_run_ends", _run_ends(F.col("_sorted_terms")))
    return staged.withColumn(out_col, _run_lengths(F.col("_run_ends"))).drop("_sorted_terms", "_run_ends")


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def label_value(c: Column | str) -> Column:
    """Read a raw label as a decimal number after trimming white space; null when it is not one."""
    trimmed = trim_whitespace(c)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def product_key(c: Column | str) -> Column:
    """Product code with white space trimmed and upper-cased; empty codes become null."""
    key = F.upper(trim_whitespace(c))
    return F.when(key != "", key)


def confidence_band(confidence: Column | str) -> Column:
    """The scoring page's wording of how sure a prediction is; edges go to the higher band."""
    conf = _col(confidence)
    return (
        F.when(conf >= 0.9, "Very High")
        .when(conf >= 0.75, "High")
        .when(conf >= 0.6, "Moderate")
        .when(conf.isNotNull(), "Low")
    )
