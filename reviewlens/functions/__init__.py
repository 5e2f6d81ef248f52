"""Column-level functions: text cleaning, tokenising and label parsing."""

from reviewlens.functions.text import (
    clean_text,
    confidence_band,
    default_stop_words,
    label_value,
    letters_only,
    normalize_whitespace,
    product_key,
    remove_stopwords,
    split_words,
    strip_accents,
    strip_html,
    term_counts,
    tokenize,
    trim_whitespace,
    word_ngrams,
)

__all__ = [
    "clean_text",
    "confidence_band",
    "default_stop_words",
    "label_value",
    "letters_only",
    "normalize_whitespace",
    "product_key",
    "remove_stopwords",
    "split_words",
    "strip_accents",
    "strip_html",
    "term_counts",
    "tokenize",
    "trim_whitespace",
    "word_ngrams",
]
