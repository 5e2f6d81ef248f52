"""Column functions for review text, on small rows built here (odd rows included)."""

import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import text as T


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"t {dtype}")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_clean_text_examples(spark):
    # Made-up review snippets with tags, entities, digits and accents.
    values = [
        "Great<br />taste!", "Don't buy: 2 of 10 broke", "Café  très\tbon", "a < b and c > d",
        "Tom &amp; Jerry", "<script>var x</script>ok", "x<>y <3", "12345 !!!", None,
    ]
    assert one_col(spark, values, T.clean_text) == [
        "greattaste", "don t buy of broke", "caf tr s bon", "a d", "tom amp jerry", "var xok", "x y", "", "",
    ]


def test_clean_text_is_idempotent_and_shaped(spark):
    values = ["Ünïcode spaces and 👍 emoji", "  MiXeD   Case ", "<b>x</b>\n\nY"]
    once = one_col(spark, values, T.clean_text)
    assert one_col(spark, once, T.clean_text) == once
    assert all(c == "" or all(w.isalpha() and w.islower() for w in c.split(" ")) for c in once)


def test_clean_text_keeps_case_and_drops_stop_words_on_request(spark):
    got = one_col(spark, ["The Movie was NOT good"], lambda c: T.clean_text(c, lowercase=False, remove_stop_words=True))
    assert got == ["Movie good"]


def test_strip_html(spark):
    got = one_col(spark, ["Great<br />taste", "a < b and c > d", "x<>y", "open < only", "<a\nhref=1>t</a>", None],
                  T.strip_html)
    assert got == ["Greattaste", "a  d", "x<>y", "open < only", "t", None]


def test_letters_only_keeps_length(spark):
    values = ["Déjà vu! 42", "tab\there nbsp", "emoji 👍 ok", None]
    got = one_col(spark, values, T.letters_only)
    assert got[0] == "D j  vu    "
    assert got[1] == "tab\there nbsp"
    assert got[2] == "emoji   ok"
    assert got[3] is None
    no_ws = one_col(spark, ["a\tb c"], lambda c: T.letters_only(c, keep_spaces=False))
    assert no_ws == ["a b c"]


def test_normalize_whitespace(spark):
    values = ["  a \t\n b 　c  ", "​x", " \n ", None]
    assert one_col(spark, values, T.normalize_whitespace) == ["a b c", "​x", "", None]


def test_remove_stopwords_keeps_order_case_and_punctuation(spark):
    values = ["The cat and THE dog, The, not bad", "  ", None]
    assert one_col(spark, values, T.remove_stopwords) == ["cat dog, The, bad", "", None]


def test_strip_accents(spark):
    values = ["très Café", "ﬁne", "øre 👍", None]
    assert one_col(spark, values, T.strip_accents) == ["tres Cafe", "fine", "øre 👍", None]


def test_accents_of_every_character_on_the_jvm(spark):
    chars = [chr(i) for i in range(1, sys.maxunicode + 1) if not 0xD800 <= i < 0xE000]
    texts = ["".join(chars[i : i + 4000]) for i in range(0, len(chars), 4000)]
    expected = ["".join(p for p in unicodedata.normalize("NFKD", t) if not unicodedata.combining(p)) for t in texts]
    found = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(4).select("id", T.strip_accents("text").alias("text"))
    assert [r["text"] for r in found.orderBy("id").collect()] == expected
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_tokenize_raw_and_cleaned(spark):
    raw = one_col(spark, ["Très bon_1 x 42 the NOT", None], T.tokenize)
    assert raw == [["tres", "bon_1", "42"], []]
    cleaned = one_col(spark, ["very good a an x tea"], lambda c: T.tokenize(c, ascii_input=True))
    assert cleaned == [["good", "tea"]]


def test_word_ngrams_counts(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(T.word_ngrams("t", 1, 2)).collect()]
    assert got == [["a", "b", "c", "a b", "b c"], ["a"], []]
    for k, grams in zip((3, 1, 0), [r[0] for r in df.select(T.word_ngrams("t", 1, 3)).collect()]):
        assert len(grams) == sum(max(0, k - n + 1) for n in (1, 2, 3))


def test_term_counts(spark):
    df = spark.createDataFrame([(["b", "a", "b", "c", "a", "b"],), ([],), (None,)], "t array<string>")
    got = [[(x["term"], x["tf"]) for x in r[0]] for r in df.select(T.term_counts("t")).collect()]
    assert got == [[("a", 2), ("b", 3), ("c", 1)], [], []]


@pytest.mark.parametrize(
    "raw,value",
    [("1", 1.0), ("1.0", 1.0), ("+1", 1.0), ("01", 1.0), (" 1", 1.0), ("-1.0", -1.0), ("−1", None),
     ("pos", None), ("NA", None), ("", None), (None, None), ("1d", None), ("0.0", 0.0), (" 0", 0.0), ("5", 5.0)],
)
def test_label_value(spark, raw, value):
    assert one_col(spark, [raw], T.label_value) == [value]


def test_confidence_band_edges(spark):
    got = one_col(spark, [0.9, 0.75, 0.6, 0.599, 0.95, None], T.confidence_band, "double")
    assert got == ["Very High", "High", "Moderate", "Low", "Very High", None]


def test_product_key(spark):
    assert one_col(spark, [" b0ab ", "B0AB", "", "  ", None], T.product_key) == ["B0AB", "B0AB", None, None, None]
