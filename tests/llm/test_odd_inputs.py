"""Odd tables: null and repeated ids, empty tables, and extra columns named like the operators' own.

All texts are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import contamination, host_trust, language, outliers, pieces, quotes, ratings, shards, simhash, token_spans
from tests.llm.test_text_operators import ODD, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, words: int = 80) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words))


def random_texts(seed: int) -> list:
    rng = random.Random(seed)
    pieces_of_text = ["a", "B", "É", "中", "$", "<", " ", "  ", "\t", "\n", "\n\n", "\x0b", "\x1f", "\xa0", "ab cd", "😀"]
    return ["".join(rng.choices(pieces_of_text, k=rng.randint(0, 80))) for _ in range(300)] + ODD


def fingerprint(text: str | None) -> int:
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(small)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def statistics(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_fingerprints_match_brute_force(spark):
    texts = random_texts(19)
    for r in simhash.with_fingerprints(documents(spark, texts), ["doc_id"]).collect():
        assert r["fingerprint"] % (1 << 64) == fingerprint(texts[r["doc_id"]]), r["doc_id"]


def test_text_statistics_match_brute_force(spark):
    texts = random_texts(23)
    for r in outliers.text_statistics(documents(spark, texts), ["doc_id"]).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == statistics(texts[r["doc_id"]]), r["doc_id"]


def test_pipeline_stages_judge_rows_not_ids(spark, sf001):
    rng = random.Random(29)
    one, two, three, four = (prose(rng) for _ in range(4))
    rows = [(None, one, "en", None), (1, one, "en", None), (2, two, "en", "s"), (2, two, "en", "s"), (2, three, "en", "s"), (2, "short", "en", "s")]
    rows += [(None, four, None, None)] * 2 + [(3, "", "en", "s"), (4, None, "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    good = corpus_pipeline.keep_good_quality(spark, docs, sf001)
    assert Counter(map(tuple, good.collect())) == Counter(r for r in rows if len(r[1] or "") > 50)
    firsts = corpus_pipeline.keep_one_of_duplicates(spark, docs, sf001)
    assert Counter(map(tuple, firsts.collect())) == Counter({rows[i]: 1 for i in (0, 2, 4, 5, 6, 8)})


def test_pipeline_stages_take_empty_tables(spark, sf001):
    docs = documents(spark, ["text"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


@pytest.fixture(scope="module")
def operators(spark) -> dict:
    """Each operator as a function of one table."""
    folder = os.environ["TOKENIZER_DIR"]
    rated = documents(spark, ["good text", "bad text"] * 20)
    grades = ratings.fit_rated(rated, rated.select("doc_id", (F.col("doc_id") % 2).alias("grade")), 2)
    languages = language.fit_languages(documents(spark, ["some text", "more text"]))
    model = pieces.read_model(os.path.join(folder, "piece_bpe_32k.model"))
    ranks = token_spans.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    benchmark = spark.createDataFrame([(1, "some benchmark words")], "item_id long, text string")
    return {
        "ratings": lambda t: ratings.grade_documents(t, grades, 1),
        "quotes": quotes.link_quotations,
        "contamination": lambda t: contamination.benchmark_overlap(t, benchmark),
        "no benchmark": lambda t: contamination.benchmark_overlap(t, benchmark.limit(0)),
        "host_trust": lambda t: host_trust.judge_pages(t, [host_trust.Rule("allow", "org", "/")]),
        "no rules": lambda t: host_trust.judge_pages(t, []),
        "language": lambda t: language.identify_language(t, languages),
        "token_spans": lambda t: token_spans.count_section_tokens(t, ranks),
        "pieces": lambda t: pieces.encode_pieces(t, model),
        "simhash": simhash.near_duplicate_groups,
        "outliers": outliers.quality_verdicts,
        "shards": shards.shard_documents,
    }


CLASHING = (
    "group distance kept host path found verdict links score kind component_id Fingerprint node root mask pattern members size shard slot "
    "n_words item_ids lang_pred n_tokens section_tokens piece_ids tail_probability line level passage thread reply_to body __group __own __input_0 __row"
).split()


def test_every_operator_takes_empty_tables_nulls_and_clashing_columns(spark, operators):
    rows = [(None,) * 9, (1, "some text", "en", "s", 1, 0, "user", "http://a.org/x", "<a href='http://b.org/'>"), (1, "", None, "s", 1, None, None, "", None)]
    rows.append(rows[1])
    plain = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, conv_id long, turn long, role string, url string, html string")
    table = plain.withColumn("page_id", F.col("doc_id")).withColumns({c: F.lit("own") for c in CLASHING})
    for name, operator in operators.items():
        found = operator(table)
        assert len({c.lower() for c in found.columns}) == len(found.columns), name
        assert len(found.collect()) == len(rows), name
        assert operator(table.limit(0)).count() == 0, name


def test_pipeline_stages_keep_columns_named_like_their_results(spark, sf001):
    extra = {
        "lang_pred": F.lit("mine"), "lang_accepted": F.lit(False), "N_words": F.lit(-1), "item_ids": F.array(F.lit("x")), "__row": F.col("doc_id") + 1,
        "kept": F.lit(None).cast("int"), "fingerprint": F.lit("f"), "a.b": F.lit(2), "facts": F.create_map(F.lit("k"), F.col("doc_id")),
    }
    plain = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 150")
    docs = plain.select("*", *[c.alias(name) for name, c in extra.items()])
    expected = {r["doc_id"]: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r == expected[r["doc_id"]] for r in rows), name
        assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in stage(spark, plain, sf001).select("doc_id").collect()}, name
