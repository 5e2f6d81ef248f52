"""Operators on single texts against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests, odd ones on purpose.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import contamination, language, pieces, ratings, token_spans

ODD = [None, "", " \n\t", "a", "É x\x00y", "word " * 3000, "x" * 50_000, "same text", "same text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_words long, Fingerprint string"


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, None, -1, "own") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_benchmark_overlap_matches_brute_force(spark):
    rng = random.Random(3)
    words = ["the", "Sea", "é1", "of", "x"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 90))).replace("of", "of,", 1) for _ in range(60)]
    items = [(1, texts[0] or "a b"), (2, " ".join(texts[1].split()[:5])), (3, "SEA"), (4, None), (5, ""), (1, texts[2]), (None, "x x")]
    docs = documents(spark, texts + ODD)
    found = {r["doc_id"]: r for r in contamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    patterns = {}
    for item_id, text in items:
        for window in contamination.item_windows(contamination.split_words(text)):
            patterns.setdefault(window, set()).update({str(item_id)} - {"None"})
    for i, text in enumerate(texts + ODD):
        own, hit, ids = contamination.split_words(text), set(), set()
        for window, owners in patterns.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= owners
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"]) == (len(own), len(hit), sorted(ids)), i


def test_benchmark_size_is_checked(spark):
    with pytest.raises(ValueError):
        contamination.benchmark_overlap(documents(spark, ["a"]), spark.createDataFrame([(1, "long text")], "item_id long, text string"), max_benchmark_bytes=3)


def test_pieces_equal_the_model_library_and_decode_back(spark, tokenizers):
    import sentencepiece

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model, library = pieces.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    alphabet = "aaabeehhtt  in\n\t0.,é中😀ﬁ　"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(2000)] + ODD
    encoded = pieces.decode_pieces(pieces.encode_pieces(documents(spark, texts), model, ["doc_id", "text"]), model)
    for r in encoded.collect():
        want = None if r["text"] is None else library.encode(r["text"])
        assert r["piece_ids"] == want and r["decoded"] == r["text"] and r["round_trip"] in (True, None)


def test_section_tokens_sum_to_the_text(spark, tokenizers):
    ranks = token_spans.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    texts = ["one line\nsecond line\n\n\nlast é", *ODD]
    for r in token_spans.count_section_tokens(documents(spark, texts), ranks).collect():
        assert sum(r["section_tokens"]) == r["n_tokens"]
    lengths, ends = np.array([2, 3, 1]), np.array([3, 6])  # the second token crosses the boundary at 3
    assert token_spans.attribute_tokens(lengths, ends, "first").tolist() == [2, 1]
    assert token_spans.attribute_tokens(lengths, ends, "last").tolist() == [1, 2]
    placed = documents(spark, ["é ab"]).withColumn("ends", F.array(F.lit(1), F.lit(4)))
    assert sum(token_spans.count_section_tokens(placed, ranks, sections="ends").first()["section_tokens"]) > 0


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit_languages(docs.where("doc_id % 4 <> 2"))
    found = language.identify_language(docs.where("doc_id % 4 = 2"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language.identify_language(documents(spark, [*ODD, "123 !?"]), model).collect()
    for r in odd:
        assert (r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) and 0 <= r["lang_score"] <= 1


def test_a_large_language_leaves_small_ones_their_sequences(spark):
    rng = random.Random(31)
    large = ["".join(chr(rng.randint(0x4E00, 0x4FFF)) for _ in range(400)) * 3 for _ in range(10)]
    small = documents(spark, ["guten tag und auf wiedersehen"], lang="de")
    docs = documents(spark, large, lang="zh").unionByName(small)
    model = language.fit_languages(docs, max_text_bytes=15_000)
    assert model.names == ["de", "zh"] and 0 < len(model.models[1].keys[-1]) < len(language.fit_languages(docs).models[1].keys[-1])
    assert model.models[0].keys[-1].tolist() == language.fit_languages(small).models[0].keys[-1].tolist()
    small_table = language.fit_languages(docs, max_text_bytes=15_000, table_cells=8)
    assert len(small_table.keys) == 4
    found = [language.identify_language(docs, m).drop("Fingerprint").collect() for m in (model, small_table)]
    for one, other in zip(*found):
        assert one["lang_pred"] == other["lang_pred"] == one["lang"] and abs(one["cross_entropy"] - other["cross_entropy"]) < 1e-5


def test_character_probabilities_sum_to_one():
    packed, _ = language.char_sequences(["abba baab abc"], language.letter_table())
    keys, counts = np.unique(packed, return_counts=True)
    last = np.unique(keys & np.uint64(0xFFFF))
    model = language.fit_language(keys, counts, len(last))
    for context in np.unique(keys >> np.uint64(16)):
        assert abs(np.exp(language.log_probabilities(model, (context << np.uint64(16)) | last)).sum() - 1) < 1e-9


def test_no_labelled_text_gives_the_unknown_language(spark):
    empty = language.fit_languages(documents(spark, ["text"], lang=None))
    assert language.identify_language(documents(spark, ["text", None]), empty).select("lang_pred").distinct().collect()[0][0] == "und"


def test_grades_separate_made_up_ratings(spark):
    rng = random.Random(7)
    filler = [f"w{i}" for i in range(40)]
    marks = {0: "awful", 1: "plain", 2: "lovely"}
    texts = [" ".join([*rng.choices(filler, k=20), marks[i % 3]]) for i in range(600)]
    docs = documents(spark, texts)
    rated = docs.where("doc_id < 450").select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    model = ratings.fit_rated(docs, rated, 3)
    assert (np.diff(model.thresholds) > 0).all()
    rows = ratings.grade_documents(docs.where("doc_id >= 450"), model, wanted_grade=2).collect()
    assert np.mean([(r["tail_probability"] >= 0.5) == (r["doc_id"] % 3 == 2) for r in rows]) > 0.95
    assert len(ratings.grade_documents(documents(spark, ODD), model, 2).collect()) == len(ODD)
    assert ratings.fit_rated(docs, rated.limit(0), 3).weights.sum() == 0


def test_rare_words_get_weights(spark):
    """Made-up ratings: each word that marks a low grade stands in four documents only."""
    marks = [f"mark{i}" for i in range(10)]
    rows = [(i, f"plain words here {marks[i % 10]}", 0) for i in range(40)] + [(100 + i, f"plain words here good{i % 10}", 1) for i in range(60)]
    model = ratings.fit_rated(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, grade int"), 2)
    new = spark.createDataFrame([(i, f"here plain {mark}") for i, mark in enumerate([*marks, "good1"])], "doc_id long, text string")
    chance = [r["tail_probability"] for r in ratings.grade_documents(new, model, 1).orderBy("doc_id").collect()]
    assert max(chance[:10]) < 0.5 < chance[10]
