"""Byte-level BPE against the encoder library that the vocabulary files are made for. The texts are made up."""

import os
import random

import numpy as np
import pytest
import tiktoken

from reviewlens.llm.byte_pairs import SPLIT_PATTERN, PairRanks, decode_ids, encode_pieces, encode_texts, merge_long
from reviewlens.llm.token_spans import read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    alphabet = "aaabcdeest  '\n\t.,!?12é漢字かな😀́ ßЖ"
    texts = ["".join(draw.choices(alphabet, k=draw.randrange(200))) for _ in range(300)]
    long_words = ["a" * 5000, "ab" * 3000, "漢字かな交じり文" * 200, "".join(draw.choices("abcdefgh", k=4000)), " " * 3000, "=" * 777 + "x"]
    return [None, "", " ", "I'll don't they've", "<|endoftext|>", *texts, *long_words, *texts[:5]]


def test_texts_encode_as_the_library_does_and_decode_to_themselves(spark, ranks, library):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded string").repartition(3)
    encoded = encode_texts(docs.drop("decoded"), ranks, keep=["doc_id"])
    found = {r["doc_id"]: r for r in decode_ids(encoded, ranks).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i]["token_ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert found[i]["n_tokens"] == len(found[i]["token_ids"]) // 4
        assert bytes(found[i]["decoded"]) == (text or "").encode()


def plain_merge(ids: list[int], pairs: dict) -> list[int]:
    while True:
        ranked = [(pairs.get(p, 1 << 40), i) for i, p in enumerate(zip(ids, ids[1:]))]
        if not ranked or min(ranked)[0] == 1 << 40:
            return ids
        rank, i = min(ranked)
        ids = [*ids[:i], rank, *ids[i + 2 :]]


def test_merges_follow_ranks_of_any_order():
    """In made-up vocabularies a merged token may itself be part of a pair of lower rank."""
    draw = random.Random(3)
    for _ in range(60):
        tokens = {"".join(draw.choices("ab", k=draw.randrange(2, 6))).encode() for _ in range(12)} | {b"a", b"b"}
        order = draw.sample(sorted(tokens), len(tokens))
        ranks = {t: i for i, t in enumerate(order)}
        pairs = {(ranks[t[:k]], ranks[t[k:]]): r for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        text = "".join(draw.choices("ab", k=60)).encode()
        expected = plain_merge([ranks[bytes([b])] for b in text], pairs)
        table = PairRanks(ranks)
        assert merge_long(np.array([ranks[bytes([b])] for b in text], dtype=np.int32), table).tolist() == expected
        assert np.frombuffer(encode_pieces([text], ranks, table)[0], "<u4").tolist() == expected


def test_null_ids_empty_tables_and_unknown_ids(spark, ranks):
    assert encode_texts(spark.createDataFrame([], "text string"), ranks).count() == 0
    packed = spark.createDataFrame([(None,), (bytearray(b""),)], "token_ids binary")
    assert [r["decoded"] for r in decode_ids(packed, ranks).collect()] == [None, b""]
    with pytest.raises(Exception, match="vocabulary"):
        decode_ids(spark.createDataFrame([(bytearray(b"\xff\xff\xff\x7f"),)], "token_ids binary"), ranks).collect()
