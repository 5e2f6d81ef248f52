"""Lexical search against scoring every document with plain Python. The texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from reviewlens.llm.lexical_search import build_signatures, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c, sum(c.values())) for doc_id, c in counted if c]
    total, words = len(counted), sum(n for _, _, n in counted)
    frequency = Counter(t for _, c, _ in counted for t in c)
    result = []
    for item_id, text in set(items):
        scored = []
        for doc_id, c, n in counted:
            m = 10 + 90 * n * total // words
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        result += [(item_id, i + 1, doc_id, -s) for i, (s, _, _, doc_id) in enumerate(sorted(scored)[:top])]
    return sorted(result, key=str)


def made_up_tables() -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(11)
    words = [f"{a}{b}" for a in "Abcdéfgh" for b in ("", "x", "1", "ß", "zz")]
    shares = [1 / (i + 1) for i in range(len(words))]
    texts = ["".join(w + draw.choice(" ,-\n_") for w in draw.choices(words, shares, k=draw.choice([0, 3, 20, 60, 400]))) for _ in range(400)]
    texts += [None, "", "...", "unique " * 9000, "bzz b1 c1 hß"] + texts[:30] + [texts[7]] * 40
    items = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 12)))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "nowhere"), (93, "UNIQUE nowhere"), (None, "bzz hß"), items[3], items[3]]
    return [*enumerate(texts), (5, "again bzz"), (None, "bzz hß c1")], items


@pytest.mark.parametrize("query_bytes", [1 << 20, 200])
def test_search_equals_scoring_everything(spark, query_bytes):
    docs, items = made_up_tables()
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = search(table, spark.createDataFrame(items, "item_id long, text string"), query_bytes=query_bytes)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_search(docs, items, 10)


def test_stored_index_string_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("a", "one two", 1), ("b", "two two", 2)], "doc_id string, text string, rank int")
    items = spark.createDataFrame([("q", "two")], "item_id string, text string")
    index = build_signatures(docs)
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in search(docs, items, index=index).orderBy("rank").collect()] == [("q", 1, "b"), ("q", 2, "a")]
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
