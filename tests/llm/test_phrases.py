"""Phrase mining against a plain count of all phrases. The texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from reviewlens.llm import phrases
from reviewlens.llm.phrases import phrase_frequencies, top_phrases

SCHEMA = "doc_id long, text string, lang string"
ODD_TEXTS = [
    (None, None), ("", "a"), ("one", None), (" \t ", "a"), ("!!..\n", "b"), ("A b\ta  B. b A x b", "a"),
    ("x " * 3000, "b"), ("ÄÖ äö Äö", "b"), ("a b a b a b a", None),
]


def random_documents(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = []
    for _ in range(150):
        words = draw.choices("a b c d E é the of".split(), [9, 7, 5, 3, 2, 2, 9, 8], k=draw.randrange(40))
        texts.append(("".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in words), draw.choice(["a", "b", None])))
    texts += ODD_TEXTS + texts[:20]
    return [(i, *t) for i, t in enumerate(texts)]


def plain_counts(rows: list[tuple], longest: int) -> tuple[dict, Counter]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    return counts, totals


def plain_top(rows: list[tuple], top: int, least: int, longest: int = 5) -> list[tuple]:
    counts, totals = plain_counts(rows, longest)
    result = []
    for lang, found in counts.items():
        n, scored = totals[lang], []
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        for p, a in frequent.items():
            inside = any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items())
            if not inside:
                score, _, left, right = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


@pytest.mark.parametrize("shard_words", [1, 500, 1_000_000])
def test_phrases_equal_a_plain_count(spark, shard_words):
    rows = random_documents(shard_words)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in top_phrases(docs, top=60, least_count=8, shard_words=shard_words).collect())
    assert found == plain_top(rows, 60, 8)


def test_frequencies_of_all_lengths(spark):
    rows = random_documents(7)
    counts, totals = plain_counts(rows, 4)
    found = {(r["lang"], r["phrase"]): r["n"] for r in phrase_frequencies(spark.createDataFrame(rows, SCHEMA), 5, 4).collect()}
    expected = {(lang, " ".join(p)): n for lang, c in counts.items() for p, n in c.items() if n >= 5}
    assert found == expected | {(lang, None): n for lang, n in totals.items() if n}


def test_many_small_partitions_do_not_repeat_the_counts(spark, monkeypatch):
    count_phrases, sent = phrases.count_phrases, []

    def counted(*args):
        rows = count_phrases(*args)
        sent.append(rows.count())
        return rows

    monkeypatch.setattr(phrases, "count_phrases", counted)
    docs = spark.createDataFrame([(i, "a b c", "x") for i in range(320)], SCHEMA).repartition(32)
    found = {r["phrase"]: r["n"] for r in phrase_frequencies(docs).collect()}
    assert found == dict.fromkeys(["a", "b", "c", "a b", "b c", "a b c"], 320) | {None: 960}
    assert sent[0] <= len(found) * spark.sparkContext.defaultParallelism


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert top_phrases(docs).count() == 0
    rows = [("a b", "x", 1, 2)] * 3
    docs = spark.createDataFrame(rows, "text string, lang string, phrase int, n int")
    assert [tuple(r) for r in top_phrases(docs, least_count=3).collect()] == [("x", 1, "a b", 3, 3, 3, 6, 2000)]
