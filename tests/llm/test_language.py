"""Language models against Kneser-Ney smoothing written out in plain Python. The texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reviewlens.llm.language import fit_languages, identify_language

DISCOUNT = 0.75


def sequences(text: str) -> list[str]:
    """Each letter, or the first other character behind one (as a space), with the three characters before it."""
    spaced = "   " + re.sub(" +", " ", "".join(c if c.isalpha() else " " for c in text.lower())).lstrip(" ")
    return [spaced[i - 3 : i + 1] for i in range(3, len(spaced))]


class PlainModel:
    def __init__(self, texts: list[str], characters: int):
        self.characters, self.counts = characters, {4: Counter(s for t in texts for s in sequences(t))}
        for length in (3, 2, 1):
            self.counts[length] = Counter(s[1:] for s in self.counts[length + 1])
        self.followers = {n: defaultdict(list) for n in self.counts}
        for length, counts in self.counts.items():
            for s, n in counts.items():
                self.followers[length][s[:-1]].append(n)

    def chance(self, s: str) -> float:
        shorter = self.chance(s[1:]) if len(s) > 1 else 1 / self.characters
        after = self.followers[len(s)].get(s[:-1])
        if not after:
            return shorter
        return (max(self.counts[len(s)][s] - DISCOUNT, 0) + sum(min(n, DISCOUNT) for n in after) * shorter) / sum(after)

    def cross_entropy(self, text: str) -> float:
        found = sequences(text)
        return -sum(math.log(self.chance(s)) for s in found) / len(found)


def made_up_rows(seed: int, n: int) -> list[tuple]:
    draw = random.Random(seed)
    syllables = {"one": ["la", "ré", "to", "mi"], "two": ["sch", "ung", "to", "ein"], "three": ["ka", "漢", "字", "mi"]}
    return [(i, "".join(draw.choices([*syllables[lang], " ", ", "], k=30)) + "x", lang) for i in range(n) for lang in [draw.choice([*syllables])]]


def test_cross_entropies_equal_plain_smoothing(spark):
    rows, new = made_up_rows(1, 90), made_up_rows(2, 60)
    schema = "doc_id long, text string, lang string"
    model = fit_languages(spark.createDataFrame(rows, schema))
    characters = len({s[-1] for _, text, _ in rows for s in sequences(text)}) + 1
    plain = {lang: PlainModel([t for _, t, x in rows if x == lang], characters) for lang in {x for *_, x in rows}}
    for r in identify_language(spark.createDataFrame(new, schema), model).collect():
        entropies = {lang: m.cross_entropy(r["text"]) for lang, m in plain.items()}
        assert r["lang_pred"] == min(entropies, key=entropies.get) == r["lang"]
        assert r["cross_entropy"] == pytest.approx(min(entropies.values()), rel=1e-5)


def test_only_letters_are_evidence(spark):
    model = fit_languages(spark.createDataFrame(made_up_rows(1, 30), "doc_id long, text string, lang string"))
    texts = ["😀😀 123", "𝟙𝟚", "...", "", None, "𐐷"]  # the last is a letter outside the basic plane
    found = identify_language(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in found] == [True] * 5 + [False]


def test_a_large_language_is_learnt_from_a_sample_and_a_small_one_in_full(spark):
    rows = [(i, f"{'ab' if lang == 'big' else 'xyz'} {i}".translate(str.maketrans("0123456789", "klmnopqrst")), lang) for lang, n in (("big", 3000), ("small", 40)) for i in range(n)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_text_bytes=2_000)
    whole = fit_languages(spark.createDataFrame([r for r in rows if r[2] == "small"], "doc_id long, text string, lang string"))
    assert model.names == ["big", "small"]
    assert model.models[1].keys[-1].tolist() == whole.models[0].keys[-1].tolist()
    assert 0 < len(model.models[0].keys[-1]) < 3000
