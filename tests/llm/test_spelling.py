"""Spelling variants against a comparison of all words with each other. All words are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from darkstore.llm.spelling import Settings, Tree, _letters, _points, group_spellings

SCHEMA = "doc_id bigint, text string, word string, n string, box string"  # with names that the operator uses itself


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, settings):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    n = {w: c for w, c in counts.items() if len(w) >= settings.min_letters and c >= settings.min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= settings.times * n[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def texts():
    r = random.Random(6)
    words = ["".join(r.choices("abcéz", k=r.randint(5, 9))) for _ in range(60)]
    found = []
    for word in words:
        at = r.randrange(len(word))
        variants = [word, word[:at] + word[at + 1:], word[:at] + "k" + word[at:], word[:at] + "ø" + word[at + 1:], word[:at] + "k" + word[at:] + "k"]
        for variant, times in zip(variants, (80, 9, 2, 1, 1), strict=True):
            found.append(f"{variant.upper() if variant.isascii() else variant}, " * r.randint(times, 2 * times))
    chain = [("abcdefgh", 300), ("abcdefghi", 50), ("abcdefghij", 9), ("abcdefghijk", 1)]
    return [*found, *(f"({w})" * n for w, n in chain), None, "", "12 + 漢字", "short ones", "q" * 20_000, "q" * 20_000, "q" * 20_001]


@pytest.mark.parametrize("settings", [Settings(min_count=1), Settings(), Settings(min_letters=3, min_count=1, times=2, box_words=10, sample_words=100)])
def test_variants_match_a_comparison_of_all_words(spark, texts, settings):
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = group_spellings(docs, settings).collect()
    assert {tuple(x) for x in found} == expected(texts, settings) and len(found) == len({x.word for x in found})
    assert ("abcdefghij", "abcdefghi", "abcdefgh") in {tuple(x)[:3] for x in found}


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "", "", ""), (2, "12", "", "", "")], SCHEMA)
    assert group_spellings(docs).collect() == [] and group_spellings(docs.where("false")).collect() == []


def test_tree_finds_all_points_within_reach():
    r = random.Random(7)
    points = _points(_letters(["".join(r.choices("aabcdefgh", k=7)) for _ in range(500)]))
    apart = np.bitwise_count(points[:, None, :] ^ points[None, :, :]).sum(axis=2)
    for radius in (0, 1, 2):
        pairs = [p for q, p in Tree(points, 10).within(points, radius) for p in zip(q.tolist(), p.tolist(), strict=True)]
        assert len(pairs) == len(set(pairs)) and set(pairs) == set(zip(*(x.tolist() for x in np.nonzero(apart <= radius)), strict=True))
