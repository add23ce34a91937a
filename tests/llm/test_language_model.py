"""The byte-context model against the same model built context by context in dictionaries. All texts are made up."""

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from darkstore.llm.language_model import Settings, document_log_probabilities, score_texts
from tests.conftest import data_root

ORDER = 3
SCHEMA = "doc_id bigint, text string, learn boolean, n bigint, score string, block int"  # with names that the operator uses itself


def coded(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return b"\xfe" * ORDER + lower.encode() + b"\xff"


def model(texts):
    seen = {}
    for text in texts:
        data = coded(text)
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                seen.setdefault(data[i - k:i], Counter())[data[i]] += 1
    return seen


def chance(seen, context, byte, excluded=frozenset()):
    left = {b: n for b, n in seen.get(context, {}).items() if b not in excluded}
    total = sum(left.values())
    if byte in left:
        return (left[byte] - 0.5) / total
    escape = len(left) / 2 / total if left else 1
    if context:
        return escape * chance(seen, context[1:], byte, excluded | set(left))
    return escape / (255 - len(excluded | set(left)))


def base(texts, text):
    def tokens(t):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]

    counts = Counter(w for t in texts for w in tokens(t))
    total, own = sum(counts.values()), tokens(text)
    return (len(own), sum(w in counts for w in own), total,
            sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(1)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 6))) for _ in range(40)]
    found = [" ".join(r.choices(words, k=r.randint(1, 60))) for _ in range(30)]
    return [*found, None, "", " \n", "Ünseen WORDS, 漢字 and \x00", "ABBA abba", "x" * 5000, found[0], found[0]]


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_scores_match_a_model_of_dictionaries(spark, texts, block_bytes):
    rows = [(i, t, i % 4 != 1, 7, "y", 3) for i, t in enumerate(texts)]
    learnt = [t for i, t in enumerate(texts) if i % 4 != 1]
    seen = model(learnt)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {x.doc_id: x for x in score_texts(docs, F.col("learn"), Settings(order=ORDER, block_bytes=block_bytes)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        data = coded(text)
        expected = sum(math.log10(chance(seen, data[k - ORDER:k], data[k])) for k in range(ORDER, len(data)))
        *counts, base_score = base(learnt, text)
        assert [found[i].n_tokens, found[i].n_known, found[i].train_tokens] == counts
        assert found[i].base_score == pytest.approx(base_score)
        assert found[i].score == pytest.approx(expected)


def test_chances_of_all_next_bytes_add_up_to_one(texts):
    seen = model(texts)
    for context in (b"aba", b"\xfe\xfe\xfe", b"zzz", b"e b"):
        assert sum(chance(seen, context, b) for b in range(256) if b != 0xFE) == pytest.approx(1)


def test_nothing_to_learn_from_and_nothing_to_score(spark):
    docs = spark.createDataFrame([(1, "ab", None, 1, "", 1), (None, None, False, 1, "", 1)], SCHEMA)
    found = {x.doc_id: x for x in score_texts(docs, F.col("learn")).collect()}
    assert found[1].score == pytest.approx(-3 * math.log10(255)) and found[None].score == pytest.approx(-math.log10(255))
    assert found[1].base_score == 0 and found[1].train_tokens == found[1].n_known == 0
    assert score_texts(docs.where("false"), F.col("learn")).collect() == []


def test_texts_kept_from_learning_are_likelier_than_by_single_words(spark):
    folder = os.path.join(data_root(), "sf0.1")
    found = document_log_probabilities(spark, folder)
    kept = found.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert kept[2] > 1000 and kept[0] > kept[1]
    assert found.select("doc_id").distinct().count() == spark.read.parquet(f"{folder}/documents.parquet").count()
