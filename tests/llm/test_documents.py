"""Operators on documents, against brute force on small rows with odd ones among them.

All texts here are made up for the tests.
"""

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from darkstore.llm.boilerplate import drop_recurring_lines
from darkstore.llm.decontamination import Settings as Search
from darkstore.llm.decontamination import find_benchmark_passages
from darkstore.llm.near_duplicates import Settings, link_near_duplicates
from darkstore.llm.packing import _improve, cut_documents, pack, pack_documents
from darkstore.llm.quality import held_out, score_quality
from darkstore.llm.token_counts import count_section_tokens

SCHEMA = "doc_id bigint, text string, score string, component string"  # with names that operators use themselves


def rows(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], schema)


def sentence(random_, words):
    return " ".join("".join(random_.choices("abcdefghij", k=random_.randint(2, 7))) for _ in range(words))


def edited(random_, text, share):
    return " ".join("new" if random_.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    found = {0: None, 1: "", 2: " \t\n", 3: "One two", 4: "one  TWO", 5: "Ünï çode words É here", 6: "z" * 30_000}
    for base in range(6):
        text = sentence(r, r.randint(20, 400))
        for _ in range(8):
            found[len(found)] = edited(r, text, r.choice([0, 0.01, 0.03, 0.06, 0.1]))
    found[len(found)] = sentence(r, 20_000)
    return found


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("settings", [Settings(), Settings(block_rows=3, text_rows=2)])
def test_near_duplicates_match_brute_force(spark, texts, settings):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_near_duplicates(rows(spark, texts), settings).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(group) - 10


def test_benchmark_passages_are_found_whatever_surrounds_them(spark):
    r = random.Random(2)
    items = {1: sentence(r, 12), 2: sentence(r, 40), 3: "too short", 4: None, 5: sentence(r, 40)}
    quoted = '"' + items[2].upper().replace(" ", ", ", 5) + '"'
    changed = items[5].rsplit(" ", 2)[0] + " other end"
    docs = {1: sentence(r, 300) + " " + items[1] + " " + sentence(r, 50), 2: quoted, 3: sentence(r, 500), 4: None, 5: "",
            6: "too short", 7: changed, 8: items[2].rsplit(" ", 20)[0]}
    bench = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = find_benchmark_passages(rows(spark, docs), bench).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {(1, 1), (2, 2), (7, 5)}
    assert next(x.passage for x in found if x.doc_id == 1) == items[1]
    assert next(x.start_word for x in found if x.doc_id == 1) == 300
    several = find_benchmark_passages(rows(spark, docs), bench, Search(pass_bytes=100))
    assert {(x.doc_id, x.item_id) for x in several.collect()} == {(1, 1), (2, 2), (7, 5)}


def test_recurring_lines_go_and_copies_keep_theirs(spark):
    r = random.Random(3)
    notice = "Page {} of the handbook, printed for the members of the reading club"
    docs = {i: f"{sentence(r, 40)}\n{notice.format(i)}\n\n{sentence(r, 40)}" for i in range(8)}
    whole = "\n".join(sentence(r, 12) for _ in range(9))
    docs |= {100 + i: whole.replace(whole.split("\n")[i], sentence(r, 12)) for i in range(8)}
    docs |= {200: None, 201: "", 202: notice.format(9)}
    kept = {x.doc_id: x.text for x in drop_recurring_lines(rows(spark, docs)).collect()}
    assert kept == {i: t and "\n".join(line for line in t.split("\n") if not line.startswith("Page ")) for i, t in docs.items()}


def test_quality_is_learnt_and_others_are_left_alone(spark):
    r = random.Random(4)
    docs = {i: sentence(r, 60) if i % 2 else " ".join(f"{w}%%" for w in sentence(r, 60).split()) for i in range(300)}
    docs |= {1000: None, 1001: ""}
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(1000, None)], "doc_id bigint, quality int")
    found = {x.doc_id: x for x in score_quality(rows(spark, docs), labels.where(~held_out())).withColumn("out", held_out()).collect()}
    tested = [x for x in found.values() if x.out and x.doc_id < 1000]
    assert all(x.out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, x in found.items())
    assert len(tested) > 30 and all((x.score >= 0.5) == (x.doc_id % 2 == 1) for x in tested)
    assert found[1000].score == found[1001].score and found[1000].component == "y"
    unlabelled = score_quality(rows(spark, docs), labels.where("false")).select("score").distinct().collect()
    assert [x.score for x in unlabelled] == [0.5]


def test_quality_is_learnt_from_long_texts_too(spark):
    r = random.Random(6)
    docs = [(i, sentence(r, 4000) if i % 2 else " ".join(f"{w}%%" for w in sentence(r, 4000).split()), 7.0, "x") for i in range(40)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, score double, _text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id bigint, quality int")
    found = score_quality(table, labels, score_column="quality").collect()
    assert len(found) == 40 and all((x.quality > 0.5) == (x.doc_id % 2 == 1) for x in found)
    assert all(x.score == 7.0 and x._text == "x" for x in found)


def test_places_of_packed_pieces_need_few_sequences(spark, texts):
    table = rows(spark, {i: sentence(random.Random(i), i % 90) for i in range(600)}).repartition(3)
    for with_ids in (True, False):
        packed = pack_documents(table, capacity=128, with_ids=with_ids)
        found = packed.agg(F.countDistinct("sequence_id").alias("used"), F.sum("length").alias("tokens"), F.countDistinct("doc_id").alias("n")).first()
        assert found.n == 600 and found.used <= found.tokens / 128 * 1.02 + 3


def test_packed_pieces_restore_every_document(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    from darkstore.llm.tokens import default_tokenizer

    reference = tokenizers.Tokenizer.from_file(default_tokenizer())
    texts = texts | {900: "<|endoftext|>", 901: "one <|endoftext|> two  <|endoftext|><|endoftext|>\nthree<|endoftext"}
    packed = pack_documents(rows(spark, texts), capacity=128).collect()
    for i, text in texts.items():
        pieces = sorted((x for x in packed if x.doc_id == i), key=lambda x: x.piece)
        ids = [t for x in pieces for t in x.ids]
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        assert [x.start for x in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(p.length == 128 for p in pieces[1:])
    sequences = {}
    for x in packed:
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 128


def test_local_search_empties_a_sequence_that_best_fit_leaves():
    # Best fit needs three sequences: 6+2, 5+4, 3; exchanges find 6+4, 5+3+2.
    assert pack([6, 5, 4, 3, 2], 10)[:, 0].max() == 1
    assert len(pack([], 10)) == 0
    with pytest.raises(ValueError):
        pack([11], 10)
    # The first sequence is filled only by giving both of its threes, behind forty ones, for a seven.
    assert len(_improve([[*range(42)], [42, 43], [44]], [1] * 40 + [3, 3, 7, 33, 8], 47)) == 2


def test_section_tokens_add_up(spark, texts):
    docs = {**texts, 500: "One line\n\n\n  two\nÉé lines\n", 501: "\n"}
    counts = count_section_tokens(rows(spark, docs)).collect()
    whole = {}
    for x in cut_documents(rows(spark, docs), with_ids=False).collect():
        whole[x.doc_id] = whole.get(x.doc_id, -1) + x.length
    for i, text in docs.items():
        own = sorted((x for x in counts if x.doc_id == i), key=lambda x: x.section)
        assert sum(x.n_tokens for x in own) == whole[i]
        assert [(text or "")[x.start:x.end] for x in own] == ((text or "").splitlines(keepends=True) if "\n" in (text or "") else [text or ""])


def test_empty_tables_give_no_rows(spark):
    docs = rows(spark, {})
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    for found in (link_near_duplicates(docs), drop_recurring_lines(docs), score_quality(docs, labels), pack_documents(docs),
                  count_section_tokens(docs), find_benchmark_passages(docs, bench)):
        assert found.collect() == []


def test_a_passage_within_paragraphs_goes_and_the_rest_stays(spark):
    r = random.Random(8)
    passage = " ".join(sentence(r, 9) + "." for _ in range(7))
    own = {i: [sentence(r, r.randint(3, 30)) + ". " + sentence(r, 40) + ".", sentence(r, 30) + ". The end.", sentence(r, 9)] for i in range(9)}
    docs = {i: f"{a} {passage} {b}\n{c}" for i, (a, b, c) in own.items()}
    # Edited copies of one paragraph share most sentences, but these are their own text.
    whole = [sentence(r, 10) + "." for _ in range(24)]
    docs |= {100 + i: " ".join(sentence(r, 10) + "." if k % 8 == i else s for k, s in enumerate(whole)) for i in range(8)}
    kept = {x.doc_id: x.text for x in drop_recurring_lines(rows(spark, docs)).collect()}
    assert kept == {i: f"{own[i][0]} {own[i][1]}\n{own[i][2]}" if i < 9 else t for i, t in docs.items()}


def test_a_single_long_sentence_within_paragraphs_goes(spark):
    r = random.Random(9)
    shared = sentence(r, 60) + ". "
    own = {i: (sentence(r, 20) + ". ", sentence(r, 30) + ".") for i in range(9)}
    kept = {x.doc_id: x.text for x in drop_recurring_lines(rows(spark, {i: a + shared + b for i, (a, b) in own.items()})).collect()}
    assert kept == {i: a + b for i, (a, b) in own.items()}


def test_boilerplate_goes_from_short_pages_that_it_half_fills(spark):
    r = random.Random(10)
    frame = [sentence(r, 6) for _ in range(4)]
    own = {i: sentence(r, 30) for i in range(12)}
    docs = {i: "\n".join([*frame[:2], text, *frame[2:]]) for i, text in own.items()} | {20: frame[0], 21: "\n".join(frame)}
    kept = {x.doc_id: x.text for x in drop_recurring_lines(rows(spark, docs)).collect()}
    assert kept == own | {20: "", 21: ""}


def test_places_that_vary_are_learnt(spark):
    r = random.Random(12)
    byline = [f"Posted by {sentence(r, 1)} in {sentence(r, 1)}" for _ in range(8)]
    # Short lines that begin alike but don't go on alike are no template.
    own = {i: f"{sentence(r, 40)}\nPosted by {sentence(r, 4)}x" for i in range(8)}
    docs = {i: f"{byline[i]}\n{text}" for i, text in own.items()} | {50: "Posted by mail only last week", 51: "Posted by"}
    frame = rows(spark, docs).withColumns({c: F.lit(1) for c in ("_size", "_dropped", "_text_id", "size", "part")})
    found = drop_recurring_lines(frame)
    assert found.columns == frame.columns
    assert {x.doc_id: x.text for x in found.collect()} == own | {50: docs[50], 51: docs[51]}
