"""Merkle manifests against trees built in one piece. All rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from darkstore.llm.manifest import FAN, append_nodes, build_manifest, log_place, verify

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree int, leaf string, now string"  # with names used inside


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(found[-1][i:i + FAN]) for i in range(0, len(found[-1]), FAN)])
    return found


def beside(tree, number):
    for level in tree[:-1]:
        first = number // FAN * FAN
        yield level[first:number], level[number + 1:first + FAN]
        number //= FAN


def expected(rows, now):
    """Sorted results; ``now`` gives the present row of each id."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for own in groups.values():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {g: levels([leaf(r) for r in groups[g]]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    found = []
    for k, g in enumerate(names):
        for i, row in enumerate(groups[g]):
            path = [*beside(trees[g], i), *beside(top, k)]
            node = now(row) and leaf(now(row))
            for left, right in path if node else ():
                node = digest([*left, node, *right])
            found.append((row[0], leaf(row), trees[g][-1][0], top[-1][0], digest(x for a, b in path for x in a + b), node, node == top[-1][0]))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    more = ("x", 1, "y", "z")
    found = [(i, f"s{i % 7}", "en", i, f"Text {i}", *more[1:]) for i in range(1100)]
    found += [(5000 + i, None, f"l{i:02}", 0, None, *more[1:]) for i in range(20)]
    return found + [(None, "a", None, None, "ü", *more[1:]), (7000, "a", "de", 1, "Ä" * 50_000, *more[1:]), (7001, "", "", 1, "", *more[1:]),
                    (7002, "copy", "fr", 1, "same", *more[1:]), (7002, "copy", "fr", 1, "same", *more[1:]), (7002, "other", "fr", 1, "not", *more[1:])]


def test_proofs_match_trees_built_in_one_piece(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = build_manifest(docs)
    assert sorted(map(tuple, verify(manifest, docs).collect()), key=str) == expected(rows, lambda r: r)
    assert verify(manifest, docs).columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def test_changed_and_missing_rows_are_found(spark, rows):
    rows = [r for r in rows if r[0] != 7002]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = docs.where("doc_id is null or doc_id % 10 != 3").withColumn("text", F.when(F.col("doc_id") % 10 == 4, "new").otherwise(F.col("text")))
    found = verify(build_manifest(docs), changed)

    def now(row):
        last = None if row[0] is None else row[0] % 10
        return None if last == 3 else (*row[:4], "new") if last == 4 else row

    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, now)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark, rows):
    one = spark.createDataFrame(rows[:1], SCHEMA)
    assert build_manifest(one).root == leaf(rows[0])
    assert [x.verified for x in verify(build_manifest(one), one).collect()] == [True]
    none = one.where("false")
    assert build_manifest(none).root is None and verify(build_manifest(none), one).collect() == []


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 137, 512])
def test_places_in_the_log_follow_from_subtree_sizes(leaves):
    height = next(h for h in range(4) if FAN ** h >= leaves)
    names = [f"{i:064}" for i in range(leaves)]
    log = [x.decode() for x in append_nodes([n.encode() for n in names], height)]
    tree = levels(names)
    assert len(log) == sum(map(len, tree)) and tree[-1][0] == log[-1]
    for level, nodes in enumerate(tree):
        assert [log[log_place(level, i, leaves, height)] for i in range(len(nodes))] == nodes
