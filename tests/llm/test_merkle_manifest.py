"""The manifest against trees built node by node in plain Python.  All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from eventloom.llm.merkle_manifest import addresses, leaf_digest, merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, pos int"


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def climb(nodes):
    """The root over ``nodes`` and, for each, the (left, right) neighbours on its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, way in enumerate(ways):
            run = at[i] - at[i] % 16
            way.append(("".join(nodes[run:at[i]]), "".join(nodes[at[i] + 1:run + 16])))
            at[i] //= 16
        nodes = [sha(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def expected(rows, lowered):
    """One tuple for each document, as ``merkle_manifest`` returns it."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        by_source[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[s] = climb([leaf(r) for r in by_source[s]])
    root, upper = climb([trees[s][0] for s in sources])
    out = []
    for s, above in zip(sources, upper, strict=True):
        subroot, ways = trees[s]
        for row, way in zip(by_source[s], ways, strict=True):
            node = leaf((*row[:4], row[4].lower())) if row[0] in lowered and row[4] else leaf(row)
            for left, right in way + above:
                node = sha([left, node, right])
            out.append((row[0], leaf(row), subroot, root, sha(x for step in way + above for x in step), node, node == root))
    return sorted(out, key=str)


def manifest(spark, rows, lowered=()):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    copy = F.when(F.col("doc_id").isin(list(lowered)), leaf_digest("doc_id", "source", "lang", "n_chars", F.lower("text")))
    return sorted([tuple(r) for r in merkle_manifest(docs.withColumn("checked_leaf", copy)).collect()], key=str)


def test_every_place_of_a_block_is_used_once_and_subtrees_lie_together():
    for levels in (1, 2, 3, 4):
        places = sorted(int(a) for depth in addresses(levels) for a in depth)
        assert places == list(range(len(places)))
    # Four levels are two upper ones and, below each of their 16 ends, subtrees of two levels.
    upper, lower = addresses(4)[1], addresses(4)[3]
    assert upper.max() == 16 and list(lower[:16]) == list(range(18, 34))


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [300, 256, 257, 2, 1, 40], [1] * 300 + [5]])
def test_manifest_equals_trees_built_one_by_one(spark, sizes):
    rng = random.Random(len(sizes))
    rows, ids = [], iter(rng.sample(range(-10**6, 10**6), sum(sizes)))
    for s, n in enumerate(sizes):
        rows += [(next(ids), f"ß{s}", rng.choice([None, "en"]), rng.randint(0, 9), rng.choice(["Aé b", "abc", "", "XyZ"])) for _ in range(n)]
    lowered = [r[0] for r in rows[::3]]
    assert manifest(spark, rows, lowered) == expected(rows, lowered)


def test_null_empty_and_repeated_rows(spark):
    """A null source is not an empty one; missing ids come first; repeated rows are leaves of their own."""
    rows = [(None, None, None, None, None), (None, "", None, None, ""), (7, None, "", 0, "T" * 40_000), (7, None, "", 0, "other")]
    rows += [(3, "a", "en", 1, "Same")] * 3 + [(4, "", None, None, None), (5, "=", None, 1, ":")]
    assert manifest(spark, rows, [7]) == expected(rows, [7])
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
