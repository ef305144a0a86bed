"""Hash trees, shards and running sums against brute force. All texts are made up."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tradelens.llm.hash_tree import folded, proven_rows, row_digest, witness_digest
from tradelens.llm.shards import shards_by_size


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_hash(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def raise_all(digests):
    """Root and, per leaf, all siblings from the leaf up."""
    proofs, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for leaf, i in enumerate(at):
            run = level[i // 8 * 8:i // 8 * 8 + 8]
            proofs[leaf] += run[:i % 8] + run[i % 8 + 1:]
        level = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], proofs


def brute(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    trees = {g: raise_all([row_hash(*r) for r in members]) for g, members in groups.items()}
    root, above = raise_all([t[0] for t in trees.values()])
    return {r[0]: (row_hash(*r), tree[0], root, digest(*own, *up)) for (g, members), tree, up in zip(groups.items(), trees.values(), above) for r, own in zip(members, tree[1])}


@pytest.mark.parametrize("block_levels", [4, 1])
def test_witnesses_equal_brute_force_and_prove_rows(spark, block_levels):
    sizes = {None: 9, "": 1, "de": 64, "é": 65, "en": 150, "a=": 8}
    rows = [(i, g, random.Random(i).choice([None, "", f"Text {i} é"])) for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "id long, tree string, text string").repartition(5)
    leaf = row_digest("id", "tree", "text")
    proven = proven_rows(table.select("id", "tree", leaf.alias("digest"), F.lit("wrong").alias("no")), "tree", ["id"], "digest", block_levels)
    got = proven.select("id", "digest", "subroot", "root", witness_digest(F.col("witness")), folded(F.col("digest"), F.col("witness")).alias("own"), folded(F.col("no"), F.col("witness")).alias("other")).collect()
    assert {r[0]: tuple(r)[1:5] for r in got} == brute(rows)
    assert all(r["own"] == r["root"] != r["other"] for r in got)


def test_lone_row_repeated_rows_and_empty_table(spark):
    make = lambda rows: proven_rows(spark.createDataFrame(rows, "id long, lang string, digest string"), "lang", ["id"], "digest").collect()
    assert make([]) == []
    [lone] = make([(1, None, "aa")])
    assert (lone["witness"], lone["subroot"], lone["root"]) == ([], "aa", "aa")
    assert {r["root"] for r in make([(None, "x", "aa"), (None, "x", "aa")])} == {digest("aa", "aa")}


def test_shards_are_contiguous_and_near_equal(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice([0, 1, 10, 200, None]), "x") for i in range(3000)] + [(None, 5, "y")] * 3
    got = sorted(shards_by_size(spark.createDataFrame(rows, "id long, bytes long, _bytes string").repartition(7), F.col("bytes"), ["id"], 24).collect(), key=lambda r: (r["id"] is not None, r["id"] or 0, r["shard"], r["slot"]))
    assert [r["shard"] for r in got] == sorted(r["shard"] for r in got) and len(got) == len(rows)
    target = sum(r[1] or 0 for r in rows) / 24
    for shard in range(24):
        own = [r for r in got if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["bytes"] or 0 for r in own) - target) <= 200


def test_shards_of_odd_tables(spark):
    shards = lambda rows: [(r["id"], r["shard"], r["slot"]) for r in shards_by_size(spark.createDataFrame(rows, "id long, size long"), F.col("size"), ["id"], 4).collect()]
    assert shards([]) == []
    assert sorted(shards([(1, 0), (2, None)])) == [(1, 0, 0), (2, 0, 1)]
    assert sorted(shards([(1, 1), (2, 10**15), (3, 1)])) == [(1, 0, 0), (2, 2, 0), (3, 3, 0)]
